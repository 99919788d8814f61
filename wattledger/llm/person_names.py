"""Personal names by script and gender, used for name detection and pseudonymisation."""

FEMALE, MALE = "female", "male"

# Common given names.
GIVEN_NAMES = {
    (
        "LATIN",
        FEMALE,
    ): """
        Alice Anna Barbara Camille Carmen Charlotte Claire Elizabeth Emily Emma Hannah Isabel Jane Jennifer Julia
        Katharina Laura Linda Lucía Margaret Maria Mary Nathalie Olivia Patricia Sabine Sarah Sophie Susan Ursula
    """.split(),
    (
        "LATIN",
        MALE,
    ): """
        Andrew Antonio Carlos Charles Daniel David Edward François George Henry Jacques James Javier John José Joseph
        Jürgen Klaus Lukas Matthew Michael Miguel Paul Peter Pierre Richard Robert Thomas William Wolfgang
    """.split(),
    (
        "CYRILLIC",
        FEMALE,
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "CYRILLIC",
        MALE,
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    (
        "GREEK",
        FEMALE,
    ): "Αγγελική Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Κατερίνα Μαρία Σοφία Χριστίνα".split(),
    (
        "GREEK",
        MALE,
    ): "Ανδρέας Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Μιχάλης Νίκος Παναγιώτης Χρήστος".split(),
}

# Honorifics that precede a name.
TITLES = """
    Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sra господин госпожа κύριος κυρία
""".split()

# Surrogate surnames are built from a stem and a suffix. Each suffix is a (masculine, feminine) pair.
_SURNAME_PARTS = {
    "LATIN": (
        "Ash Black Brad Brook Clay Crom Fair Green Hart Haw Kings Lang Marsh Mill Nor Oak Red Stan Thorn Whit",
        [
            (suffix, suffix)
            for suffix in "bury by croft dale field ford ley more ton well wick wood worth".split()
        ],
    ),
    "CYRILLIC": (
        "Бел Волк Ворон Гром Дуб Ершк Жук Зим Клен Круг Лес Мороз Озер Орл Сокол Холм",
        [("ов", "ова"), ("ин", "ина"), ("овский", "овская")],
    ),
    "GREEK": (
        "Αλεξ Αντων Βασιλ Θεοδωρ Λαμπρ Μαρκ Νικολ Παυλ Πετρ Σπυρ Σταυρ Στεφαν",
        [("άκης", "άκη"), ("ίδης", "ίδου"), ("όπουλος", "οπούλου")],
    ),
}
SURNAMES = {
    (script, gender): [
        stem + forms[gender == FEMALE] for stem in stems.split() for forms in suffixes
    ]
    for script, (stems, suffixes) in _SURNAME_PARTS.items()
    for gender in (FEMALE, MALE)
}

# Maps feminine surname suffixes to their masculine equivalents, with accents stripped.
FEMININE_ENDINGS = {
    "ова": "ов",
    "ева": "ев",
    "ина": "ин",
    "ая": "ии",
    "ιδου": "ιδης",
    "ου": "ος",
    "η": "ης",
    "α": "ας",
}
