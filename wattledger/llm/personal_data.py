"""Detect PII in text and encode each mention as an index into the domain of values with the same format."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from hashlib import blake2b
from math import prod
from typing import NamedTuple

import regex

from wattledger.llm.person_names import (
    FEMALE,
    FEMININE_ENDINGS,
    GIVEN_NAMES,
    MALE,
    SURNAMES,
    TITLES,
)

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
_HEXTET = r"[0-9A-Fa-f]{1,4}"
_SECRET_NAME = r"(?i:password|passwd|secret|token|api[_-]?key)"

# Patterns by kind, in order of precedence. The "value" group is replaced; the rest of the match only sets the format.
_IDENTIFIER_PATTERNS = [
    (kind, regex.compile(pattern))
    for kind, pattern in (
        ("email", r"(?<![\w.%+-])(?P<value>[\w.%+-]++@(?:[\w-]+\.)+)\pL{2,}\b"),
        ("secret", r"\b(?:AKIA|ASIA)(?P<value>[A-Z0-9]{16})\b"),
        ("secret", r"\b(?:gh[opsu]_|sk-|xox[abp]-)(?P<value>[A-Za-z0-9_-]{20,})"),
        (
            "secret",
            rf"""{_SECRET_NAME}["']? *(?:= *["']?|: *["']|: *(?=\S*\d))\K(?P<value>[^\s"',;]{{6,}})""",
        ),
        (
            "iban",
            r"\b[A-Z]{2}[0-9]{2}(?P<value>(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b",
        ),
        ("card", r"(?<![\w+])[2-6](?P<value>[0-9]{11,17})[0-9]\b"),
        (
            "card",
            r"\b[2-6](?P<value>[0-9]{3}([ -])(?:[0-9]{4}\2[0-9]{4}\2[0-9]{3}|[0-9]{6}\2[0-9]{4}))[0-9]\b",
        ),
        ("ipv4", rf"(?<!\w|\d\.)(?P<value>(?:{_OCTET}\.){{3}}{_OCTET})(?!\w|\.\d)"),
        (
            "ipv6",
            rf"(?<![\w:])(?P<value>(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}})\b",
        ),
        ("national_id", r"(?<![\w-])(?P<value>\d{3}-\d{2}-\d{4})(?![\w-])"),
        (
            "phone",
            r"(?<![\w+])(?:\+?1[ .-]?)?(?P<value>(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4})\b",
        ),
        (
            "phone",
            r"(?<![\w+])\+(?:\d{1,3}[ .-]|[17]|\d\d)(?P<value>\(?\d(?:\)?[ .-]?\(?\d){6,12})\b",
        ),
    )
]

_GENDER_BY_NAME = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}
_GIVEN = "|".join(_GENDER_BY_NAME)
_TITLE = "|".join(TITLES)
_SURNAME = r"(?:O['’]|Ma?c)?\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?"
_PERSON_PATTERN = regex.compile(
    rf"\b(?:(?:(?:{_TITLE})\.? )+|(?P<name>{_GIVEN}) )(?:(?P<name>{_GIVEN}) )*(?!(?:{_TITLE})\b)(?P<name>{_SURNAME})\b"
)
_CAPITALISED_WORD_PATTERN = regex.compile(r"\b(?:O['’])?\p{Lu}\pL*(?:-\p{Lu}\pL+)?\b")

# Much cheaper prefilter, written for RE2, that matches every text containing a mention.
PII_PREFILTER_PATTERN = (
    rf"@|\p{{Nd}}[ ().:-]*\p{{Nd}}|:[0-9A-Fa-f]*:|AKIA|ASIA|gh._|sk-|xox.-|{_SECRET_NAME}"
    rf"|({_GIVEN}|{_TITLE})\.? \p{{Lu}}"
)

# Letters are substituted within these classes, so hex still looks like hex and words stay pronounceable in each script.
_CODE_LETTERS = ("abcdef", "ghijklmnopqrstuvwxyz")
_WORD_LETTERS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "àáâäèéêëíîïóôöùúûü", "çñ")
_OTHER_LETTERS = (
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)
_OCTET_STRINGS_BY_LENGTH = [
    [str(number) for number in range(256) if len(str(number)) == length]
    for length in range(4)
]

# Longer values, such as key files, are replaced in chunks of this many characters.
_MAX_CHUNK_CHARS = 320


class Mention(NamedTuple):
    """A PII mention at ``text[start:end]``, encoded as index ``value`` in the domain ``space`` of ``size`` values.

    ``spell`` renders any index in the domain using the original's format. Mentions of the same entity have the same
    ``space`` and ``value``. A name that is not in any name list has a ``value`` greater than ``size``.
    """

    start: int
    end: int
    kind: str
    space: str
    size: int
    value: int
    spell: Callable[[int], str]


def find_mentions(text: str) -> list[Mention]:
    """Return the non-overlapping PII mentions in a text, sorted by position."""
    reserved, mentions = bytearray(len(text)), []

    def try_reserve_span(start: int, end: int) -> bool:
        if is_free := not any(reserved[start:end]):
            reserved[start:end] = b"\x01" * (end - start)
        return is_free

    for kind, pattern in _IDENTIFIER_PATTERNS:
        for match in pattern.finditer(text):
            if (kind != "iban" or _iban_remainder(match[0]) == 1) and try_reserve_span(
                *match.span()
            ):
                mentions.extend(_build_identifier_mentions(kind, match))
    mentions.extend(
        mention
        for mention in _find_name_mentions(text)
        if try_reserve_span(mention.start, mention.end)
    )
    return sorted(
        (mention for mention in mentions if mention.size > 1),
        key=lambda mention: mention.start,
    )


def _build_identifier_mentions(kind: str, match: regex.Match) -> Iterator[Mention]:
    value_start, value_end = match.span("value")
    for start in range(value_start, value_end, _MAX_CHUNK_CHARS):
        end = min(start + _MAX_CHUNK_CHARS, value_end)
        prefix = match.string[match.start() : start] if start == value_start else ""
        suffix = match.string[end : match.end()] if end == value_end else ""
        yield _encode_identifier(
            kind, start - len(prefix), prefix, match.string[start:end], suffix
        )


def _encode_identifier(
    kind: str, start: int, prefix: str, value: str, suffix: str
) -> Mention:
    """Encode a value as a mixed-radix number. Separators, and letter case in email and IPv6, only affect formatting."""
    parts = regex.split(r"(\.)", value) if kind == "ipv4" else list(value)
    normalized_parts = [
        part.lower() if kind in ("email", "ipv6") and len(part.lower()) == 1 else part
        for part in parts
    ]
    alphabets = [_get_alphabet(kind, part) for part in normalized_parts]
    encoded = 0
    for part, alphabet in zip(
        reversed(normalized_parts), reversed(alphabets), strict=True
    ):
        encoded = encoded * len(alphabet) + alphabet.index(part)
    original = prefix + value + suffix

    def format_surrogate(index: int) -> str:
        output_parts = []
        for part, normalized_part, alphabet in zip(
            parts, normalized_parts, alphabets, strict=True
        ):
            index, digit = divmod(index, len(alphabet))
            output_parts.append(
                alphabet[digit] if part == normalized_part else alphabet[digit].upper()
            )
        return _fix_check_digits(
            kind, prefix + "".join(output_parts) + suffix, original
        )

    domain = " ".join(
        [kind, *(alphabet[0] for alphabet in alphabets if len(alphabet) > 1)]
    )
    return Mention(
        start,
        start + len(original),
        kind,
        domain,
        prod(map(len, alphabets)),
        encoded,
        format_surrogate,
    )


def _get_alphabet(kind: str, part: str) -> Sequence[str]:
    """Return the allowed substitutes for a character or octet. Every member of an alphabet maps to that alphabet."""
    if not part.isalnum():
        return part
    if kind == "ipv4":
        return _OCTET_STRINGS_BY_LENGTH[len(part)]
    if part.isdecimal():
        return [chr(ord(part) - int(part) + digit) for digit in range(10)]
    alphabets = (
        *(_WORD_LETTERS if kind == "email" else _CODE_LETTERS),
        *_OTHER_LETTERS,
    )
    alphabets += tuple(letters.upper() for letters in alphabets)
    if alphabet := next((letters for letters in alphabets if part in letters), None):
        return alphabet
    block = map(chr, range(ord(part) & ~0xFF, (ord(part) | 0xFF) + 1))
    same_category = (
        char
        for char in block
        if unicodedata.category(char) == unicodedata.category(part)
    )
    return [
        char
        for char in same_category
        if _get_unicode_script(char) == _get_unicode_script(part)
        and char not in "".join(alphabets)
    ]


def _get_unicode_script(character: str) -> str:
    return unicodedata.name(character, "").partition(" ")[0]


def _luhn_remainder(number: str) -> int:
    digits = [int(digit) for digit in reversed(number) if digit.isdecimal()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10


def _iban_remainder(iban: str) -> int:
    return (
        int(
            "".join(
                str(int(character, 36))
                for character in iban[4:] + iban[:4]
                if character != " "
            )
        )
        % 97
    )


def _fix_check_digits(kind: str, surrogate: str, original: str) -> str:
    """Adjust the check digits so the surrogate passes its checksum if and only if the original does."""
    if kind == "card":
        return surrogate[:-1] + str(
            (
                int(surrogate[-1])
                + _luhn_remainder(original)
                - _luhn_remainder(surrogate)
            )
            % 10
        )
    if kind == "iban":
        return f"{surrogate[:2]}{98 - _iban_remainder(f'{surrogate[:2]}00{surrogate[4:]}'):02d}{surrogate[4:]}"
    return surrogate


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Detect names by a title or a known given name plus surname, then yield every occurrence of each name part."""
    names = {
        _normalize_name(name): name
        for match in _PERSON_PATTERN.finditer(text)
        for name in match.captures("name")
    }
    for word in _CAPITALISED_WORD_PATTERN.finditer(text) if names else ():
        name = names.get(_normalize_name(word[0]))
        if name is None:
            continue
        script = (
            _get_unicode_script(name[0])
            if (_get_unicode_script(name[0]), MALE) in SURNAMES
            else "LATIN"
        )
        if gender := _GENDER_BY_NAME.get(name):
            kind, domain, pool = (
                "given_name",
                f"given_name {script} {gender}",
                GIVEN_NAMES[script, gender],
            )
            value = pool.index(name)
        else:
            base_surname, gender = _parse_surname(_normalize_name(name))
            kind, domain, pool = (
                "surname",
                f"surname {script}",
                SURNAMES[script, gender],
            )
            value = (
                int.from_bytes(blake2b(base_surname.encode(), digest_size=16).digest())
                | 1 << 128
            )
        surrogates = (
            [candidate.upper() for candidate in pool] if word[0].isupper() else pool
        )
        yield Mention(
            *word.span(), kind, domain, len(pool), value, surrogates.__getitem__
        )


def _normalize_name(name: str) -> str:
    return regex.sub(r"\pM", "", unicodedata.normalize("NFD", name.lower()))


def _parse_surname(surname: str) -> tuple[str, str]:
    """Return the surname's masculine form and the gender of the input form."""
    for feminine, masculine in FEMININE_ENDINGS.items():
        if surname.endswith(feminine):
            return surname.removesuffix(feminine) + masculine, FEMALE
    return surname, MALE
