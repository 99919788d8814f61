import re
from itertools import pairwise
from random import Random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    column,
    documents,
    generate_prose,
)
from wattledger.llm.license_templates import PHRASES, TEMPLATES
from wattledger.llm.licenses import scan_licenses


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_license_scan(text: str | None, min_percent: int) -> dict:
    words = split_words(text)
    phrase_matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    template_bigrams = [
        (label, set(pairwise(split_words(notice))))
        for label, notices in TEMPLATES.items()
        for notice in notices
    ]
    matches = set()
    for start in range(0, len(words), 48):
        block_bigrams = set(pairwise(words[start : start + 97]))
        for label, bigrams in template_bigrams:
            if 100 * len(block_bigrams & bigrams) >= min_percent * len(bigrams):
                matches.add((start, label, len(block_bigrams & bigrams) / len(bigrams)))
    return {
        "n_words": len(words),
        "n_base": len(phrase_matches),
        "first_word": min(phrase_matches, default=[None])[0],
        "last_word": max(phrase_matches, default=[None])[0],
        "base_labels": ",".join(sorted({label for _, label in phrase_matches})),
        "labels": ",".join(sorted({match[1] for match in (*phrase_matches, *matches)})),
        "score": max((match[2] for match in matches), default=0.0),
        "matches": [
            dict(zip(("first_word", "label", "containment"), match, strict=True))
            for match in sorted(matches)
        ],
    }


@pytest.mark.parametrize("min_percent", [50, 85])
def test_filtered_scan_matches_brute_force(spark, min_percent):
    rng = Random(1)
    notices = [notice for texts in TEMPLATES.values() for notice in texts]
    texts = [
        *EDGE_CASE_TEXTS,
        "cc cc by CC-BY cc\nby",
        "ccé by acc by cc",
        "ALL RİGHTS RESERVED",
        "general public",
    ]
    for _ in range(300):
        notice_words = [
            token
            for token in " ".join(rng.sample(notices, 2)).split()
            if rng.random() > 0.07
        ]
        texts.append(
            " ".join(
                [
                    generate_prose(rng, rng.randint(0, 150)),
                    *notice_words,
                    generate_prose(rng, rng.randint(0, 9)),
                ]
            )
        )
    texts.append(generate_prose(rng, 50_000) + " All rights reserved")
    actual = collect_by_id(
        scan_licenses(documents(spark, texts), min_percent=min_percent)
    )
    assert actual == {
        doc_id: {"doc_id": doc_id} | brute_force_license_scan(text, min_percent)
        for doc_id, text in enumerate(texts)
    }
    assert any(0 < record["score"] < 1 for record in actual.values())


def test_detects_line_wrapped_notices_and_ignores_near_misses(spark):
    texts = [
        "Released under\n * the MIT\n * License.",
        "Licensed under CC BY-NC 4.0.",
        "GNU General Public License, version 3",
        "The MIT lab is under a license review.",
    ]
    assert column(scan_licenses(documents(spark, texts)), "labels") == [
        "mit",
        "cc-by,cc-by-nc-4.0",
        "gpl,gpl-3.0",
        "",
    ]


def test_custom_templates_must_fit_in_half_a_block(spark):
    docs = documents(spark, ["For internal use only."])
    assert column(
        scan_licenses(docs, {"internal": ["internal use only"]}), "labels"
    ) == ["internal"]
    with pytest.raises(ValueError, match="2 to 48 words"):
        scan_licenses(docs, {"long": ["word " * 49]})
