import re
from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import length, md5

from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents
from tests.support.results import rows
from wattledger.llm.exact_dedup import exact_duplicates


@pytest.mark.parametrize(
    "content_hash", [md5, lambda content: length(content) % 2], ids=["md5", "colliding"]
)
def test_groups_by_normalized_text_despite_hash_collisions(spark, content_hash):
    rng = Random(1)
    texts = (
        EDGE_CASE_TEXTS * 2
        + ["hot text"] * 400
        + ["y" * 500_000 + suffix for suffix in "aab"]
    )
    texts += [
        "".join(rng.choices(["a", "A", " ", "\t", "\n", "\xa0"], k=4))
        for _ in range(600)
    ]
    rng.shuffle(texts)
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)

    assert collect_by_id(exact_duplicates(documents(spark, texts), content_hash)) == {
        doc_id: {
            "doc_id": doc_id,
            "keep_id": ids[0],
            "group_size": len(ids),
            "kept": doc_id == ids[0],
            "text_sha256": sha256(content.encode()).hexdigest(),
        }
        for content, ids in groups.items()
        for doc_id in ids
    }


def test_collapses_duplicate_ids_and_keeps_null_ids_separate(spark):
    docs = documents(
        spark,
        [(1, "b"), (1, "a"), (2, "a"), (2, "a"), (None, "a"), (None, "a"), (-5, "b")],
    )
    assert rows(exact_duplicates(docs), "doc_id", "keep_id", "group_size", "kept") == [
        (-5, -5, 1, True),
        (1, 1, 2, True),
        (2, 1, 2, False),
        (None, None, 1, True),
        (None, None, 1, True),
    ]
