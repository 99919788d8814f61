"""Test the corpus pipeline. The insult in these documents is synthetic test data."""

from collections import Counter
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import documents, generate_prose
from tests.support.results import rows, values
from wattledger.llm.corpus import DOCUMENTS
from wattledger.llm.piece_sampling import decode

CLEAN = [generate_prose(Random(seed), 60) for seed in range(60)]
TOXIC = [
    f"{generate_prose(Random(seed), 30)} What a nitwit." for seed in range(100, 120)
]
DUPLICATES = [CLEAN[0].replace(" ", "\n"), CLEAN[1] + " more"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    texts = CLEAN + TOXIC + DUPLICATES
    docs = documents(
        spark, [(doc_id, text, "ab"[doc_id % 2]) for doc_id, text in enumerate(texts)]
    )
    docs.write.parquet(f"{path}/documents.parquet")
    labels = docs.selectExpr(
        "doc_id", "1 AS quality", "int(text LIKE '%nitwit%') AS toxic"
    )
    labels.write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_pipeline_encodes_mix_of_clean_deduplicated_documents(
    spark, folder, vocabulary
):
    decoded = rows(
        decode(corpus_pipeline.run(spark, folder), vocabulary, key=["doc_id", "source"])
    )
    assert Counter(decoded) == {
        (doc_id, "ab"[doc_id % 2], text): 2 - doc_id % 2
        for doc_id, text in enumerate(CLEAN)
    }
    remaining_dirs = {
        path.name.rpartition("_")[0]
        for path in Path(spark.conf.get("spark.checkpoint.dir")).iterdir()
    }
    assert not remaining_dirs & {"pipeline", "toxicity", "exact_dedup", "near_dedup"}


@pytest.mark.parametrize(
    ("name", "expected_ids"),
    [
        ("toxicity", [1, 1, 2, 3, 4, 6, None]),
        ("exact_dedup", [1, 3, 5, 6, None]),
        ("near_dedup", [1, 3, 4, 5, 6, None]),
        ("source_mix", [1, 1, 2, 2, 5, 5, 6]),
        ("sampled_pieces", [1, 1, 2, 3, 4, 5, 6, None]),
    ],
)
def test_stage_handles_edge_case_and_empty_tables(spark, folder, name, expected_ids):
    stage = dict(corpus_pipeline.STAGES)[name]
    edge_cases = [
        (1, CLEAN[0]),
        (1, CLEAN[0]),
        (2, CLEAN[0]),
        (3, None),
        (4, ""),
        (5, TOXIC[0]),
        (None, CLEAN[0]),
    ]
    # Match the other source's word count so that the mix samples this document exactly once.
    edge_cases.append((6, " ".join(["y" * 2000] * 153), None))
    extra_columns = {
        "lang": lit(None),
        "n_chars": lit(None),
        "score": lit(1),
        "kept": lit("no"),
        "size": lit(0),
    }
    result = stage(
        spark, documents(spark, edge_cases).withColumns(extra_columns), folder
    )
    assert values(result, "doc_id") == expected_ids
    assert name == "sampled_pieces" or result.dtypes == list(DOCUMENTS.columns.items())
    assert stage(spark, documents(spark, []), folder).isEmpty()
