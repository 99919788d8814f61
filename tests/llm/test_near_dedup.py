from collections import defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    column,
    documents,
    generate_prose,
    word,
    split_words,
)
from tests.support.results import rows
from wattledger.llm import linking
from wattledger.llm.components import connected_components
from wattledger.llm.near_dedup import near_duplicates
from wattledger.llm.odd_sketch import (
    SAMPLES,
    SKETCH_BITS,
    Similarity,
    hamming_distances,
    to_sketch_matrix,
)
from wattledger.llm.skew import with_group_summary
from wattledger.sources.scratch import staging


def brute_force_near_dedup(texts: list, percent: int = 75) -> dict[int, dict]:
    shingles = []
    for text in texts:
        words = [token.encode().lower() for token in split_words(text)]
        shingles.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
    component_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        min_id, max_id = sorted([component_ids[i], component_ids[j]])
        if (
            min_id != max_id
            and 100 * len(shingles[i] & shingles[j])
            >= 75 * len(shingles[i] | shingles[j])
            > 0
        ):
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return {
        doc_id: {
            "doc_id": doc_id,
            "n_shingles": len(shingles[doc_id]),
            "component_id": root,
            "kept": root == doc_id,
        }
        for doc_id, root in enumerate(component_ids)
    }


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = word(rng) + "x"
    return " ".join(words)


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{number}" for number in range(start, end))


def test_components_match_brute_force(spark):
    rng = Random(1)
    texts = EDGE_CASE_TEXTS * 2 + [
        "One Two",
        "one  two",
        "É",
        "é",
        "one two three",
        "a a a a a a a",
        "a a a a a",
    ]
    for _ in range(40):
        original = generate_prose(rng, rng.randint(30, 200))
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 6)) for _ in range(5)
        ]
    chain = [make_numbered_words(start, start + 44) for start in range(0, 400, 4)]
    long_text = generate_prose(rng, 30_000)
    texts += [
        *chain,
        long_text,
        apply_random_edits(rng, long_text, 300),
        long_text[: len(long_text) // 2],
    ]
    rng.shuffle(texts)
    assert collect_by_id(
        near_duplicates(documents(spark, texts))
    ) == brute_force_near_dedup(texts)


def test_splitting_group_into_many_blocks_preserves_edges(spark, monkeypatch):
    """Most pairs fall just below the similarity threshold, and many edges have neither endpoint linked to the hub."""
    monkeypatch.setattr(linking, "_MIN_BLOCK", 8)
    rng = Random(2)
    original = generate_prose(rng, 120)
    variants = [
        apply_random_edits(rng, original, rng.randint(2, 5)) for _ in range(250)
    ]
    texts = (
        variants
        + [apply_random_edits(rng, variant, 3) for variant in variants[:120]]
        + [variants[0]] * 150
    )
    rng.shuffle(texts)
    expected = brute_force_near_dedup(texts)
    assert 50 < sum(record["kept"] for record in expected.values()) < 300
    assert collect_by_id(near_duplicates(documents(spark, texts))) == expected


def test_similarity_threshold_is_inclusive_and_configurable(spark):
    # The second text shares 75 of the first's 100 shingles; the fourth shares 74 of the third's.
    docs = documents(
        spark,
        [
            make_numbered_words(0, 104),
            make_numbered_words(0, 79),
            make_numbered_words(200, 304),
            make_numbered_words(200, 278),
        ],
    )
    assert column(near_duplicates(docs), "component_id") == [0, 0, 2, 3]
    assert column(near_duplicates(docs, Similarity(percent=74)), "component_id") == [
        0,
        0,
        2,
        2,
    ]


def test_collapses_duplicate_ids_and_keeps_null_ids_separate(spark):
    docs = documents(
        spark, [(1, "b"), (1, "a"), (2, "a"), (2, "a"), (None, "a"), (-5, "b")]
    )
    assert rows(near_duplicates(docs)) == [
        (-5, 1, -5, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
        (None, 1, None, True),
    ]


@pytest.mark.parametrize("shared", [190, 170, 150])
def test_sketch_distances_accurately_estimate_high_jaccard_similarity(shared):
    similarity = Similarity()
    texts = [
        make_numbered_words(1000 * pair, 1000 * pair + size + 4)
        for pair in range(300)
        for size in (200, shared)
    ]
    sketched = similarity.sketch(pa.array(texts))
    sketches = to_sketch_matrix(sketched["sketch"])
    buckets = np.array(sketched["buckets"])
    distances = hamming_distances(sketches[::2], sketches[1::2])
    estimates = 1 + SKETCH_BITS / (4 * SAMPLES) * np.log(
        1 - 2 * distances / SKETCH_BITS
    )
    assert estimates.mean() == pytest.approx(shared / 200, abs=0.005)
    assert estimates.std() < 0.06 * np.sqrt(1 - shared / 200)
    assert distances.max() <= similarity.max_distance() < 0.3 * SKETCH_BITS
    assert (buckets[::2] == buckets[1::2]).any(axis=1).all()


def test_connected_components_on_long_shuffled_paths_and_stars(spark):
    ids = Random(3).sample(range(-3000, 3000), 6000)
    paths = [ids[:2000], ids[2000:4000]]
    star = ids[4000:]
    edges = [edge for path in paths for edge in zip(path, path[1:], strict=False)] + [
        (max(star), node) for node in star
    ]
    components = defaultdict(set)
    with staging(spark, "test") as stage:
        edges_df = spark.createDataFrame(edges, "one long, other long").repartition(16)
        for doc_id, component_id in connected_components(edges_df, stage).collect():
            components[component_id].add(doc_id)
    assert components == {min(members): set(members) for members in (*paths, star)}


def test_skewed_key_is_spread_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    settings({"spark.sql.shuffle.partitions": "32"})
    skewed_df = spark.range(9000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, -1, id) AS key"
    )
    summary_df = with_group_summary(skewed_df, "key", {"size": count("*")})
    assert rows(summary_df.groupBy("size").count()) == [(1, 6000), (3000, 3000)]
    partition_sizes = summary_df.groupBy(spark_partition_id()).agg(
        count("size").alias("rows")
    )
    assert partition_sizes.agg(F.max("rows")).first()[0] < 1000
