from collections import Counter, defaultdict
from fractions import Fraction
from random import Random

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, split_words
from tests.support.results import collect_records, rows
from wattledger.llm.mixing import mix_sources, allocate_budget
from wattledger.llm.queries import standard_mix
from wattledger.llm.shard_plan import ShardPlan, permute


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Build a corpus in which every word is unique and prefixed with its document id."""
    rng = Random(1)
    sources = rng.choices(
        ["hot", "B", "a", "é", "😀", "￿", None], [8, 1, 3, 2, 2, 2, 2], k=300
    )
    return [
        (
            doc_id,
            "\n ".join(
                f"{doc_id}:{position}"
                for position in range(rng.choice([0, 1, 7, 40, 300]))
            ),
            source,
        )
        for doc_id, source in enumerate(sources)
    ]


def compute_expected_targets(source_sizes: dict) -> dict:
    names = sorted(source_sizes, key=lambda name: (name is None, name or ""))
    weights, capped = {
        name: (5, 2, 1)[index % 3] for index, name in enumerate(names)
    }, {}
    while True:
        remaining_budget = Fraction(3, 2) * sum(source_sizes.values()) - sum(
            capped.values()
        )
        uncapped_weight = sum(
            weight for name, weight in weights.items() if name not in capped
        )
        targets = {
            name: remaining_budget * weights[name] / uncapped_weight
            for name in names
            if name not in capped
        }
        over_cap = {
            name: 2 * source_sizes[name]
            for name, target in targets.items()
            if target > 2 * source_sizes[name]
        }
        if not over_cap:
            return capped | targets
        capped |= over_cap


def test_sources_meet_targets_and_documents_are_sampled_at_most_twice(spark, corpus):
    corpus = (
        corpus
        + [(1000 + index, text, "odd") for index, text in enumerate(EDGE_CASE_TEXTS)]
        + [(2000, None, "none")]
    )
    source_sizes = Counter()
    taken_by_source = Counter()
    for _, text, source in corpus:
        source_sizes[source] += len(split_words(text))
    targets = compute_expected_targets(source_sizes)
    actual = collect_by_id(standard_mix(documents(spark, corpus)).usage())
    for doc_id, text, source in corpus:
        record = actual[doc_id]
        assert (record["size"], record["source_size"]) == (
            len(split_words(text)),
            source_sizes[source],
        )
        assert record["target"] == pytest.approx(float(targets[source]))
        assert 0 <= record["taken"] <= 2 * record["size"]
        taken_by_source[source] += record["taken"]
    assert all(
        abs(taken_by_source[source] - target) <= 0.5
        for source, target in targets.items()
    )
    assert (
        collect_by_id(
            standard_mix(documents(spark, corpus[::-1], partitions=5)).usage()
        )
        == actual
    )


def test_blocks_and_passages_contain_exactly_the_sampled_words(spark, corpus):
    docs = documents(spark, corpus)
    mix = mix_sources(
        docs, (5, 2, 1), scale=1.5, max_epochs=2, block_words=16, shard_blocks=20
    )
    blocks = collect_records(mix.blocks(docs))
    words_by_block = [
        [word for part in block["parts"] for word in part["text"].split()]
        for block in blocks
    ]
    word_counts = Counter(word for words in words_by_block for word in words)
    assert (
        max(map(len, words_by_block)) == 16
        and sum(len(words) < 16 for words in words_by_block) <= 2 * 7
    )
    assert set(word_counts.values()) == {1, 2}
    taken_by_doc = Counter(
        int(word.partition(":")[0]) for word in word_counts.elements()
    )
    assert taken_by_doc == {
        doc_id: taken for doc_id, taken in rows(mix.usage(), "doc_id", "taken") if taken
    }

    slots_by_shard = defaultdict(list)
    for block in blocks:
        slots_by_shard[block["shard"]].append(block["slot"])
    assert len(slots_by_shard) > 64
    assert all(
        sorted(slots) == list(range(len(slots))) and 18 <= len(slots) <= 21
        for slots in slots_by_shard.values()
    )

    passages = rows(mix.passages(docs), "doc_id", "text")
    assert Counter(word for _, text in passages for word in text.split()) == word_counts
    assert all(text in corpus[doc_id][1] for doc_id, text in passages)
    sampled_twice = [
        (doc_id, text)
        for doc_id, text, _ in corpus
        if text and taken_by_doc[doc_id] == 2 * len(text.split())
    ]
    assert sampled_twice and all(
        passages.count(passage) == 2 for passage in sampled_twice
    )


def test_mix_respects_named_weights_and_seed(spark, corpus):
    first, second = (
        mix_sources(
            documents(spark, corpus),
            {"hot": 3, None: 1},
            scale=0.1,
            block_words=16,
            seed=seed,
        ).usage()
        for seed in (1, 2)
    )
    taken = dict(first.where("taken > 0").groupBy("source").sum("taken").collect())
    assert set(taken) == {"hot", None} and taken["hot"] == pytest.approx(
        3 * taken[None], abs=2
    )
    assert collect_by_id(first) != collect_by_id(second)


def test_counts_duplicate_ids_once_and_excludes_null_ids(spark):
    docs = documents(spark, [(1, "a b"), (1, "a b"), (1, "c"), (None, "d e f")])
    assert rows(
        standard_mix(docs).usage(), "doc_id", "size", "source_size", "taken"
    ) == [(1, 2, 2, 3)]


def test_budget_allocation_respects_caps():
    assert allocate_budget(Fraction(90), [5, 2, 1, 0], [10, 45, 100, 100]) == [
        10,
        45,
        35,
        0,
    ]
    assert allocate_budget(Fraction(90), [1, 1], [10, 20]) == [10, 20]


def test_shard_counts_have_multinomial_variance_and_sum_to_quotas():
    quotas = np.array([500_000, 300_000, 200_000])
    plan = ShardPlan(quotas, quotas, block_words=10, shard_blocks=100, seed=0)
    offsets, counts = np.array(
        [plan.source_counts(shard) for shard in range(plan.shards)]
    ).swapaxes(0, 1)
    assert (counts.sum(axis=0) == quotas // 10).all() and (
        offsets == counts.cumsum(axis=0) - counts
    ).all()
    assert counts.var(axis=0) == pytest.approx([25, 21, 16], rel=0.2)


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permutations_are_bijections(size):
    first, second = (
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
        for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or np.mean(first == second) < 0.3
