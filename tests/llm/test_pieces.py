"""Test sampled encoding, decoding and token counts against pure-Python reference lattices."""

import math
import os
from collections import Counter
from itertools import accumulate
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    column,
    documents,
    generate_prose,
)
from wattledger.llm.lattice import TRIE_DEPTH, PrefixLattice
from wattledger.llm.piece_sampling import decode, encode_sampled
from wattledger.llm.pieces import DEFAULT_MODEL
from wattledger.llm.token_counts import count_tokens


@pytest.fixture(scope="module")
def model() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def steps(model):
    """Return a function that lists the lattice edges leaving a text offset, as (character count, piece ids)."""
    piece_ids = {
        model.id_to_piece(piece_id).replace("▁", " "): piece_id
        for piece_id in range(259, len(model))
    }

    def get_edges(text: str, start: int) -> list[tuple[int, tuple]]:
        prefixes = [
            text[start : start + size]
            for size in range(1, min(16, len(text) - start) + 1)
        ]
        edges = [
            (len(surface), (piece_ids[surface],))
            for surface in prefixes
            if surface in piece_ids
        ]
        return edges + [(1, tuple(3 + byte for byte in text[start].encode()))] * (
            text[start] not in piece_ids
        )

    return get_edges


@pytest.fixture(scope="module")
def texts() -> list:
    rng = Random(1)
    characters = "aet h  \n\r.;é▁日本語ก\U0001f9ea\U0010ffff﻿0"
    return [
        *EDGE_CASE_TEXTS,
        " " * 40,
        *(generate_prose(rng, 40) for _ in range(20)),
        *("".join(rng.choices(characters, k=rng.randint(1, 40))) for _ in range(200)),
        *("a" * (TRIE_DEPTH + delta) for delta in (-2, -1, 0, 1, 1000)),
        *(
            f"so {pattern * 300} on"
            for pattern in ("information", "information", "=", "été", "ного")
        ),
        "".join(rng.choices("aeinrst", k=5000)),
    ]


def test_encode_decode_round_trip_is_lossless(spark, vocabulary, model, texts):
    texts = [*texts, generate_prose(Random(2), 400_000), "a" * 100_000, "é" * 3000]
    encoded_df = encode_sampled(documents(spark, texts), vocabulary).cache()
    assert column(decode(encoded_df, vocabulary), "text") == texts
    for doc_id, record in collect_by_id(encoded_df).items():
        assert record["lossless"] and record["n_pieces"] == len(record["pieces"] or [])
        assert texts[doc_id] == (
            None if record["pieces"] is None else model.decode(record["pieces"])
        )
    encoded_df.unpersist()


def test_sampling_depends_on_key_and_seed_but_not_partitioning(
    spark, vocabulary, texts
):
    texts = [texts[10], *texts]
    baseline = column(
        encode_sampled(documents(spark, texts, partitions=1), vocabulary), "pieces"
    )
    assert (
        column(
            encode_sampled(documents(spark, texts, partitions=7), vocabulary), "pieces"
        )
        == baseline
    )
    assert (
        column(encode_sampled(documents(spark, texts), vocabulary, seed=1), "pieces")[0]
        != baseline[0]
        != baseline[11]
    )


@pytest.mark.parametrize("alpha", [0.0, 0.2])
def test_segmentations_are_sampled_in_proportion_to_weight(
    spark, vocabulary, steps, alpha
):
    def enumerate_paths(text: str, start: int) -> list[tuple]:
        if start == len(text):
            return [()]
        return [
            pieces + rest
            for size, pieces in steps(text, start)
            for rest in enumerate_paths(text, start + size)
        ]

    text, n_samples = "the a\U0001f9ea", 30_000
    weights = {
        path: math.exp(alpha * vocabulary.log_probs[list(path)].sum())
        for path in enumerate_paths(f" {text}", 0)
    }
    encoded_df = encode_sampled(
        documents(spark, [text] * n_samples), vocabulary, alpha=alpha
    )
    observed = Counter(map(tuple, column(encoded_df, "pieces")))
    assert len(weights) > 10 and set(observed) <= set(weights)
    for path, weight in weights.items():
        expected = n_samples * weight / sum(weights.values())
        assert abs(observed[path] - expected) < 4.5 * math.sqrt(expected) + 1


def test_piece_boundaries_in_long_run_match_forward_backward_marginals(
    spark, vocabulary, steps
):
    text = " " + "information" * 60
    alpha = 0.3
    n_samples = 2000
    edges = [
        (start, start + size, math.exp(alpha * vocabulary.log_probs[piece]))
        for start in range(len(text))
        for size, (piece,) in steps(text, start)
    ]
    forward = Counter({0: 1.0})
    backward = Counter({len(text): 1.0})
    for start, end, weight in edges:
        forward[end] += forward[start] * weight
    for start, end, weight in reversed(edges):
        backward[start] += weight * backward[end]

    piece_lengths = list(map(len, vocabulary.surfaces.to_pylist()))
    samples = column(
        encode_sampled(
            documents(spark, [text[1:]] * n_samples), vocabulary, alpha=alpha
        ),
        "pieces",
    )
    observed = Counter(
        end
        for pieces in samples
        for end in accumulate(piece_lengths[piece] for piece in pieces)
    )
    for end in range(1, len(text)):
        expected = n_samples * forward[end] * backward[end] / backward[0]
        assert abs(observed[end] - expected) < 4.5 * math.sqrt(expected) + 1


def test_decode_skips_control_pieces_and_replaces_invalid_bytes(vocabulary, model):
    pieces = pa.array(
        [
            [model.bos_id(), *model.encode("Hi there"), model.eos_id()],
            [3 + 0xFF],
            [],
            None,
        ]
    )
    assert vocabulary.decode(pieces).to_pylist() == ["Hi there", "�", "", None]


def test_token_counts_match_viterbi_path_over_full_text(
    spark, vocabulary, steps, texts
):
    actual = collect_by_id(count_tokens(documents(spark, texts), vocabulary))
    for doc_id, text in enumerate(texts):
        text = f" {text}" if text else ""
        best = [(0, 0)] + [(math.inf, 0)] * len(text)
        for start in range(len(text)):
            for size, pieces in steps(text, start):
                cost = sum(
                    round(-1e6 * vocabulary.log_probs[piece]) for piece in pieces
                )
                best[start + size] = min(
                    best[start + size],
                    (best[start][0] + cost, best[start][1] + len(pieces)),
                )
        assert actual[doc_id]["n_tokens"] == best[-1][1]
        assert actual[doc_id]["log_prob"] == pytest.approx(-1e-6 * best[-1][0])


def test_long_text_token_count_equals_sum_of_parts(spark, vocabulary):
    part = generate_prose(Random(3), 1000)
    part_count, total_count = column(
        count_tokens(documents(spark, [part, " ".join([part] * 900)]), vocabulary),
        "n_tokens",
    )
    assert total_count == 900 * part_count


def test_token_count_is_not_capped_for_text_without_whitespace(spark, vocabulary):
    docs = documents(spark, ["information" * repeats for repeats in (1, 2, 70_001)])
    single_count, double_count, long_count = column(
        count_tokens(docs, vocabulary), "n_tokens"
    )
    assert long_count == single_count + 70_000 * (double_count - single_count)


def test_shared_prefix_maps_to_single_node(vocabulary):
    lattice = PrefixLattice(pa.array([b"there", b"the", b"them", b"to"]), vocabulary)
    assert lattice.nodes == len({"", "t", "th", "the", "ther", "there", "them", "to"})
    assert len(set(lattice.terminals)) == 4
