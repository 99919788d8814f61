"""PII pseudonymisation with synthetic surrogates of the same type, gender, script and format.

A secret key orders all values of a domain, such as all ten-digit phone numbers, in a pseudorandom cycle, and each
value's surrogate is its successor. A value therefore never maps to itself, and the identifier mapping is consistent
and one-to-one across the corpus, without a shuffle or a lookup table of the original values.

Collisions are then resolved per document: a surrogate must not match an original value in that document or one already
assigned to another of its entities. This can happen with names, whose domain is small. A colliding entity is assigned
the next available value instead.
"""

import hmac
import re
from collections import defaultdict
from collections.abc import Iterator
from hashlib import shake_256
from itertools import chain, count
from math import isqrt

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wattledger.llm.batches import map_texts
from wattledger.llm.personal_data import PII_PREFILTER_PATTERN, Mention, find_mentions

_FEISTEL_ROUNDS = 10
_OUTPUT_SCHEMA = "text string, n_mentions int, n_collisions int, spans array<struct<kind: string, start: int, end: int>>"


def replace_personal_data(
    docs: DataFrame, key: bytes, passthrough_cols: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Replace PII and return ``passthrough_cols``, the new ``text``, ``n_mentions``, ``n_collisions`` and ``spans``.

    Names, email addresses, phone, card and account numbers, national ids, IP addresses and credentials are replaced.
    ``spans`` holds each surrogate's ``kind`` and its ``start`` and ``end`` code point offsets in the new text. All
    mentions of an entity share one surrogate, formatted to match each mention. Anyone with ``key`` can recover the
    original identifiers.

    Texts without PII, including null and empty ones, are returned unchanged. Long texts are not truncated. Duplicate
    rows get the same result, null ids are passed through, and extra input columns are ignored.
    """
    if not key:
        raise ValueError("surrogates need a secret key")

    def replace_batch(texts: pa.Array) -> dict[str, tuple]:
        prefilter_matches = pc.match_substring_regex(
            texts, PII_PREFILTER_PATTERN
        ).to_pylist()
        rows = [
            _replace(text, key) if may_contain_pii else (text, 0, 0, [])
            for text, may_contain_pii in zip(
                texts.to_pylist(), prefilter_matches, strict=True
            )
        ]
        return dict(
            zip(
                ("text", "n_mentions", "n_collisions", "spans"),
                zip(*rows, strict=True),
                strict=True,
            )
        )

    return map_texts(docs, replace_batch, _OUTPUT_SCHEMA, carry=passthrough_cols)


class KeyedCycle:
    """A keyed cyclic permutation of ``range(size)``, built on a Feistel network over the next larger perfect square."""

    def __init__(self, key: bytes, domain: str, size: int):
        self._key = hmac.digest(key, domain.encode(), "sha256")
        self._size = size
        self._side = isqrt(size) + 1

    def after(self, value: int) -> Iterator[int]:
        """Iterate over the cycle once from the successor of ``value``. Out-of-range values start at a keyed position."""
        position = (
            self._permute(value)
            if value < self._size
            else self._draw(-1, value, self._size)
        )
        return (
            self._permute((position + step) % self._size, inverse=True)
            for step in range(1, self._size + 1)
        )

    def _draw(self, round_idx: int, value: int, modulus: int) -> int:
        digest = shake_256(self._key + f"{round_idx} {value:x}".encode()).digest(
            modulus.bit_length() // 8 + 9
        )
        return int.from_bytes(digest) % modulus

    def _permute(self, value: int, inverse: bool = False) -> int:
        while True:
            halves = list(divmod(value, self._side))
            for round_idx in (
                reversed(range(_FEISTEL_ROUNDS)) if inverse else range(_FEISTEL_ROUNDS)
            ):
                shift = self._draw(round_idx, halves[1 - round_idx % 2], self._side)
                halves[round_idx % 2] = (
                    halves[round_idx % 2] + (-shift if inverse else shift)
                ) % self._side
            value = halves[0] * self._side + halves[1]
            if value < self._size:
                return value


def _replace(text: str, key: bytes) -> tuple[str, int, int, list[tuple]]:
    mentions = find_mentions(text)
    domains = defaultdict(dict)
    for mention in mentions:
        domains[mention.space].setdefault(mention.value, mention)
    doc_words = (
        set(re.findall(r"\w+", text.lower()))
        if any("name" in domain for domain in domains)
        else set()
    )
    assignments = {
        domain: _assign_surrogates(entities, key, doc_words)
        for domain, entities in domains.items()
    }

    parts, spans, input_pos, output_pos = [], [], 0, 0
    for mention in mentions:
        surrogate = _format_surrogate(
            mention, assignments[mention.space][0][mention.value]
        )
        parts += [text[input_pos : mention.start], surrogate]
        output_pos += mention.start - input_pos + len(surrogate)
        spans.append((mention.kind, output_pos - len(surrogate), output_pos))
        input_pos = mention.end
    return (
        "".join(parts) + text[input_pos:],
        len(mentions),
        sum(collisions for _, collisions in assignments.values()),
        spans,
    )


def _assign_surrogates(
    entities: dict[int, Mention], key: bytes, doc_words: set[str]
) -> tuple[dict[int, int], int]:
    """Assign distinct surrogates to a document's entities in one domain. Return the mapping and collision count."""
    first_mention = next(iter(entities.values()))
    cycle = KeyedCycle(key, first_mention.space, first_mention.size)
    used = set(entities)
    surrogates = {}

    def try_assign(value: int, candidate: int) -> bool:
        if (
            is_free := candidate not in used
            and _format_surrogate(entities[value], candidate).lower() not in doc_words
        ):
            used.add(candidate)
            surrogates[value] = candidate
        return is_free

    collisions = [
        value
        for value in sorted(entities)
        if not try_assign(value, next(cycle.after(value)))
    ]
    fallbacks = (
        chain(cycle.after(collisions[0]), count(first_mention.size))
        if collisions
        else iter(())
    )
    for value in collisions:
        while not try_assign(value, next(fallbacks)):
            pass
    return surrogates, len(collisions)


def _format_surrogate(mention: Mention, value: int) -> str:
    """Format ``value`` to match the mention. Overflow values, used once a document exhausts the domain, are hyphenated."""
    overflow, remainder = divmod(value, mention.size)
    return (
        f"{_format_surrogate(mention, overflow - 1)}-{mention.spell(remainder)}"
        if overflow
        else mention.spell(remainder)
    )
