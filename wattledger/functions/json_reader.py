"""Fallback JSON parser for the rare documents that Spark's parser rejects or would parse lossily.

Spark's parser limits nesting depth and the length of strings, keys and numbers, and reads scientific notation as
doubles. This parser is iterative and has no such limits. It produces the same variant values, except in two cases that
a variant cannot represent: a number that does not fit a 38-digit decimal, and a container nested deeper than
``MAX_DEPTH``. These are encoded as strings with their source text between sentinel markers, which
:func:`wattledger.functions.json_values.source_text` decodes.
"""

import json
import re
from collections.abc import Collection
from decimal import Decimal, InvalidOperation
from itertools import accumulate
from struct import pack

# Spark copies variants recursively, and nesting that its JSON parser still accepts can overflow an executor's stack.
MAX_DEPTH = 200
MAX_DIGITS = 38

# Sentinel markers: pairs of Unicode noncharacters, which are reserved for internal use.
SOURCE_START, SOURCE_END, SOURCE_QUOTE, SOURCE_BACKSLASH = (
    f"﷐{last}" for last in "﷑﷒﷓﷔"
)

_TOKEN = re.compile(
    r"""[ \t\n\r]*+(?:(?P<string>"(?:[^"\\]++|\\.)*+")|(?P<number>-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)"""
    r"|(?P<word>null|true|false)|(?P<mark>[\[\]{},:]))",
    re.ASCII,
)
_VALUE_START_TOKENS = ("string", "number", "word", "[", "{")
_CLOSING_BRACKETS = {"[": "]", "{": "}"}

# Header bytes of Parquet's variant encoding (all sizes and offsets are four bytes), and Spark's variant size limit.
_ENCODED_LITERALS = {"null": b"\x00", "true": b"\x04", "false": b"\x08"}
_DECIMAL = b"\x28"
_STRING = b"\x40"
_ARRAY = b"\x1f"
_OBJECT = b"\x7e"
_METADATA = b"\xc1"
_MAX_VARIANT_BYTES = 128 << 20


def read_variant(text: str, selected_keys: Collection[str]) -> dict[str, bytes] | None:
    """Parse JSON into a single-element variant array; ``None`` if it is invalid, too large or has duplicate keys.

    Top-level fields not in ``selected_keys`` are validated, but only their JSON type is preserved.
    """
    key_ids: dict[bytes, int] = {}
    try:
        value = _encode_container(
            [_encode_json(text, {key.encode() for key in selected_keys}, key_ids)],
            key_ids,
        )
    except ValueError:
        return None
    metadata = _METADATA + _pack_uint32(len(key_ids)) + _pack_with_offsets(key_ids)
    return (
        {"value": value, "metadata": metadata}
        if max(len(value), len(metadata)) <= _MAX_VARIANT_BYTES
        else None
    )


def _encode_json(
    text: str, selected_keys: set[bytes], key_ids: dict[bytes, int]
) -> bytes:
    # One entry per open container: its start offset, the items parsed so far, and its key in the parent.
    stack: list[tuple[int, list | dict, bytes | None]] = []
    position = 0
    expected = _VALUE_START_TOKENS
    key = None
    while token := _TOKEN.match(text, position):
        source, (start, position) = token[token.lastgroup], token.span(token.lastgroup)
        kind = source if token.lastgroup == "mark" else token.lastgroup
        if kind == "string" and "key" in expected:
            key = json.loads(source).encode()
            expected = (":",)
        elif kind not in expected or (kind == ":" and key in stack[-1][1]):
            break
        elif kind in ",:":
            expected = (
                ("key",)
                if kind == "," and isinstance(stack[-1][1], dict)
                else _VALUE_START_TOKENS
            )
        elif kind in _CLOSING_BRACKETS:
            stack.append((start, [] if kind == "[" else {}, key))
            expected = (*_VALUE_START_TOKENS, "]") if kind == "[" else ("key", "}")
        else:
            if kind in "]}":
                start, items, key = stack.pop()
                depth = len(stack) + 1
                value = _encode_container(items, key_ids) if depth <= MAX_DEPTH else b""
                value = (
                    _encode_source_text(text[start:position])
                    if depth == MAX_DEPTH + 1
                    else value
                )
            else:
                value = _ENCODED_LITERALS.get(source) or (
                    _encode_string(json.loads(source))
                    if kind == "string"
                    else _encode_number(source)
                )
            if not stack:
                if text[position:].strip(" \t\n\r"):
                    break
                return value
            parent_start, siblings, _ = stack[-1]
            if isinstance(siblings, list):
                siblings.append(value)
            else:
                siblings[key] = (
                    value
                    if len(stack) > 1 or key in selected_keys
                    else _encode_placeholder(text[start], value)
                )
            expected = (",", _CLOSING_BRACKETS[text[parent_start]])
    raise ValueError("not one JSON value")


def _pack_uint32(*values: int) -> bytes:
    return pack(f"<{len(values)}I", *values)


def _pack_with_offsets(parts: Collection[bytes]) -> bytes:
    return _pack_uint32(*accumulate(map(len, parts), initial=0)) + b"".join(parts)


def _encode_string(text: str) -> bytes:
    encoded = text.encode()
    return _STRING + _pack_uint32(len(encoded)) + encoded


def _encode_source_text(source: str) -> bytes:
    """Encode source text as a sentinel-wrapped string that needs no escaping, so JSON serialisation preserves it."""
    escaped = (
        re.sub(r"[\t\n\r]", "", source)
        .replace('"', SOURCE_QUOTE)
        .replace("\\", SOURCE_BACKSLASH)
    )
    return _encode_string(SOURCE_START + escaped + SOURCE_END)


def _encode_number(source: str) -> bytes:
    try:
        sign, digits, exponent = Decimal(source).as_tuple()
    except InvalidOperation:
        return _encode_source_text(source)
    if max(len(digits) + max(exponent, 0), -exponent) > MAX_DIGITS:
        return _encode_source_text(source)
    unscaled = int(Decimal((sign, digits, max(exponent, 0))))
    return (
        _DECIMAL
        + bytes([max(-exponent, 0)])
        + unscaled.to_bytes(16, "little", signed=True)
    )


def _encode_container(
    items: list[bytes] | dict[bytes, bytes], key_ids: dict[bytes, int]
) -> bytes:
    if isinstance(items, list):
        return _ARRAY + _pack_uint32(len(items)) + _pack_with_offsets(items)
    names = sorted(items)
    ids = (key_ids.setdefault(name, len(key_ids)) for name in names)
    return (
        _OBJECT
        + _pack_uint32(len(names), *ids)
        + _pack_with_offsets([items[name] for name in names])
    )


def _encode_placeholder(first_character: str, value: bytes) -> bytes:
    if first_character in "ntf":
        return value
    return {
        '"': _encode_string(""),
        "[": _encode_container([], {}),
        "{": _encode_container({}, {}),
    }.get(first_character) or _encode_number("0")
