"""A slow, pure-Python reference parser for a single response body, used to verify the Spark expressions."""

import itertools
import json
import re
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from wattledger.feeds import Feed, Field

ABSENT = object()


class RejectedBodyError(Exception):
    pass


def _raise_invalid(*_):
    raise ValueError


def strict_loads(text: str | None):
    def reject_duplicate_keys(pairs):
        return dict(pairs) if len(dict(pairs)) == len(pairs) else _raise_invalid()

    number_hooks = {
        "parse_float": Decimal,
        "parse_int": Decimal,
        "parse_constant": _raise_invalid,
    }
    return json.loads(
        text or "", object_pairs_hook=reject_duplicate_keys, **number_hooks
    )


def get_member(container, key: str, default=None):
    return container.get(key, default) if isinstance(container, dict) else default


def _parse_decimal(value) -> Decimal:
    number = Decimal(value) if isinstance(value, (Decimal, str)) else _raise_invalid()
    rounded = number.quantize(Decimal("0.000001"), ROUND_HALF_UP)
    return (
        rounded if rounded.is_finite() and abs(rounded) < 10**12 else _raise_invalid()
    )


def _parse_int(value) -> int:
    is_int_like = isinstance(value, str) or (
        isinstance(value, Decimal) and value == int(value)
    )
    return (
        int(value)
        if is_int_like and -(2**31) <= int(value) < 2**31
        else _raise_invalid()
    )


def _parse_date(value) -> date:
    return date.fromisoformat(value) if len(value) == 10 else _raise_invalid()


def _parse_timestamp(value) -> datetime:
    iso_match = re.fullmatch(r"[\d-]{10}T[\d:]{8}(\.\d{1,7})?(Z|[+-][\d:]+)", value)
    return (
        datetime.fromisoformat(value).astimezone(UTC) if iso_match else _raise_invalid()
    )


def _text(value) -> str:
    return str(value) if isinstance(value, (str, Decimal)) else json.dumps(value)


_PARSERS_BY_TYPE = {
    "decimal(18,6)": _parse_decimal,
    "int": _parse_int,
    "date": _parse_date,
    "timestamp": _parse_timestamp,
    "string": _text,
}


def read(value, data_type: str):
    try:
        return None if value is None else _PARSERS_BY_TYPE[data_type](value)
    except (ValueError, TypeError, InvalidOperation):
        raise RejectedBodyError("bad_value") from None


def _get_container(parent, key: str, expected_type: type):
    value = get_member(parent, key, ABSENT)
    if value is not ABSENT and not isinstance(value, expected_type):
        raise RejectedBodyError("bad_shape")
    return expected_type() if value is ABSENT else value


def _fields(source, fields: tuple[Field, ...]) -> list:
    return [read(get_member(source, field.key), field.data_type) for field in fields]


def load(feed: Feed, text: str | None) -> tuple[dict, list[tuple]]:
    """Parse a response body into its header and rows, or raise ``RejectedBodyError`` with the error code."""
    try:
        body = strict_loads(text)
    except ValueError:
        raise RejectedBodyError("invalid_json") from None
    if not isinstance(body, dict):
        raise RejectedBodyError("bad_shape")
    period_entries = [
        (period, entries)
        for period in _get_container(body, feed.period_list, list)
        for entries in itertools.product(
            *(
                _get_container(period, area_map.key, dict).items()
                for area_map in feed.area_maps
            )
        )
    ]

    header, rows = _fields(body, feed.header), []
    for period, entries in period_entries:
        row = _fields(period, feed.period_fields)
        for area_map, (area, value) in zip(feed.area_maps, entries, strict=True):
            if area_map.number and not isinstance(value, Decimal):
                raise RejectedBodyError("bad_value")
            raw_measures = (
                [value]
                if area_map.number
                else [get_member(value, key) for key in area_map.members]
            )
            row += [area, *(read(measure, "decimal(18,6)") for measure in raw_measures)]
        rows.append(tuple(row))

    for fields, values in [
        (feed.header, header),
        *((feed.period_fields, row) for row in rows),
    ]:
        if any(
            field.required and value is None
            for field, value in zip(fields, values, strict=False)
        ):
            raise RejectedBodyError("missing_required")
    if len(
        {row[0] if feed.one_row_per_period else (row[0], row[2]) for row in rows}
    ) < len(rows):
        raise RejectedBodyError("duplicate_key")
    header_pairs = zip(feed.header, header, strict=True)
    return {
        field.column: field.default if value is None else value
        for field, value in header_pairs
    }, rows
