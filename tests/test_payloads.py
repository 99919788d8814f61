"""Tests for response body validation and flattening. All bodies, including the corrupted ones, are synthetic."""

import json
from collections import Counter
from decimal import Decimal
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, to_json

from tests.support import body_model
from tests.support.builders import (
    HOUR,
    parse_utc,
    make_body,
    make_period,
    make_pending_requests,
)
from tests.support.results import collect_records, rows, run_statement
from wattledger.feeds import (
    CAPACITY,
    FLOW,
    INDEX,
    MARKET,
    PRICE,
    STANDARD_FEEDS,
    VOLUME,
    AreaMap,
    Feed,
    Field,
)
from wattledger.functions.json_reader import MAX_DEPTH
from wattledger.functions.json_values import json_part, with_json
from wattledger.operators.payloads import parse_bodies, explode_periods
from wattledger.queries.bodies import payload_preview

NOON = parse_utc("2025-06-02T12:00")


def parse(spark, bodies: list[tuple[Feed, dict | str | None]]):
    table = pa.table(
        {
            "request_id": range(len(bodies)),
            "parser_fn": [feed.parser for feed, _ in bodies],
            "content": pa.array(
                [json.dumps(b) if isinstance(b, dict) else b for _, b in bodies],
                pa.string(),
            ),
        }
    )
    return parse_bodies(spark.createDataFrame(table).repartition(4))


def make_body_with_raw_number(feed: Feed, raw_number: str) -> str:
    """Build a single-period body with the given JSON literal inserted verbatim as its measure."""
    return json.dumps(make_body(feed, hours=1, value="@")).replace('"@"', raw_number)


def make_body_with_periods(feed: Feed, *periods) -> dict:
    return make_body(feed) | {feed.period_list: list(periods)}


def drop_key(source: dict, key: str) -> dict:
    return {name: value for name, value in source.items() if name != key}


def make_body_with_member(key: str, value: str) -> str:
    return f"{VALID_BODY[:-1]}, {key}: {value}}}"


VALID_BODY = json.dumps(make_body(PRICE))
NOON_IN_OSLO_TIME = make_period(PRICE, NOON) | {
    "deliveryStart": "2025-06-02T14:00:00+02:00"
}

# Each case is (feed, body, expected), where expected is an error code or, for a valid body, the row count.
VALIDATION_CASES = {
    "sound": (PRICE, VALID_BODY, 2),
    "blanks around": (PRICE, f"\n {VALID_BODY}\t\r\n", 2),
    "no periods": (PRICE, make_body(PRICE, hours=0), 0),
    "no period list": (INDEX, drop_key(make_body(INDEX), INDEX.period_list), 0),
    "periods that are no objects": (
        PRICE,
        make_body_with_periods(PRICE, 3, None, [], make_period(PRICE, NOON)),
        1,
    ),
    "junk in a period without rows": (
        PRICE,
        make_body_with_periods(PRICE, {"deliveryStart": "?", "entryPerArea": {}}),
        0,
    ),
    "one start for two areas": (
        PRICE,
        make_body_with_periods(
            PRICE, make_period(PRICE, NOON), make_period(PRICE, NOON, areas=["uk"])
        ),
        2,
    ),
    "no end": (
        FLOW,
        make_body_with_periods(FLOW, drop_key(make_period(FLOW, NOON), "deliveryEnd")),
        1,
    ),
    "no imports": (
        CAPACITY,
        make_body_with_periods(
            CAPACITY, make_period(CAPACITY, NOON, "x") | {"importsByConnection": {}}
        ),
        0,
    ),
    "quoted version": (PRICE, make_body(PRICE, version="4"), 2),
    "version in a feed without one": (
        CAPACITY,
        make_body(CAPACITY, version="second"),
        2,
    ),
    "as deep as Spark can hold": (
        PRICE,
        VALID_BODY.replace('"M"', "[" * (MAX_DEPTH - 1) + "]" * (MAX_DEPTH - 1)),
        2,
    ),
    "deeper": (PRICE, VALID_BODY.replace('"M"', "[" * MAX_DEPTH + "]" * MAX_DEPTH), 2),
    "far deeper": (
        PRICE,
        make_body_with_member('"x"', '{"a":[' * 50_000 + "]}" * 50_000),
        2,
    ),
    "repeated key far down": (
        PRICE,
        make_body_with_member('"x"', "[" * 2_000 + '{"a":1,"a":1}' + "]" * 2_000),
        "invalid_json",
    ),
    "long notice": (
        PRICE,
        make_body_with_member('"notice"', '"' + "x" * 20_100_000 + '"'),
        2,
    ),
    "long key": (PRICE, make_body_with_member('"' + "k" * 60_000 + '"', "1"), 2),
    "long number": (PRICE, make_body_with_member('"x"', "7" * 5_000), 2),
    "version with an exponent": (PRICE, make_body_with_member('"version"', "20e-1"), 2),
    "escaped pair": (PRICE, VALID_BODY.replace('"M"', r'"😀 \\ud800"'), 2),
    "escaped half of a pair": (
        PRICE,
        VALID_BODY.replace('"M"', r'"\\\ud83d"'),
        "invalid_json",
    ),
    "null body": (PRICE, None, "invalid_json"),
    "empty body": (PRICE, "", "invalid_json"),
    "cut off": (PRICE, VALID_BODY[:-5], "invalid_json"),
    "text after": (PRICE, VALID_BODY + "<!-- cached -->", "invalid_json"),
    "second value": (PRICE, VALID_BODY + ",1", "invalid_json"),
    "bracket after": (PRICE, VALID_BODY + ",0] x", "invalid_json"),
    "repeated deep key": (
        PRICE,
        VALID_BODY[:-1] + ', "x": [{"a": 1, "\\u0061": 2}]}',
        "invalid_json",
    ),
    "not a number": (PRICE, make_body_with_raw_number(PRICE, "NaN"), "invalid_json"),
    "bottomless": (PRICE, "[" * 100_000, "invalid_json"),
    "array": (PRICE, "[]", "bad_shape"),
    "json null": (PRICE, "null", "bad_shape"),
    "null period list": (PRICE, make_body(PRICE, multiAreaEntries=None), "bad_shape"),
    "null area map": (
        FLOW,
        make_body_with_periods(FLOW, {"byConnectionArea": None}),
        "bad_shape",
    ),
    "shape before value": (
        PRICE,
        make_body(PRICE, multiAreaEntries={}, version="x"),
        "bad_shape",
    ),
    "misshapen exports alone": (
        CAPACITY,
        make_body_with_periods(CAPACITY, {"exportsByConnection": []}),
        "bad_shape",
    ),
    "impossible date": (
        PRICE,
        make_body(PRICE, deliveryDateCET="2025-02-30"),
        "bad_value",
    ),
    "partial date": (PRICE, make_body(PRICE, deliveryDateCET="2025-6"), "bad_value"),
    "instant without zone": (
        PRICE,
        make_body(PRICE, updatedAt="2025-06-01T08:00:00"),
        "bad_value",
    ),
    "fractional version": (PRICE, make_body(PRICE, version=1.5), "bad_value"),
    "version overflow": (PRICE, make_body(PRICE, version=2**31), "bad_value"),
    "quoted price": (PRICE, make_body_with_raw_number(PRICE, '"1.5"'), "bad_value"),
    "null index": (INDEX, make_body_with_raw_number(INDEX, "null"), "bad_value"),
    "true capacity": (
        CAPACITY,
        make_body_with_raw_number(CAPACITY, "true"),
        "bad_value",
    ),
    "true volume": (VOLUME, make_body_with_raw_number(VOLUME, "true"), "bad_value"),
    "rounds into overflow": (
        PRICE,
        make_body_with_raw_number(PRICE, "999999999999.9999995"),
        "bad_value",
    ),
    "infinite": (PRICE, make_body_with_raw_number(PRICE, "1e999"), "bad_value"),
    "endless exponent": (
        VOLUME,
        make_body_with_raw_number(VOLUME, '"1e99999999999999999999"'),
        "bad_value",
    ),
    "quoted price with an exponent": (
        PRICE,
        make_body_with_raw_number(PRICE, '"1e-99"'),
        "bad_value",
    ),
    "value before missing": (PRICE, {"version": "x"}, "bad_value"),
    "empty object": (PRICE, "{}", "missing_required"),
    "no start": (
        VOLUME,
        make_body_with_periods(
            VOLUME, drop_key(make_period(VOLUME, NOON), "deliveryStart")
        ),
        "missing_required",
    ),
    "capacity without unit": (
        CAPACITY,
        make_body(CAPACITY, unit=None),
        "missing_required",
    ),
    "same instant twice": (
        PRICE,
        make_body_with_periods(PRICE, make_period(PRICE, NOON), NOON_IN_OSLO_TIME),
        "duplicate_key",
    ),
    "two connections": (
        FLOW,
        make_body_with_periods(FLOW, make_period(FLOW, NOON, areas=["A", "B"])),
        "duplicate_key",
    ),
}


@pytest.fixture(scope="module")
def verdicts(spark) -> dict:
    parsed_df = parse(
        spark, [(feed, body) for feed, body, _ in VALIDATION_CASES.values()]
    )
    results = rows(parsed_df, "request_id", "error", "row_count")
    return {
        case: (error, row_count)
        for case, (_, error, row_count) in zip(VALIDATION_CASES, results, strict=True)
    }


@pytest.mark.parametrize("case", VALIDATION_CASES)
def test_validation_returns_expected_error_or_row_count(verdicts, case):
    expected = VALIDATION_CASES[case][2]
    assert verdicts[case] == (
        (expected, None) if isinstance(expected, str) else (None, expected)
    )


@pytest.mark.parametrize("feed", STANDARD_FEEDS, ids=lambda feed: feed.name)
def test_numbers_preserve_precision_and_round_half_away_from_zero(spark, feed):
    expected = {
        "123456789012.345678": "123456789012.345678",
        "1.0000005": "1.000001",
        "-1.0000005": "-1.000001",
        "1.25e2": "125",
        "4.9E-7": "0",
        "-7": "-7",
        "1.23456789012345678e11": "123456789012.345678",
        "9.99999999999999999e11": "999999999999.999999",
        "1.00000049999999999e0": "1",
        "1e0002": "100",
        "-1e-99999999999999999999": "0",
        "0e40": "0",
        "0e999999999": "0",
        "2.0000004" + "9" * 1_500: "2",
        "25" + "0" * 1_200 + "e-1201": "2.5",
    }
    if feed in (VOLUME, FLOW):
        expected |= {f'"{number}"': value for number, value in expected.items()}
    parsed_df = parse(
        spark, [(feed, make_body_with_raw_number(feed, number)) for number in expected]
    )
    actual = rows(
        explode_periods(parsed_df, feed.period_table_name, ["request_id"]),
        "request_id",
        feed.main_measure,
    )
    assert actual == list(enumerate(map(Decimal, expected.values())))


def test_parses_header_values(spark):
    bodies = [
        make_body(PRICE, market=" Sør ", currency=7, exchangeRate="0.85"),
        make_body(PRICE, market=True, version=3),
    ]
    parsed_df = parse(spark, [(PRICE, body) for body in bodies])
    actual = rows(
        parsed_df, "market", "currency", "exchange_rate", "version", "updated_at"
    )
    updated_at = parse_utc("2025-06-01T08:00:00.123456")
    assert actual == [
        (" Sør ", "7", Decimal("0.85"), 1, updated_at),
        ("true", None, None, 3, updated_at),
    ]


def test_spark_and_python_parsers_agree_on_valid_and_corrupted_json(spark):
    rng = Random(1)
    valid_json = json.dumps(
        {
            "a": [1, -0.5, True, None, {}, []],
            "b": {"a": 'é\n"😀', "c": False},
            "": 10**20,
        }
    )
    texts = [valid_json]
    for _ in range(3_000):
        offset = rng.randrange(len(valid_json))
        texts.append(
            valid_json[:offset]
            + rng.choice(["", *'[]{},:"\\ \t\x0b0-.a٣'])
            + valid_json[offset + rng.randint(0, 2) :]
        )

    def parse_with_padding(padding: str) -> list:
        bodies = pa.table(
            {
                "id": range(len(texts)),
                "content": [f'{{"x": {padding}, "v": {text}}}' for text in texts],
            }
        )
        return rows(
            with_json(spark.createDataFrame(bodies), ["v"]).select(
                "id", to_json(json_part(key="v"))
            )
        )

    def is_valid_json(text: str) -> bool:
        try:
            value = body_model.strict_loads(f'{{"v": {text}}}')
            return bool(json.dumps(value, ensure_ascii=False, default=str).encode())
        except ValueError:
            return False

    # A number with an exponent triggers the Python fallback parser.
    spark_rows = parse_with_padding("1")
    python_rows = parse_with_padding("1e0")
    assert spark_rows == python_rows
    assert [value is not None for _, value in python_rows] == [
        is_valid_json(text) for text in texts
    ]


def test_values_exceeding_variant_limits_are_previewed_and_stored_losslessly(
    spark, folder_of
):
    nested_json = '{"k\\"":[' * 150 + '"\\n"' + "]}" * 150
    raw_values = ["1e999", "1.23456789012345678e11", "0." + "3" * 60, nested_json]
    folder = folder_of(
        **make_pending_requests(
            {
                request_id: (VOLUME, make_body_with_raw_number(VOLUME, value))
                for request_id, value in enumerate(raw_values)
            }
        )
    )
    for request_id, buy_text, period_json in rows(
        payload_preview(spark, folder.path), "request_id", "buy_text", "period_json"
    ):
        value = body_model.strict_loads(raw_values[request_id])
        assert (
            body_model.strict_loads(buy_text)
            == value
            == body_model.strict_loads(period_json)["entryPerArea"]["UK"]["buy"]
        )

    long_text = "m" * 20_100_000
    long_area = "A" * 60_000
    bodies = [
        VALID_BODY.replace('"M"', nested_json),
        VALID_BODY.replace('"M"', f'"{long_text}"').replace("UK", long_area),
    ]
    parsed_df = parse(spark, [(PRICE, body) for body in bodies])
    periods_df = explode_periods(parsed_df, PRICE.period_table_name, ["market"]).where(
        "period_no = 1"
    )
    assert rows(periods_df, "market", "area_code") == [
        (long_text, long_area),
        (nested_json, "UK"),
    ]


def test_rejects_invalid_feed_definitions():
    with pytest.raises(ValueError, match="one of the types"):
        Field("a", "a", "float")
    with pytest.raises(ValueError, match="either a number or members"):
        AreaMap("areas", "area")
    with pytest.raises(ValueError, match="delivery_date"):
        Feed("x", "parse_x", (MARKET,), "periods", PRICE.area_maps, "x_hourly")
    with pytest.raises(ValueError, match="header table of its own"):
        Feed(
            "x",
            "parse_x",
            (*PRICE.header, Field("a", "a")),
            "periods",
            PRICE.area_maps,
            "x_hourly",
        )
    with pytest.raises(ValueError, match="one_row_per_period"):
        Feed("x", "parse_x", PRICE.header, "periods", CAPACITY.area_maps, "x_hourly")


EDGE_CASE_VALUES = [
    *(
        None,
        True,
        [],
        {},
        "",
        "n/a",
        "41.5",
        "-.5",
        "1e3",
        0,
        7,
        -2.5,
        1e12,
        3e9,
        0.00000049,
    ),
    *(
        "2025-06-02",
        "2025-06-31",
        "2025-06-02T01:00:00Z",
        "2025-06-02T03:00:00.0000009+02:00",
    ),
    *(
        "2025-06-02 01:00:00Z",
        "2025-06-02T01:00Z",
        "2025-06-02T25:00:00Z",
        "2025-06-02T01:00:00Z\n",
    ),
]


def make_fuzzed_body(rng: Random, feed: Feed) -> str:
    """Build a body with up to three random values replaced, removed or copied to a lowercase key."""
    body = make_body(feed, hours=3, version=1, exchangeRate=0.8, totalImport=4)
    for _ in range(rng.randint(0, 3)):
        parent = body
        key = rng.choice(
            [*body, *([feed.period_list] * 12 if feed.period_list in body else [])]
        )
        while (
            isinstance(parent[key], (dict, list))
            and parent[key]
            and rng.random() < 0.85
        ):
            parent = parent[key]
            key = rng.choice(
                list(parent) if isinstance(parent, dict) else range(len(parent))
            )
        action = rng.random()
        if action < 0.2:
            del parent[key]
        elif action < 0.3 and isinstance(parent, dict):
            parent[key.lower()] = parent[key]
        else:
            parent[key] = rng.choice(EDGE_CASE_VALUES)
    return json.dumps(body)


@pytest.mark.parametrize("feed", STANDARD_FEEDS, ids=lambda feed: feed.name)
def test_parsing_fuzzed_bodies_matches_python_reference(spark, feed):
    rng = Random(feed.name)
    bodies = [make_fuzzed_body(rng, feed) for _ in range(1_500)]
    non_string_columns = [
        field.column for field in feed.header if field.data_type != "string"
    ]
    expected_errors = []
    expected_headers = []
    expected_periods = []
    for request_id, body in enumerate(bodies):
        try:
            header, period_rows = body_model.load(feed, body)
            expected_headers.append(
                (
                    request_id,
                    len(period_rows),
                    *(header[name] for name in non_string_columns),
                )
            )
            expected_periods += [(request_id, *row) for row in period_rows]
        except body_model.RejectedBodyError as error:
            expected_errors.append((request_id, str(error)))

    parsed_df = parse(spark, [(feed, body) for body in bodies])
    valid_df = parsed_df.where(col("error").isNull())
    periods_df = explode_periods(valid_df, feed.period_table_name, ["request_id"]).drop(
        "period_no"
    )
    assert {code for _, code in expected_errors} == {
        "bad_shape",
        "bad_value",
        "missing_required",
        "duplicate_key",
    }
    assert (
        rows(parsed_df.where(col("error").isNotNull()), "request_id", "error")
        == expected_errors
    )
    assert (
        rows(valid_df, "request_id", "row_count", *non_string_columns)
        == expected_headers
    )
    assert Counter(rows(periods_df)) == Counter(expected_periods)


def test_large_body_is_fully_validated(spark):
    areas = [f"A{i}" for i in range(300)]
    periods = [make_period(PRICE, NOON + i * HOUR / 4, areas=areas) for i in range(200)]
    body_with_duplicate = make_body_with_periods(
        PRICE, *periods, make_period(PRICE, NOON, areas=areas[-1:])
    )
    parsed_df = parse(
        spark,
        [
            (PRICE, make_body_with_periods(PRICE, *periods)),
            (PRICE, body_with_duplicate),
        ],
    )
    assert rows(parsed_df, "request_id", "error", "row_count") == [
        (0, None, 60_000),
        (1, "duplicate_key", None),
    ]


def test_preview_preserves_every_source_entry(spark, data_dir):
    def parse_or_none(value, data_type):
        try:
            return body_model.read(value, data_type)
        except body_model.RejectedBodyError:
            return None

    preview = collect_records(payload_preview(spark, data_dir))
    preview_by_key = {
        (row["request_id"], row["period_no"], row["area_code"]): row for row in preview
    }
    assert len(preview_by_key) == len(preview) > 0
    for request_id, content in rows(run_statement(data_dir, "previewed_bodies")):
        body = body_model.strict_loads(content)
        for period_no, period in enumerate(body.get("multiAreaEntries", []), 1):
            for area, entry in body_model.get_member(
                period, "entryPerArea", {}
            ).items():
                row = preview_by_key.pop((request_id, period_no, area))
                assert body_model.strict_loads(row["period_json"]) == period
                assert row["market"] == parse_or_none(body.get("market"), "string")
                assert row["delivery_date"] == parse_or_none(
                    body.get("deliveryDateCET"), "date"
                )
                assert row["delivery_start"] == parse_or_none(
                    period.get("deliveryStart"), "timestamp"
                )
                assert row["delivery_end"] == parse_or_none(
                    period.get("deliveryEnd"), "timestamp"
                )
                for key in ("buy", "sell"):
                    value, text = body_model.get_member(entry, key), row[f"{key}_text"]
                    assert value == (
                        text
                        if value is None or isinstance(value, str)
                        else body_model.strict_loads(text)
                    )
    assert not preview_by_key
