"""End-to-end CLI tests, from initialising an empty warehouse to publishing a delivery day."""

import json

import pytest

from tests.support.builders import make_body
from tests.support.results import rows
from wattledger.cli import main
from wattledger.feeds import FLOW, INTRADAY, PRICE, STANDARD_FEEDS
from wattledger.sources.tables import BATCHES, OUTBOX
from wattledger.sources.warehouse import Warehouse

FEEDS = (*STANDARD_FEEDS, FLOW)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a CLI command against the test warehouse and return its captured output."""

    def run_command(command: str, *arguments, exit_code: int = 0) -> str:
        assert (
            main([command, str(tmp_path / "warehouse"), *map(str, arguments)], spark)
            == exit_code
        )
        return "".join(capsys.readouterr()).strip()

    return run_command


def write_json_lines(path, records):
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(json.dumps(record) + "\n" for record in records))
    return path


def make_responses(first_id: int, value: float) -> list[dict]:
    bodies = (json.dumps(make_body(feed, hours=24, value=value)) for feed in FEEDS)
    return [
        {"id": request_id, "status_code": 200, "content": body}
        for request_id, body in enumerate(bodies, first_id)
    ]


def test_daily_pipeline_end_to_end(spark, tmp_path, run):
    builder = {
        "builder_fn": "daily",
        "url_pattern": "https://feeds.example/{market}/{date}/{areas}",
    }
    endpoint = {
        "market": "M",
        "areas": "UK",
        "url_builder_fn": "daily",
        "date_offset": 1,
    }
    changes = [
        {"change_id": n, "code": f"E{n}", "parser_fn": feed.parser, **endpoint}
        for n, feed in enumerate(FEEDS)
    ]

    run("init")
    run("add-builders", write_json_lines(tmp_path / "builders.json", [builder]))
    changes_path = write_json_lines(
        tmp_path / "changes.json", [*changes, {"change_id": 9}]
    )
    assert run("add-endpoints", changes_path) == "refused 1 changes"
    assert run("queue-daily", "--run-date", "2025-06-01") == "queued 6 requests"
    assert (
        run(
            "fetch",
            "--replay",
            write_json_lines(tmp_path / "recorded.json", make_responses(1, 41.5)),
        )
        == "made 6 calls"
    )
    assert "success" in run("cycle", "--run-day", "2025-06-01")
    assert "41.500000" in run("day", "--date", "2025-06-02")
    assert "[SUCCESS]" in run("sql", "SELECT subject FROM outbox")
    assert run("query", "price_spikes", "--set", "top=3").count("41.500000") == 3

    backfill_args = (
        "--parser",
        *(feed.parser for feed in FEEDS),
        "--first-day",
        "2025-06-02",
        "--last-day",
        "2025-06-02",
    )
    assert run("queue-backfill", *backfill_args) == "queued 6 requests"
    landing_dir = write_json_lines(
        tmp_path / "landing" / "streamed.json", make_responses(7, 43.25)[:4]
    ).parent
    run("stream", "ingest", landing_dir)
    write_json_lines(landing_dir / "late.json", make_responses(7, 43.25)[4:])
    assert run("process", "--landing", landing_dir) == "accepted 2, rejected 0"
    assert (
        run("process")
        == run("replay-failures", "--also", "intraday")
        == "accepted 0, rejected 0"
    )
    assert "43.250000" in run(
        "sql", "SELECT max(uk_gbp) FROM latest_da_combined", "--date", "2025-06-02"
    )
    assert run("queue-gaps", "--through", "2025-06-04") == "queued 12 requests"

    run("query", "price_revisions", "--output", tmp_path / "revisions")
    assert spark.read.parquet(str(tmp_path / "revisions")).count() == 24
    assert "latest_da_flow" in run(
        "export", tmp_path / "csv", "--view", "latest_da_flow", "typo", exit_code=1
    )

    for job in ("check", "publish", "write-outbox"):
        run(job, "--first-day", "2025-06-01", "--last-day", "2025-06-02")
    run("purge", "--before", "2025-07-01")
    run("reset", "flow")
    assert "api_request_log" in run("compact", "--min-writes", "2")
    assert "da_batch" in run("reclaimable")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert warehouse.read(BATCHES).count() == 4
    assert rows(warehouse.read(OUTBOX), "outcome") == [("silent",), ("success",)]


def test_market_with_custom_areas_and_additional_feed(tmp_path, run):
    def make_response(request_id: int, feed, value: float) -> dict:
        body = json.dumps(make_body(feed, hours=24, value=value)).replace("UK", "NL")
        return {"id": request_id, "status_code": 200, "content": body}

    layout_args = ("--areas", "NL", "BE", "--zone", "Europe/Amsterdam")
    day_args = ("--last-day", "2025-06-01")
    intraday_change = {
        "change_id": 1,
        "code": "ID",
        "url_builder_fn": "build_da_vol_url",
        "parser_fn": INTRADAY.parser,
    }
    run("init")
    run("add-market", "M", "--base-url", "https://feeds.example", "--areas", "NL", "BE")
    run("add-endpoints", write_json_lines(tmp_path / "changes.json", [intraday_change]))
    for count in (1, 0):
        assert (
            run("configure-endpoints", "--code", "ID", "--no-active")
            == f"changed {count} endpoints"
        )
    assert "JSON object" in run(
        "configure-endpoints", "--code", "ID", "--headers", "[]", exit_code=2
    )
    replay_path = write_json_lines(
        tmp_path / "recorded.json",
        [make_response(n, feed, 41.5) for n, feed in enumerate(FEEDS, 1)],
    )
    assert "success" in run(
        "schedule", *day_args, "--replay", replay_path, *layout_args
    )

    backfill_args = "--first-day", "2025-06-02", "--last-day", "2025-06-03"
    assert (
        run("queue-backfill", "--parser", PRICE.parser, INTRADAY.parser, *backfill_args)
        == "queued 4 requests"
    )
    late_responses = [
        make_response(7, PRICE, 43.25),
        make_response(8, INTRADAY, 1),
        make_response(10, INTRADAY, 2),
    ]
    landing_dir = write_json_lines(
        tmp_path / "landing" / "late.json", [*late_responses, {"id": "no number"}]
    ).parent
    run("stream", "ingest-to-served", landing_dir, "--also", "intraday", *layout_args)
    assert "no number" in run("damaged", landing_dir)
    first_row = run(
        "sql",
        "SELECT time_window_gmt, nl_gbp FROM served_combined ORDER BY delivery_start LIMIT 1",
        *layout_args,
    )
    assert "02:00 - 03:00" in first_row and "43.250000" in first_row
    assert run("restate", *day_args, *layout_args, "--show", 50).count("nl_gbp") == 24
    run("purge", "--before", "2025-07-01", "--also", "intraday")
    assert "48.000000" in run(
        "sql", "SELECT sum(intraday_price) FROM intraday_price_hourly"
    )


def test_import_history(run, awkward_dir):
    run("init", "--history", awkward_dir, "--without-loads")
    assert "2025-10-26" not in run("day", "--date", "2025-10-26")
    run("import-history", awkward_dir)
    run("backfill-states")
    assert "2025-10-26" in run("day", "--date", "2025-10-26")


def test_init_from_history(run, awkward_dir):
    run("init", "--history", awkward_dir)
    assert (
        run("process", "--only", "intraday", "--statuses", 200, 299)
        != "accepted 0, rejected 0"
    )
    assert "parse_intraday" not in run("query", "pending_requests", "--show", 1000)


def test_user_errors_print_single_line_message(run):
    assert "not a warehouse" in run("process", exit_code=2)
    run("init")
    for expected_message, *arguments in [
        ("already in use", "init"),
        (
            "--code or --parser",
            "queue-backfill",
            "--first-day",
            "2025-06-01",
            "--last-day",
            "2025-06-02",
        ),
        ("takes top", "query", "price_spikes", "--set", "limit=3"),
        ("`nope`", "sql", "SELECT nope FROM latest_da_prices"),
    ]:
        last_line = run(*arguments, exit_code=2).splitlines()[-1]
        assert last_line.startswith("wattledger: ") and expected_message in last_line


@pytest.mark.parametrize(
    "arguments", ["day x --date 2025-13-01", "queue-daily x --run-date today"]
)
def test_rejects_malformed_dates_before_spark_starts(arguments):
    with pytest.raises(SystemExit):
        main(arguments.split())
