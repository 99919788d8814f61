"""``python -m wattledger.llm QUERY TABLES OUTPUT``: run a corpus query and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wattledger.llm import queries
from wattledger.session import build_session

QUERIES = (
    queries.quality_rules,
    queries.quality_classifier,
    queries.toxicity,
    queries.pii_surrogates,
    queries.license_scan,
    queries.exact_dedup,
    queries.near_dedup,
    queries.source_mix,
    queries.sampled_pieces,
    queries.token_counts,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m wattledger.llm", description="Prepare a text corpus on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "tables", help="the folder of documents.parquet and labels.parquet"
        )
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(spark or build_session(args.master), args.tables).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
