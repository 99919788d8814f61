"""Coverage and consistency checks for stored batches."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.feeds import CAPACITY, FLOW, PRICE, Feed
from wattledger.operators import batch_audits
from wattledger.operators.latest import feed_batches, latest_rows, batches_with_stats
from wattledger.sources.tables import BATCHES, REQUEST_LOG
from wattledger.sources.warehouse import open_tables


def flow_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flow batch count and date range per reporting area."""
    return batch_audits.area_coverage(feed_batches(open_tables(spark, data_dir), FLOW))


def price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row density of each area's price history."""
    return batch_audits.row_density(
        open_tables(spark, data_dir).read(PRICE.period_table)
    )


def day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each area's latest prices cover the full delivery day, accounting for DST transitions."""
    tables = open_tables(spark, data_dir)
    return batch_audits.day_completeness(
        feed_batches(tables, PRICE), tables.read(PRICE.period_table)
    )


def lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the request log's lineage and the stored data."""
    tables = open_tables(spark, data_dir)
    return batch_audits.lineage_mismatches(
        tables.read(REQUEST_LOG), batches_with_stats(tables)
    )


def stale_latest_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose latest batch is older or smaller than a batch it superseded."""
    return batch_audits.stale_latest_batches(
        batches_with_stats(open_tables(spark, data_dir))
    )


def redundant_batches(
    spark: SparkSession, data_dir: str, feed: Feed = PRICE
) -> DataFrame:
    """Find duplicate batches created by re-fetches, as candidates for deletion."""
    tables = open_tables(spark, data_dir)
    return batch_audits.duplicate_batches(
        feed_batches(tables, feed), tables.read(feed.period_table)
    )


def header_totals_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find capacity and flow batches whose published daily totals do not match their period rows."""
    input_dfs = map(
        open_tables(spark, data_dir).read,
        (BATCHES, CAPACITY.period_table, FLOW.period_table),
    )
    return batch_audits.header_total_mismatches(*input_dfs)


def flow_mirror_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether both ends of each link report the same flow."""
    return batch_audits.flow_symmetry_mismatches(
        latest_rows(open_tables(spark, data_dir), FLOW, per=["delivery_area"])
    )
