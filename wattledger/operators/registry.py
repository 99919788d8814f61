"""Merge submitted endpoint definitions into the feed registry.

Code matching is case- and whitespace-sensitive. Only the first and last change for each code matter,
and both are found by aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, struct

from wattledger.functions.logic import all_not_null
from wattledger.operators.frames import get_max_id
from wattledger.operators.ordered import with_sequential_id

# Columns set only by a code's first definition, and columns overwritten by each later one.
_INSERT_ONLY_COLUMNS = ("market", "areas", "url_template")
_UPDATABLE_COLUMNS = ("url_builder_fn", "date_offset", "parser_fn")


def _has_required_fields() -> Column:
    return all_not_null("change_id", "code", "parser_fn")


def rejected_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct changes that cannot be merged because they lack an id, a code or a parser."""
    return changes.where(~_has_required_fields()).distinct()


def _collapse_changes(changes: DataFrame, last_wins: bool) -> DataFrame:
    """Collapse the changes to one definition per code. Values are aggregated as structs to preserve nulls."""
    agg_fn = max_by if last_wins else min_by
    return (
        changes.where(_has_required_fields())
        .groupBy("code")
        .agg(
            F.min("change_id").alias("change_id"),
            min_by(struct(*_INSERT_ONLY_COLUMNS), "change_id").alias("once"),
            agg_fn(struct(*_UPDATABLE_COLUMNS), "change_id").alias("updatable"),
        )
        .select("code", "change_id", "once.*", "updatable.*")
    )


def _new_endpoints(
    endpoints: DataFrame, definitions: DataFrame, created_at: Column
) -> DataFrame:
    unregistered_df = definitions.join(endpoints, "code", "left_anti")
    first_id = get_max_id(endpoints.select("endpoint_id")) + 1
    defaults = {
        "http_headers": lit("{}"),
        "is_active": lit(True),
        "created_at": created_at,
    }
    numbered_df = with_sequential_id(
        unregistered_df, "endpoint_id", order=["change_id"], first=first_id
    )
    return numbered_df.withColumns(defaults).select(*endpoints.columns)


def upserted_endpoints(
    endpoints: DataFrame, changes: DataFrame, created_at: Column
) -> DataFrame:
    """Return the registry rows inserted or modified by applying the changes in ``change_id`` order.

    An existing endpoint gets the new builder, offset and parser and becomes active; its other columns are unchanged.
    """
    definitions = _collapse_changes(changes, last_wins=True)
    desired_df = definitions.select(
        "code",
        struct(*_UPDATABLE_COLUMNS, lit(True).alias("is_active")).alias("wanted"),
    )
    updated_df = (
        endpoints.join(desired_df, "code")
        .where(struct(*_UPDATABLE_COLUMNS, "is_active") != col("wanted"))
        .withColumns(
            {name: col("wanted")[name] for name in (*_UPDATABLE_COLUMNS, "is_active")}
        )
        .select(*endpoints.columns)
    )
    return updated_df.unionByName(_new_endpoints(endpoints, definitions, created_at))


def missing_endpoints(
    endpoints: DataFrame, changes: DataFrame, created_at: Column
) -> DataFrame:
    """Build registry rows for unregistered codes, using the first change for each."""
    return _new_endpoints(
        endpoints, _collapse_changes(changes, last_wins=False), created_at
    )
