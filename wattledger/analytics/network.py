"""Graph analyses with areas as vertices and interconnectors as edges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_intersect,
    array_min,
    array_union,
    arrays_overlap,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    least,
    lit,
    size,
    stack,
    struct,
    transform,
    when,
)

from wattledger.functions.measures import DECIMAL
from wattledger.operators.frames import union_all
from wattledger.operators.latest import DELIVERY_DAY_COLUMNS
from wattledger.sources.scratch import materialize


def _build_adjacency_lists(flow_batches: DataFrame, flows: DataFrame) -> DataFrame:
    """Build an undirected adjacency list per market and area from the links in all flow batches."""
    links = (
        flows.select("batch_id", "connection_area")
        .distinct()
        .join(flow_batches, "batch_id")
        .where(col("delivery_area") != col("connection_area"))
    )
    bidirectional_edges = stack(
        lit(2), "delivery_area", "connection_area", "connection_area", "delivery_area"
    )
    return (
        links.select("market", bidirectional_edges.alias("area_code", "neighbour"))
        .groupBy("market", "area_code")
        .agg(collect_set("neighbour").alias("neighbours"))
    )


def _find_connected_components(members: Column) -> Column:
    """Split an array of areas and their neighbours into connected components, using only edges within the array."""

    def closed_neighbourhood(member: Column) -> Column:
        return array_append(
            array_intersect(member["neighbours"], members["area_code"]),
            member["area_code"],
        )

    def merge_components(components: Column, neighbourhood: Column) -> Column:
        overlapping = F.filter(
            components, lambda component: arrays_overlap(component, neighbourhood)
        )
        disjoint = F.filter(
            components, lambda component: ~arrays_overlap(component, neighbourhood)
        )
        return concat(disjoint, array(array_union(flatten(overlapping), neighbourhood)))

    merged = aggregate(
        transform(members, closed_neighbourhood),
        array().cast("array<array<string>>"),
        merge_components,
    )
    return when(size(members) == 1, array(members["area_code"])).otherwise(merged)


def find_coupled_zones(
    prices: DataFrame, flow_batches: DataFrame, flows: DataFrame
) -> DataFrame:
    """Find each period's zones of connected areas with the same clearing price, labelled by their lowest area code.

    Areas can only share a zone if they have the same price, period and current batch. Such a group is bounded
    by one period of one response body, so its components are computed within a row, without iterative joins.
    """
    period_key = [*DELIVERY_DAY_COLUMNS, "delivery_start"]
    return (
        prices.join(
            _build_adjacency_lists(flow_batches, flows), ["market", "area_code"]
        )
        .groupBy(*period_key, "price")
        .agg(collect_list(struct("area_code", "neighbours")).alias("members"))
        .select(
            *period_key,
            explode(_find_connected_components(col("members"))).alias("zone")
        )
        .withColumns({"zone_code": array_min("zone"), "zone_size": size("zone")})
        .select(
            *period_key, explode("zone").alias("area_code"), "zone_code", "zone_size"
        )
    )


def build_transfer_edges(
    capacity_batches: DataFrame, capacities: DataFrame
) -> DataFrame:
    """Build directed edges from ``origin`` to ``target`` with the maximum ``capacity`` ever offered in any market."""
    import_edge = "import_connection_area", "delivery_area", "import_value"
    export_edge = "delivery_area", "export_connection_area", "export_value"
    return (
        capacities.groupBy(
            "batch_id", "import_connection_area", "export_connection_area"
        )
        .agg(
            F.max("import_value").alias("import_value"),
            F.max("export_value").alias("export_value"),
        )
        .join(capacity_batches, "batch_id")
        .select(
            stack(lit(2), *import_edge, *export_edge).alias(
                "origin", "target", "capacity"
            )
        )
        .where((col("capacity") > 0) & (col("origin") != col("target")))
        .groupBy("origin", "target")
        .agg(F.max("capacity").cast(DECIMAL).alias("capacity"))
    )


def find_widest_paths(edges: DataFrame, source: str) -> DataFrame:
    """Find the maximum single-path capacity and minimum hop count for each area reachable from ``source``.

    Both labels propagate together, Bellman-Ford style. Each iteration relaxes only the outgoing edges of areas
    that just improved. The loop runs until convergence, so paths may have any length.
    """
    edges = materialize(edges.where(col("target") != source))
    paths = edges.where(col("origin") == source).select(
        col("target").alias("area_code"),
        col("capacity").alias("path_capacity"),
        lit(1).alias("hops"),
        lit(True).alias("improved"),
    )
    while not paths.where("improved").isEmpty():
        paths = materialize(_relax_edges(paths, edges))
    return paths.drop("improved")


def _relax_edges(paths: DataFrame, edges: DataFrame) -> DataFrame:
    frontier = paths.where("improved").withColumnRenamed("area_code", "origin")
    candidate_paths = edges.join(frontier, "origin").select(
        col("target").alias("area_code"),
        least("path_capacity", "capacity").alias("path_capacity"),
        (col("hops") + 1).alias("hops"),
    )
    previous_paths = paths.withColumns(
        {"held_capacity": col("path_capacity"), "held_hops": col("hops")}
    )
    is_unchanged = (F.max("path_capacity") == F.max("held_capacity")) & (
        F.min("hops") == F.min("held_hops")
    )
    return (
        union_all([previous_paths, candidate_paths])
        .groupBy("area_code")
        .agg(
            F.max("path_capacity").alias("path_capacity"),
            F.min("hops").alias("hops"),
            (~is_unchanged.eqNullSafe(True)).alias("improved"),
        )
    )
