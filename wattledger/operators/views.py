"""The six serving views: the latest load of each feed pivoted by area, plus a combined view of all feeds."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, coalesce, col, lit, when

from wattledger.feeds import CAPACITY, FLOW, INDEX, PRICE, STANDARD_FEEDS, VOLUME, Feed
from wattledger.functions.clock import (
    HOME_ZONE,
    Day,
    day_or_today,
    parse_day,
    window_label,
)
from wattledger.functions.measures import DECIMAL
from wattledger.operators.frames import union_all
from wattledger.operators.latest import DELIVERY_DAY_COLUMNS, DAY_KEY, served_batches
from wattledger.operators.pruning import (
    BatchSelection,
    build_date_filter,
    select_batches,
)
from wattledger.sources.tables import BATCHES, HIDDEN_COLUMN, Table, TableReader

FEED_VIEWS = {
    "latest_da_prices": PRICE,
    "latest_da_idx_prices": INDEX,
    "latest_da_volumes": VOLUME,
    "latest_da_capacity": CAPACITY,
    "latest_da_flow": FLOW,
}
COMBINED_VIEW = "latest_da_combined"
VIEW_NAMES = (*FEED_VIEWS, COMBINED_VIEW)

# Leading columns of every view. Despite its name, time_window_gmt follows daylight saving time.
KEY_COLUMNS = {
    "market": "string",
    "delivery_date": "date",
    "time_window_gmt": "string",
    "delivery_start": "timestamp",
    "delivery_end": "timestamp",
}
_PERIOD_KEYS = ["delivery_start", "delivery_end"]


@dataclass(frozen=True)
class Measure:
    """A view column derived from a source column, optionally restricted to one area."""

    name: str
    source: str
    area: str | None = None


@dataclass(frozen=True)
class Layout:
    """The areas to pivot into columns (home area first, then its neighbour) and the time zone for period labels.

    A day's latest capacity load is served regardless of its area, unless ``capacity_area`` is set.
    """

    areas: tuple[str, ...] = ("UK", "NO2")
    zone: str = HOME_ZONE
    capacity_area: str | None = None

    def __post_init__(self) -> None:
        if len(self.areas) < 2 or len(set(map(_area_prefix, self.areas))) < len(
            self.areas
        ):
            raise ValueError(
                f"views need two or more areas with different column names, got {self.areas}"
            )

    def measures(self, feed: Feed, combined: bool = False) -> list[Measure]:
        """Return a feed's measures for its own view or for the combined view."""
        if feed is CAPACITY:
            # Capacity is fetched for the neighbour, so its imports actually run from home to neighbour and
            # these column names are reversed. They are kept for backward compatibility with existing SQL.
            home, neighbour = map(_area_prefix, self.areas[:2])
            return [
                Measure(f"{neighbour}_to_{home}_mwh", "import_value"),
                Measure(f"{home}_to_{neighbour}_mwh", "export_value"),
            ]
        areas, suffixes = {
            PRICE: (self.areas, {"gbp": "price"}),
            INDEX: (self.areas, {"idx_gbp" if combined else "gbp": "price_index"}),
            VOLUME: (
                sorted(self.areas),
                {"buy_mwh": "buy_mwh", "sell_mwh": "sell_mwh"},
            ),
            FLOW: (
                sorted(self.areas),
                {"total_export_mwh": "flow_export", "total_import_mwh": "flow_import"},
            ),
        }[feed]
        return [
            Measure(f"{_area_prefix(area)}_{suffix}", source, area)
            for area in areas
            for suffix, source in suffixes.items()
        ]

    def table(self, view: str) -> Table:
        """Return a view's table definition, for storing it or reading back an export."""
        combined = view == COMBINED_VIEW
        feeds = STANDARD_FEEDS if combined else [_get_view_feed(view)]
        measures = {
            measure.name: DECIMAL
            for feed in feeds
            for measure in self.measures(feed, combined)
        }
        return Table(
            view, KEY_COLUMNS | measures, key=DAY_KEY, never_null=DAY_KEY, few_keys=True
        )


def measure_total(df: DataFrame) -> Column:
    """Return the row-wise sum of a view's measures, or null if they are all null."""
    measures = [col(name) for name in df.columns if name not in KEY_COLUMNS]
    return when(
        coalesce(*measures).isNotNull(),
        sum(coalesce(value, lit(0)) for value in measures),
    )


def _get_view_feed(view: str) -> Feed:
    if view not in FEED_VIEWS:
        raise ValueError(f"unknown view {view!r}; choose among {', '.join(VIEW_NAMES)}")
    return FEED_VIEWS[view]


def _area_prefix(area: str) -> str:
    return re.sub(r"[^a-z0-9]", "_", area.lower())


DEFAULT_LAYOUT = Layout()


@dataclass(eq=False)
class LatestViews:
    """The serving views over a set of tables. Values are not converted or resampled, and row order is not guaranteed.

    Date-partitioned period rows are joined to their headers on date and batch id, so any ``delivery_date`` filter
    prunes the partitions of every table. Legacy rows without a date are pruned only through :meth:`on_date` and
    :meth:`on_days`, by batch id.
    """

    _tables: TableReader
    _layout: Layout = DEFAULT_LAYOUT
    # Optional filters: a delivery date predicate, and specific market days within those dates.
    _dates: Column | None = None
    _market_days: DataFrame | None = None
    _selection: BatchSelection | None = None
    # Caller-supplied served batches and their period rows, used instead of reading the tables.
    _given: tuple[DataFrame, Mapping[Feed, DataFrame]] | None = None

    def on_date(
        self, day: Day | None = None, run_date: Day | None = None
    ) -> "LatestViews":
        """Return the views for one delivery date, by default the day after ``run_date``, which defaults to today."""
        day = (
            day_or_today(run_date) + timedelta(days=1)
            if day is None
            else parse_day(day)
        )
        return LatestViews(self._tables, self._layout, col("delivery_date") == day)

    def on_days(self, days: DataFrame) -> "LatestViews":
        """Return the views for the given distinct ``market`` and ``delivery_date`` pairs."""
        return LatestViews(
            self._tables,
            self._layout,
            build_date_filter(days, "delivery_date"),
            days.select(*DELIVERY_DAY_COLUMNS),
        )

    def on_all_days(self) -> "LatestViews":
        """Return the views for all dates, precomputing the served batches to avoid shuffling other batches' rows."""
        return LatestViews(self._tables, self._layout, lit(True))

    def of_batches(
        self, latest_batches: DataFrame, periods_by_feed: Mapping[Feed, DataFrame]
    ) -> "LatestViews":
        """Return the views for a subset of :meth:`winners`, reading their rows from ``periods_by_feed``."""
        return replace(self, _given=(latest_batches, periods_by_feed))

    def named(self, view: str) -> DataFrame:
        """Return a view by name, which must be one of :data:`VIEW_NAMES`."""
        return (
            self.combined() if view == COMBINED_VIEW else self.of(_get_view_feed(view))
        )

    def of(self, feed: Feed) -> DataFrame:
        """Return a feed's latest periods. Those reported only for areas outside the layout have null measures."""
        measures = self._layout.measures(feed)
        latest_batches, periods_by_feed, join_keys = self._sources(
            [feed], col("feed") == feed.name
        )
        # Period rows compress so well that they look small on disk. The hint keeps Spark from broadcasting them.
        periods = _pivot_by_period(
            feed, periods_by_feed[feed], join_keys, measures
        ).hint("merge")
        df = periods.join(latest_batches, join_keys)
        if feed is FLOW:
            df = df.groupBy(*DELIVERY_DAY_COLUMNS, *_PERIOD_KEYS).agg(
                *_pivot_aggregates(measures, "flow_area")
            )
        return self._present(df, measures)

    def combined(
        self, keep_unpriced: bool = False, earlier: DataFrame | None = None
    ) -> DataFrame:
        """Combine all feeds into one wide row for each period of the latest prices.

        Other feeds are matched on market, date, start and end; a null end never matches.
        Unioning the feeds takes one join and one aggregation, whereas joining five views would take nine joins.

        ``keep_unpriced`` adds the periods where only other feeds have values, flagged in ``HIDDEN_COLUMN``.
        ``earlier`` is a previous ``keep_unpriced`` result for the same market days, used as a fallback for any feed
        that has no batch in these views on a given day.
        """
        measures = {
            feed: self._layout.measures(feed, combined=True) for feed in STANDARD_FEEDS
        }
        in_layout = (col("feed") != FLOW.name) | col("flow_area").isin(
            *self._layout.areas
        )
        latest_batches, periods_by_feed, join_keys = self._sources(
            STANDARD_FEEDS, in_layout
        )

        def pivot_feed(feed: Feed) -> DataFrame:
            df = periods_by_feed[feed]
            if feed is not PRICE:
                df = df.where(col("delivery_end").isNotNull())
            if feed in (INDEX, VOLUME):
                df = df.where(col("area_code").isin(*self._layout.areas))
            return _pivot_by_period(feed, df, join_keys, measures[feed]).withColumn(
                "feed", lit(feed.name)
            )

        flow_columns = {
            measure.name: _value_for_area(measure, "flow_area")
            for measure in measures[FLOW]
        }
        unioned_df = (
            union_all(map(pivot_feed, STANDARD_FEEDS))
            .join(latest_batches, [*join_keys, "feed"])
            .withColumns({HIDDEN_COLUMN: col("feed") != PRICE.name, **flow_columns})
        )
        if earlier is not None:
            unioned_df = union_all(
                [unioned_df, self._still_served(earlier, latest_batches)]
            )
        all_measures = [
            measure for feed in STANDARD_FEEDS for measure in measures[feed]
        ]
        # Partitioning by market day keeps a batch's rows together, which compresses far better than by period.
        periods = unioned_df.repartition(*DELIVERY_DAY_COLUMNS).groupBy(
            *DELIVERY_DAY_COLUMNS, *_PERIOD_KEYS
        )
        df = periods.agg(
            bool_and(HIDDEN_COLUMN).alias(HIDDEN_COLUMN),
            *(F.max(measure.name).alias(measure.name) for measure in all_measures),
        )
        if not keep_unpriced:
            return self._present(df.where(~col(HIDDEN_COLUMN)), all_measures)
        has_value = coalesce(*(measure.name for measure in all_measures)).isNotNull()
        return self._present(
            df.where(~col(HIDDEN_COLUMN) | has_value), all_measures, HIDDEN_COLUMN
        )

    def register(self) -> None:
        """Register all six views as temporary views in the Spark session."""
        for name in VIEW_NAMES:
            self.named(name).createOrReplaceTempView(name)

    def sql(self, query: str, **parameters) -> DataFrame:
        """Run a SQL query against the six views, binding ``parameters`` to its ``:name`` markers."""
        self.register()
        return self._tables.spark.sql(query, args=parameters)

    def winners(self, min_batch_id: int | None = None) -> DataFrame:
        """Return the batches that these views serve, optionally only those with an id of at least ``min_batch_id``."""
        headers = self._tables.read_stored(BATCHES, self._dates)
        if min_batch_id is not None:
            headers = headers.where(col("batch_id") >= min_batch_id)
        if self._market_days is not None:
            headers = headers.join(self._market_days, DELIVERY_DAY_COLUMNS, "left_semi")
        if (area := self._layout.capacity_area) is not None:
            headers = headers.where(
                (col("feed") != CAPACITY.name) | (col("delivery_area") == area)
            )
        return served_batches(headers).select(
            "batch_id", "feed", *DELIVERY_DAY_COLUMNS, "flow_area"
        )

    def _sources(
        self, feeds: Sequence[Feed], batch_filter: Column
    ) -> tuple[DataFrame, dict[Feed, DataFrame], list[str]]:
        """Return the served batches matching ``batch_filter``, each feed's period rows, and their join keys.

        Headers are read first. A load writes them last, so their period rows are guaranteed to exist.
        """
        if self._given:
            latest_batches, supplied_periods = self._given
            return (
                latest_batches.where(batch_filter),
                dict(supplied_periods),
                ["batch_id"],
            )
        latest_batches = self.winners()
        periods_by_feed = {
            feed: self._tables.read_stored(feed.period_table, self._dates)
            for feed in feeds
        }
        if all("delivery_date" in df.columns for df in periods_by_feed.values()):
            return (
                latest_batches.where(batch_filter),
                periods_by_feed,
                ["batch_id", "delivery_date"],
            )
        if self._dates is None:
            return latest_batches.where(batch_filter), periods_by_feed, ["batch_id"]
        self._selection = self._selection or select_batches(latest_batches)
        selection = self._selection.where(batch_filter)
        pruned_periods = {
            feed: selection.thin_out(df) for feed, df in periods_by_feed.items()
        }
        return selection.batches, pruned_periods, ["batch_id"]

    def _still_served(self, earlier: DataFrame, latest_batches: DataFrame) -> DataFrame:
        """Return the earlier combined rows, with values superseded by ``latest_batches`` set to null."""
        if self._dates is not None:
            earlier = earlier.where(self._dates)
        update_conditions = {HIDDEN_COLUMN: col("feed") == PRICE.name} | {
            measure.name: (
                col("flow_area") == measure.area
                if feed is FLOW
                else col("feed") == feed.name
            )
            for feed in STANDARD_FEEDS
            for measure in self._layout.measures(feed, combined=True)
        }
        update_flags_df = latest_batches.groupBy(*DELIVERY_DAY_COLUMNS).agg(
            *(
                bool_or(condition).alias(f"_new_{name}")
                for name, condition in update_conditions.items()
            )
        )
        reset_values = dict.fromkeys(update_conditions) | {HIDDEN_COLUMN: True}
        columns = (
            when(col(f"_new_{name}"), reset_values[name])
            .otherwise(col(name))
            .alias(name)
            for name in update_conditions
        )
        return earlier.join(update_flags_df, DELIVERY_DAY_COLUMNS, "left").select(
            *DELIVERY_DAY_COLUMNS, *_PERIOD_KEYS, *columns
        )

    def _present(
        self, df: DataFrame, measures: list[Measure], *extra_columns: str
    ) -> DataFrame:
        labelled_df = df.withColumn(
            "time_window_gmt", window_label(*_PERIOD_KEYS, self._layout.zone)
        )
        return labelled_df.select(
            *KEY_COLUMNS, *(measure.name for measure in measures), *extra_columns
        )


def _pivot_by_period(
    feed: Feed, df: DataFrame, join_keys: list[str], measures: list[Measure]
) -> DataFrame:
    """Pivot a feed to one row per batch and period.

    Areas are pivoted before the join with the headers, which divides the shuffled row count by the number of
    areas. A flow's area is stored in its header, so flows are pivoted after the join.
    """
    if feed in (PRICE, INDEX, VOLUME):
        return df.groupBy(*join_keys, *_PERIOD_KEYS).agg(
            *_pivot_aggregates(measures, "area_code")
        )
    if feed is FLOW:
        return df.select(*join_keys, *_PERIOD_KEYS, "flow_export", "flow_import")
    return df.select(
        *join_keys,
        *_PERIOD_KEYS,
        *(col(measure.source).alias(measure.name) for measure in measures),
    )


def _value_for_area(measure: Measure, area_column: str) -> Column:
    return when(col(area_column) == measure.area, col(measure.source))


def _pivot_aggregates(measures: list[Measure], area_column: str) -> list[Column]:
    return [
        F.max(_value_for_area(measure, area_column)).alias(measure.name)
        for measure in measures
    ]
