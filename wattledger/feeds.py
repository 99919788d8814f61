"""Feed definitions: the schema of each feed's JSON body and its target tables.

One declaration drives validation, flattening and storage, so adding a feed means adding a :class:`Feed`.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

from wattledger.functions.json_values import READABLE_TYPES
from wattledger.functions.measures import DECIMAL
from wattledger.sources.tables import BATCHES, Table


@dataclass(frozen=True)
class Field:
    """A mapping from a JSON key to a target column and data type."""

    key: str
    column: str
    data_type: str = "string"
    required: bool = False
    default: int | str | None = None

    def __post_init__(self) -> None:
        if self.data_type not in READABLE_TYPES:
            raise ValueError(
                f"field {self.key!r} needs one of the types {', '.join(READABLE_TYPES)}"
            )


def required(optional: Field) -> Field:
    """Return a copy of the field marked as required, so bodies without it are rejected."""
    return replace(optional, required=True)


@dataclass(frozen=True)
class AreaMap:
    """A JSON object in each period, keyed by area code.

    Its values are either bare JSON numbers, stored in the column ``number``, or objects whose ``members``
    (JSON key to column) may each be a number, a numeric string, null or absent.
    """

    key: str
    area_column: str
    number: str | None = None
    members: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if bool(self.number) == bool(self.members):
            raise ValueError(f"area map {self.key!r} needs either a number or members")

    @property
    def measures(self) -> list[str]:
        return [self.number] if self.number else list(self.members.values())


MARKET = Field("market", "market")
DELIVERY_DATE = Field("deliveryDateCET", "delivery_date", "date", required=True)
UPDATED_AT = Field("updatedAt", "updated_at", "timestamp")
VERSION = Field("version", "version", "int", default=1)
CURRENCY = Field("currency", "currency")
EXCHANGE_RATE = Field("exchangeRate", "exchange_rate", DECIMAL)
DATA_SOURCE = Field("dataSource", "data_source")
UNIT = Field("unit", "unit")
STATUS = Field("status", "status")
DELIVERY_AREA = Field("deliveryArea", "delivery_area")
TOTAL_IMPORT = Field("totalImport", "total_import", DECIMAL)
TOTAL_EXPORT = Field("totalExport", "total_export", DECIMAL)
TOTAL_NET_POSITION = Field("totalNetPosition", "total_net_pos", DECIMAL)
PERIOD_START = Field("deliveryStart", "delivery_start", "timestamp", required=True)
PERIOD_END = Field("deliveryEnd", "delivery_end", "timestamp")


@dataclass(frozen=True, eq=False)
class Feed:
    """The schema of a response body: header fields and a list of periods, each containing area maps.

    Each period is flattened to the Cartesian product of its maps' entries. Rows must be unique by start time and
    area, or by start time alone with ``one_row_per_period``. Endpoints reference a feed by its ``parser`` name.
    """

    name: str
    parser: str
    header: tuple[Field, ...]
    period_list: str
    area_maps: tuple[AreaMap, ...]
    period_table_name: str
    header_table_name: str = BATCHES.name
    period_fields: tuple[Field, ...] = (PERIOD_START, PERIOD_END)
    one_row_per_period: bool = False

    def __post_init__(self) -> None:
        if DELIVERY_DATE.column not in self.header_columns:
            raise ValueError(
                f"feed {self.name!r} needs a {DELIVERY_DATE.column} header field"
            )
        if len(self.area_maps) > 1 and not self.one_row_per_period:
            raise ValueError(
                f"feed {self.name!r} has several area maps, so it needs one_row_per_period"
            )
        if missing_columns := set(self.header_columns) - set(self.header_table.columns):
            raise ValueError(
                f"feed {self.name!r} needs a header table of its own for {sorted(missing_columns)}"
            )

    @property
    def header_columns(self) -> list[str]:
        return [spec.column for spec in self.header]

    @property
    def main_measure(self) -> str:
        """The measure column that summaries aggregate."""
        return self.area_maps[0].measures[0]

    @cached_property
    def header_table(self) -> Table:
        if self.header_table_name == BATCHES.name:
            return BATCHES
        header_types = {spec.column: spec.data_type for spec in self.header}
        columns = {
            "batch_id": "bigint",
            "feed": "string",
            **header_types,
            "request_id": "bigint",
            "raw": "string",
        }
        return Table(
            self.header_table_name, columns, key=("batch_id",), day=DELIVERY_DATE.column
        )

    @cached_property
    def period_table(self) -> Table:
        columns = {
            "batch_id": "bigint",
            **{spec.column: spec.data_type for spec in self.period_fields},
        }
        for area_map in self.area_maps:
            columns |= {
                area_map.area_column: "string",
                **dict.fromkeys(area_map.measures, DECIMAL),
            }
        annotations = {"area_state": "string"} if "area_code" in columns else {}
        return Table(
            self.period_table_name,
            columns,
            day=DELIVERY_DATE.column,
            annotations=annotations,
        )


PRICE = Feed(
    name="price",
    parser="parse_da_price",
    header=(MARKET, DELIVERY_DATE, UPDATED_AT, CURRENCY, EXCHANGE_RATE, VERSION),
    period_list="multiAreaEntries",
    area_maps=(AreaMap("entryPerArea", "area_code", number="price"),),
    period_table_name="da_price_hourly",
)

INDEX = Feed(
    name="index",
    parser="parse_da_idx_price",
    header=(MARKET, DELIVERY_DATE, UPDATED_AT, CURRENCY, VERSION),
    period_list="multiIndexEntries",
    area_maps=(AreaMap("entryPerArea", "area_code", number="price_index"),),
    period_table_name="da_idx_price_hourly",
)

VOLUME = Feed(
    name="volume",
    parser="parse_da_vol",
    header=(MARKET, DELIVERY_DATE, UPDATED_AT, DATA_SOURCE, UNIT, VERSION),
    period_list="multiAreaEntries",
    area_maps=(
        AreaMap(
            "entryPerArea", "area_code", members={"buy": "buy_mwh", "sell": "sell_mwh"}
        ),
    ),
    period_table_name="da_vol_hourly",
)

CAPACITY = Feed(
    name="capacity",
    parser="parse_da_capacity",
    header=(
        *map(required, (MARKET, DELIVERY_DATE, UPDATED_AT, DELIVERY_AREA, UNIT)),
        TOTAL_IMPORT,
        TOTAL_EXPORT,
    ),
    period_list="capacities",
    area_maps=(
        AreaMap("importsByConnection", "import_connection_area", number="import_value"),
        AreaMap("exportsByConnection", "export_connection_area", number="export_value"),
    ),
    period_table_name="da_capacity_hourly",
    period_fields=(PERIOD_START, required(PERIOD_END)),
    one_row_per_period=True,
)

FLOW = Feed(
    name="flow",
    parser="parse_da_flow",
    header=(
        MARKET,
        DELIVERY_DATE,
        UPDATED_AT,
        DELIVERY_AREA,
        UNIT,
        STATUS,
        VERSION,
        TOTAL_IMPORT,
        TOTAL_EXPORT,
        TOTAL_NET_POSITION,
    ),
    period_list="flows",
    area_maps=(
        AreaMap(
            "byConnectionArea",
            "connection_area",
            members={
                "import": "flow_import",
                "export": "flow_export",
                "netPosition": "net_pos",
            },
        ),
    ),
    period_table_name="da_flow_hourly",
    one_row_per_period=True,
)

STANDARD_FEEDS = (PRICE, INDEX, VOLUME, CAPACITY, FLOW)

# Opt-in: only loaded when passed to a job. Its tables are separate from the day-ahead history.
INTRADAY = Feed(
    name="intraday",
    parser="parse_intraday",
    header=INDEX.header,
    period_list="multiIndexEntries",
    area_maps=(AreaMap("entryPerArea", "area_code", number="intraday_price"),),
    period_table_name="intraday_price_hourly",
    header_table_name="intraday_batch",
)

FEEDS_BY_NAME = {feed.name: feed for feed in (*STANDARD_FEEDS, INTRADAY)}

# The batch and period tables of the standard feeds.
CORE_TABLES = (BATCHES, *(feed.period_table for feed in STANDARD_FEEDS))


def feed_named(name: str) -> Feed:
    """Look up a feed by name, raising ``ValueError`` if it is unknown."""
    if name not in FEEDS_BY_NAME:
        raise ValueError(
            f"unknown feed {name!r}; choose among {', '.join(FEEDS_BY_NAME)}"
        )
    return FEEDS_BY_NAME[name]
