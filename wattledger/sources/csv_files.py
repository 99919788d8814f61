"""CSV exports that round-trip losslessly.

Each export of a table is written to the next numbered subdirectory of ``<export_dir>/<table>``, and the highest
completed version is the current export. A failed export therefore leaves the previous one in place.
"""

from pyspark.sql import DataFrame, SparkSession

from wattledger.sources.files import SUCCESS_MARKER_OPTIONS, SUCCESS_FILE, Folder
from wattledger.sources.landing import TIMESTAMP_FORMAT
from wattledger.sources.tables import Table

# Quoting follows RFC 4180. Null is written as an empty field, and an empty string as a pair of quotes.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
# The reader converts empty fields to nullValue, then nullValue to null. With the default nullValue (an empty
# string), quoted empty strings would also be read as null.
_CSV_READ_OPTIONS = {
    "multiLine": True,
    "mode": "FAILFAST",
    "enforceSchema": False,
    "nullValue": "\uffff",
}


def _list_export_versions(
    table_dir: Folder, marker_file: str | None = None
) -> list[str]:
    return [name for name in table_dir.subfolders(marker_file) if name.isdecimal()]


def write_export(df: DataFrame, export_dir: str, table: Table) -> str:
    """Write ``df`` as the table's next export version and return the output directory."""
    table_dir = Folder(df.sparkSession, export_dir) / table.name
    version_dir = (
        table_dir
        / f"{1 + max(map(int, _list_export_versions(table_dir)), default=0):06d}"
    )
    table.conform(df).write.options(
        **_CSV_OPTIONS, **SUCCESS_MARKER_OPTIONS, timestampFormat=TIMESTAMP_FORMAT
    ).csv(version_dir.path)
    return version_dir.path


def read_export(spark: SparkSession, export_dir: str, table: Table) -> DataFrame:
    """Read the table's latest completed export. A malformed record or an unexpected header fails the read."""
    table_dir = Folder(spark, export_dir) / table.name
    completed_versions = _list_export_versions(table_dir, SUCCESS_FILE)
    if not completed_versions:
        raise FileNotFoundError(f"{table_dir.path} holds no finished export")
    return (
        spark.read.schema(table.ddl)
        .options(**_CSV_OPTIONS, **_CSV_READ_OPTIONS)
        .csv((table_dir / max(completed_versions, key=int)).path)
    )
