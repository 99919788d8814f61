"""Landing directories for incoming data files, read in batch or streaming mode.

Each delivery is a subdirectory. Names that start with an underscore are ignored, so a delivery can be staged
under such a name and renamed once it is complete.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from wattledger.sources.tables import Table

# Options by file format. JSON is newline-delimited, and by default would truncate timestamps to milliseconds.
_FORMAT_OPTIONS = {"json": {"lineSep": "\n", "timeZone": "UTC"}, "parquet": {}}
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
LANDING_FORMATS = tuple(_FORMAT_OPTIONS)
_UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), 2**31 - 1
)
_CORRUPT_RECORD_COLUMN = "_damaged"

# Process a backlog in micro-batches of this many bytes to bound the shuffle size per trigger.
DEFAULT_BYTES_PER_TRIGGER = 64 * 2**30


def write_landing(df: DataFrame, output_dir: str, file_format: str = "json") -> None:
    """Write ``df`` to a new directory, preserving all values exactly."""
    options = {**_FORMAT_OPTIONS[file_format], "timestampFormat": TIMESTAMP_FORMAT}
    df.write.format(file_format).options(**options).save(output_dir)


def read_landing(
    spark: SparkSession, landing_dir: str, table: Table, file_format: str = "json"
) -> DataFrame:
    """Read all landed rows, regardless of size. Corrupt JSON records are skipped; see :func:`read_corrupt_records`."""
    return _drop_corrupt_records(
        _load_landing_files(spark.read, landing_dir, table, file_format), file_format
    )


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    table: Table,
    file_format: str = "json",
    bytes_per_trigger: int = DEFAULT_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Read the landing directory as a stream that picks up new files as they arrive."""
    # By default Spark skips files over a week older than the newest one, which could drop late-arriving data.
    reader = spark.readStream.options(
        maxBytesPerTrigger=bytes_per_trigger, maxFileAge="36500d"
    )
    return _drop_corrupt_records(
        _load_landing_files(reader, landing_dir, table, file_format), file_format
    )


def read_corrupt_records(
    spark: SparkSession, landing_dir: str, table: Table
) -> DataFrame:
    """Return each JSON ``line`` that fails to parse against the schema, with its ``file`` and any readable columns."""
    corrupt_df = _load_landing_files(spark.read, landing_dir, table, "json").where(
        col(_CORRUPT_RECORD_COLUMN).isNotNull()
    )
    return corrupt_df.withColumn("file", col("_metadata.file_path")).withColumnRenamed(
        _CORRUPT_RECORD_COLUMN, "line"
    )


def _load_landing_files(
    reader: DataFrameReader | DataStreamReader,
    landing_dir: str,
    table: Table,
    file_format: str,
) -> DataFrame:
    options = {
        **_FORMAT_OPTIONS[file_format],
        **_UNLIMITED_JSON_OPTIONS,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    reader = reader.format(file_format).schema(
        f"{table.ddl}, {_CORRUPT_RECORD_COLUMN} string"
    )
    return reader.options(recursiveFileLookup=True, **options).load(landing_dir)


def _drop_corrupt_records(df: DataFrame, file_format: str) -> DataFrame:
    if file_format != "json":
        return df.drop(_CORRUPT_RECORD_COLUMN)
    # Spark detects corrupt records only in the columns a query reads. Dropping all-null rows prevents column pruning.
    return (
        df.where(col(_CORRUPT_RECORD_COLUMN).isNull())
        .drop(_CORRUPT_RECORD_COLUMN)
        .dropna(how="all")
    )
