"""The decimal type used for prices, volumes, capacities and flows."""

from pyspark.sql import Column
from pyspark.sql.functions import col

DECIMAL = "decimal(18,6)"
MILLION = 1_000_000


def to_millionths(measure: str) -> Column:
    """Scale a measure to integer millionths, which is lossless and makes arithmetic much cheaper than with decimals."""
    return (col(measure) * MILLION).cast("bigint")
