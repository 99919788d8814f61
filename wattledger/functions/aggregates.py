"""Aggregate expressions used by several reports."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, percentile_approx, try_divide

# At this accuracy, approximate quantiles have a relative rank error of at most 0.05 percent.
QUANTILE_ACCURACY = 2_000


def exact_mean(column: Column | str) -> Column:
    """Return the mean of a decimal column as a double. The sum is exact, so row order cannot change the result."""
    return try_divide(F.sum(column).cast("double"), count(column))


def wide_sum(column: Column | str) -> Column:
    """Sum a decimal column at maximum precision; null if there are no values."""
    return F.sum(column).cast("decimal(38,6)")


def has_multiple_values(column: Column | str) -> Column:
    """Check whether a group has more than one distinct value. Unlike a variance, this has no rounding error."""
    return F.min(column) < F.max(column)


def quantile_columns(
    column: Column | str, probabilities: Mapping[str, float]
) -> list[Column]:
    """Return one approximate quantile column per name, all from one mergeable sketch and without interpolation."""
    quantiles = percentile_approx(
        column, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]
