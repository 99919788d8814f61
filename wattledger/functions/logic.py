"""Helpers for combining boolean column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with SQL ``OR``; false if there are none."""
    return reduce(or_, list(conditions) or [lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with SQL ``AND``; true if there are none."""
    return reduce(and_, list(conditions) or [lit(True)])


def all_not_null(*columns: str) -> Column:
    """Check that all the columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return all_of(col(name).isNotNull() for name in columns)
