"""Helpers for building request URLs and parsing their query parameters."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    nullif,
    regexp_extract,
    replace,
    split,
    transform,
    when,
)

# Patterns that capture the delivery date and area from a request URL.
DATE_PARAMETER = r"date=([0-9]{4}-[0-9]{2}-[0-9]{2})"
AREA_PARAMETER = r"deliveryArea=([^&]+)"


def fill_url_template(
    template: Column, day: Column, market: Column, areas: Column
) -> Column:
    """Substitute ``{date}``, ``{market}`` and ``{areas}`` without URL encoding. Return null if any input is null.

    The template is split on ``{market}`` first, so values that look like placeholders are not substituted again.
    """

    def fill_segment(segment: Column) -> Column:
        return replace(
            replace(segment, lit("{date}"), day.cast("string")), lit("{areas}"), areas
        )

    segments = transform(split(template, r"\{market\}"), fill_segment)
    return when(
        day.isNotNull() & areas.isNotNull(),
        call_function("array_join", segments, market),
    )


def _extract_parameter(url: Column | str, pattern: str) -> Column:
    return nullif(regexp_extract(url, pattern, 1), lit(""))


def requested_day(url: Column | str) -> Column:
    """Extract the date parameter as a string, or null if it is missing. It may not be a valid date."""
    return _extract_parameter(url, DATE_PARAMETER)


def requested_area(url: Column | str) -> Column:
    """Extract the delivery area parameter without decoding or splitting it, or null if it is missing."""
    return _extract_parameter(url, AREA_PARAMETER)
