"""Use the request log as a work queue: select pending requests and record their processing outcomes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, current_timestamp, struct, when

from wattledger.sources.tables import REQUEST_LOG

# Inclusive ranges of HTTP status codes whose response bodies should be processed.
StatusRange = tuple[int, int]
ONLY_OK: StatusRange = (200, 200)
ANY_SUCCESS: StatusRange = (200, 299)


def with_parser(request_log: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Return log rows for registered endpoints, active or not, with the endpoint's ``parser_fn`` added."""
    return request_log.join(endpoints.select("endpoint_id", "parser_fn"), "endpoint_id")


def filter_unprocessed(request_log: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Return unprocessed requests with their parser."""
    return with_parser(request_log.where(col("processed_at").isNull()), endpoints)


def filter_failed(request_log: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Return requests rejected by a processing run, with their parser."""
    return with_parser(request_log.where(~col("success")), endpoints)


def filter_usable_responses(
    responses: DataFrame, statuses: StatusRange = ONLY_OK
) -> DataFrame:
    """Filter responses by status code and rename ``id`` to ``request_id``. Does not deduplicate."""
    return responses.where(col("status_code").between(*statuses)).withColumnRenamed(
        "id", "request_id"
    )


def filter_answered(
    requests: DataFrame, responses: DataFrame, statuses: StatusRange = ONLY_OK
) -> DataFrame:
    """Return requests that have a response with an accepted status, without reading response bodies."""
    return requests.join(
        filter_usable_responses(responses, statuses).select("request_id").distinct(),
        "request_id",
    )


def with_response(
    requests: DataFrame, responses: DataFrame, statuses: StatusRange = ONLY_OK
) -> DataFrame:
    """Inner join requests to their deduplicated responses with an accepted status.

    Deduplication starts before the shuffle, and a sort-merge join reuses both that shuffle and its sort.
    The hint also stops Spark from broadcasting the bodies, whose size it underestimates because they compress well.
    """
    deduplicated = filter_usable_responses(responses, statuses).dropDuplicates(
        ["request_id"]
    )
    return requests.join(deduplicated.hint("merge"), "request_id")


def with_outcome(log_entry: Column, lineage: bool = True) -> Column:
    """Return the log entry struct updated with the outcome from the row's parsed body and ``batch_id``.

    A rejection sets the note and preserves the lineage columns; an acceptance does the reverse.
    """
    is_accepted = col("error").isNull()
    updates = {
        "processed_at": current_timestamp(),
        "success": is_accepted,
        "note": coalesce("error", log_entry["note"]),
    }
    if lineage:
        lineage_sources = {
            "batch_id": "batch_id",
            "delivery_date": "delivery_date",
            "record_count": "row_count",
        }
        updates |= {
            name: when(is_accepted, col(source)).otherwise(log_entry[name])
            for name, source in lineage_sources.items()
        }
    return struct(
        *(
            updates.get(name, log_entry[name]).alias(name)
            for name in REQUEST_LOG.columns
        )
    )
