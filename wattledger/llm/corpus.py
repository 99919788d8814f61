"""Corpus table definitions and document input helpers shared by all operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

from wattledger.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = Table("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})

# An id takes about 50 bytes in a hash table, so this caps a broadcast at roughly 100 MB.
_MAX_BROADCAST_IDS = 2_000_000


def select_columns(df: DataFrame, *names: str) -> DataFrame:
    """Select the named columns, casting known corpus columns to their declared types.

    Dropping the rest avoids collisions with an operator's own columns. If a name is duplicated, the first is used.
    """
    indexed_df = df.toDF(*(f"column_{i}" for i in range(len(df.columns))))
    selected_df = indexed_df.select(
        *(col(f"column_{df.columns.index(name)}").alias(name) for name in names)
    )
    declared_types = {
        name: dtype
        for name, dtype in (DOCUMENTS.columns | LABELS.columns).items()
        if name in names
    }
    return selected_df.withColumns(
        {name: col(name).cast(dtype) for name, dtype in declared_types.items()}
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the minimum row in struct order. All rows with a null id are kept.

    Only the ids are shuffled unless duplicates are found.
    """
    dup_ids = docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL")
    if dup_ids.isEmpty():
        return docs
    min_rows = (
        docs.join(dup_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min(struct("*")).alias("row"))
    )
    return docs.join(dup_ids, "doc_id", "left_anti").unionByName(
        min_rows.select("row.*")
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return documents whose ``doc_id`` is in ``ids``. Broadcast the ids if they fit, to avoid shuffling the texts."""
    ids = select_columns(ids, "doc_id")
    return docs.join(
        broadcast(ids) if ids.count() <= _MAX_BROADCAST_IDS else ids,
        "doc_id",
        "left_semi",
    )
