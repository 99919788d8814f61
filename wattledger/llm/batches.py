"""Apply vectorised Python functions to texts in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattledger.llm.arrays import sizes_to_offsets
from wattledger.llm.corpus import select_columns
from wattledger.sources.shipping import register_pickle_by_value

_SLICE_ROWS = 4096


def map_texts(
    docs: DataFrame,
    func: Callable[..., Mapping[str, object]],
    result_ddl: str,
    *,
    carry: Sequence[str] = ("doc_id",),
    arguments: Sequence[Column] = (),
    slice_bytes: int = 4 << 20,
) -> DataFrame:
    """Return one row per input row, with the ``carry`` pass-through columns followed by the results of ``func``.

    ``func`` takes an Arrow array of complete texts, plus one array per expression in ``arguments``, and returns the
    ``result_ddl`` columns keyed by name. ``arguments`` may reference pass-through columns. Invalid UTF-8 in the texts
    is replaced with U+FFFD. A result column overwrites a pass-through column of the same name.
    """
    result_schema = StructType.fromDDL(result_ddl)
    df = select_columns(docs, *dict.fromkeys([*carry, "text"])).withColumn(
        "text", make_valid_utf8("text")
    )
    arg_names = [f"_argument_{i}" for i in range(len(arguments))]
    schema = StructType(
        [
            *(df.schema[name] for name in carry if name not in result_schema.names),
            *result_schema,
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_bytes):
            result = func(batch["text"], *(batch[name] for name in arg_names))
            yield pa.record_batch(
                dict(zip(batch.column_names, batch.columns, strict=True)) | result,
                schema=arrow_schema,
            )

    return map_batches(
        df.withColumns(dict(zip(arg_names, arguments, strict=True))),
        process_batches,
        schema,
    )


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Run ``mapInArrow`` with this package pickled by value, so executors do not need it installed."""
    register_pickle_by_value()
    return df.mapInArrow(func, schema)


def slice_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = 4 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of ``text``. An oversized text gets its own slice."""
    for batch in batches:
        offsets = sizes_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )
        start = 0
        while start < len(batch):
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            size = int(np.clip(rows_within_limit, 1, _SLICE_ROWS))
            yield batch.slice(start, size)
            start += size
