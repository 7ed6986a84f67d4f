"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def row_key() -> Column:
    """A key of a document row made from its id and text.

    It tells apart rows that share an id, or have none; rows repeated whole share it.
    """
    return F.xxhash64(F.col("doc_id"), F.col("text"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def add_from_text(
    df: DataFrame,
    make: Callable[[], Callable[[bytes | None], object]],
    field: StructField,
    text: str = "text",
    keep_text: bool = True,
) -> DataFrame:
    """Add ``field`` by calling a Python function on the UTF-8 bytes of each whole text.

    ``make`` builds the function once per task, so tables and caches live as
    long as the task.  Other columns pass through as Arrow buffers, untouched.
    """
    raw = free_name(df, "raw_text")
    kept = [c for c in df.columns if keep_text or c != text]
    out = StructType([df.schema[c] for c in kept] + [field])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        each = make()
        kind = to_arrow_type(field.dataType)
        for batch in batches:
            values = pa.array([each(x.as_py()) for x in batch.column(batch.num_columns - 1)], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], values], [*batch.schema.names[:-1], field.name])

    return df.select(*kept, F.col(text).cast("binary").alias(raw)).mapInArrow(run, out)
