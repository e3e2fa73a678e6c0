"""Shared steps of the operators that work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows handled at once inside a task; bounds the memory of intermediate lists.
SLICE_ROWS = 256


def keyed_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the key and the text, under fixed names; a null text becomes empty."""
    return docs.select(F.col(id_col).alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
