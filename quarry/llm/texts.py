"""Rows of texts as the operators' Python code gets them."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that go to Python at once. Texts are long, so that the default of 10,000 would hold much memory in every worker.
BATCH_ROWS = 500


def small_batches(df: DataFrame) -> DataFrame:
    """``df``, after limiting the session's batches for Python to :data:`BATCH_ROWS` rows."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return df


def text_rows(docs: DataFrame, id_col: str, text_col: str, *others: str) -> DataFrame:
    """``(id, text, *others)``, with empty text for null, in small batches."""
    text = F.coalesce(F.col(text_col), F.lit("")).alias("text")
    return small_batches(docs.select(F.col(id_col).alias("id"), text, *others))


def in_blocks(rows: DataFrame, chars: int) -> DataFrame:
    """``rows`` with a ``block`` number, the same for neighbouring rows of up to about ``chars`` characters together."""

    def number(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, before = TaskContext.get().partitionId() << 32, 0
        for frame in frames:
            ends = frame["text"].str.len().cumsum() + before
            before = int(ends.iloc[-1]) if len(ends) else before
            yield frame.assign(block=first + (ends - 1).clip(lower=0) // chars)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInPandas(number, f"{fields}, block long")
