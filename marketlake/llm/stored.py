"""Intermediate tables in the shared folder, so that lost executors cost no recomputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.workspace import new_folder

BATCH_BYTES = 8 << 20


def stored(table: DataFrame) -> DataFrame:
    """Write the table once as Parquet below spark.checkpoint.dir and read it from there."""
    path = new_folder(table.sparkSession, "llm")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def bounded_batches(documents: DataFrame) -> None:
    """Limit the Arrow batches of this session to a few megabytes from here on.

    With Spark's limit on rows alone, ten thousand long texts would reach a Python worker at once.
    """
    documents.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def text_rows(documents: DataFrame, id_column: str, text_column: str, carried: Sequence[str] = ()) -> DataFrame:
    """id, text and carried columns of every row, in bounded batches."""
    bounded_batches(documents)
    return documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), *carried)
