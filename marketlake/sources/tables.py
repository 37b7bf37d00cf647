"""Reading the landed tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "master_files", "error_codes", "candle_store", "archive_files",
    "history_responses", "dated_responses", "feed_messages", "account_events",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed Parquet table; filters and projections reach the scan."""
    return spark.read.parquet(table_path(folder, name))
