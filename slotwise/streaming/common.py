"""Stream sources and a helper that runs a query over all available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from slotwise.sources.tables import SCHEMAS


def _source_path(path: str) -> str:
    """A single Parquet file becomes a one-file glob, since a file stream
    source lists a folder or a pattern; folders pass through."""
    return path[:-1] + "[" + path[-1] + "]" if path.endswith(".parquet") else path


def change_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The booking change log as a stream of Parquet files."""
    reader = spark.readStream.schema(SCHEMAS["booking_changes"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(_source_path(path))


def request_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw requests as a stream of Parquet files."""
    reader = spark.readStream.schema(SCHEMAS["requests"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(_source_path(path))


def run_available(query: StreamingQuery) -> None:
    """Wait for an availableNow query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
