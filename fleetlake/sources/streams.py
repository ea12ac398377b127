"""Streaming sources: Parquet files arriving in a folder, read as micro-batches.

The file source needs an explicit schema and remembers which files it has
read in the query's checkpoint, so a restarted query continues where it
stopped. Any streaming DataFrame with the same columns (a message bus, for
example) can replace it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetlake.schemas import ENVELOPES, INGEST_METRICS, RAW_EVENTS
from fleetlake.sources.lake import _fs_path


def read_parquet_stream(spark: SparkSession, path: str, schema: StructType,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a folder, or a single Parquet file/dataset path."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, p = _fs_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        # The source needs a folder as base; a one-character class turns the
        # file name into a pattern matching only that file.
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)


def read_event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Wire envelopes (data, partition_key, seq, arrival_ts) as a stream."""
    return read_parquet_stream(spark, path, ENVELOPES, max_files_per_trigger)


def read_raw_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw-zone rows as a stream, in any order and batching."""
    return read_parquet_stream(spark, path, RAW_EVENTS, max_files_per_trigger)


def read_metrics_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest counter rows as a stream."""
    return read_parquet_stream(spark, path, INGEST_METRICS, max_files_per_trigger)
