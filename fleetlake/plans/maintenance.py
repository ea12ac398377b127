"""Raw-zone maintenance: compacting many small files per hour folder.

Ingest appends small files to every ``dt=/hour=`` folder it touches. Compaction
rewrites the chosen folders into a new location with few files of bounded size
(one rebalance shuffle keyed by folder; adaptive execution splits an outsized
folder into several tasks) and then repoints each catalog partition at its new
folder in one statement. Readers going through the catalog see a folder's old
files or its new files, never both, and the old files stay readable by anyone
still holding the old listing. Rows, repeats and folder values are unchanged.

Only closed folders should be compacted: a file appended to a folder after it
was read would not be carried over.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.schemas import RAW_EVENTS

# Rows per compacted file; with the raw row size this bounds file size.
COMPACT_RECORDS_PER_FILE = 2_000_000


def register_raw_table(spark: SparkSession, table: str, raw_root: str) -> None:
    """Register a raw-zone folder tree as a partitioned catalog table and discover its folders."""
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_EVENTS.fields)
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.split('.')[0]}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet PARTITIONED BY (dt, hour) "
              f"LOCATION '{raw_root}'")
    spark.catalog.recoverPartitions(table)


def _partitions(spark: SparkSession, table: str) -> list[tuple[str, str]]:
    out = []
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        parts = dict(p.split("=", 1) for p in row[0].split("/"))
        out.append((parts["dt"], parts["hour"]))
    return out


def compact_raw_partitions(spark: SparkSession, table: str, out_root: str,
                           closed_before: tuple[str, str] | None = None,
                           records_per_file: int = COMPACT_RECORDS_PER_FILE) -> DataFrame:
    """Compact the table's folders (those before ``closed_before`` if given); return one row per folder.

    The rewritten folders go under a fresh subfolder of ``out_root``; the
    returned rows name each folder's new location.
    """
    folders = [p for p in _partitions(spark, table) if closed_before is None or p < closed_before]
    if not folders:
        return spark.createDataFrame([], "dt string, hour string, location string")
    target = f"{out_root.rstrip('/')}/c-{uuid.uuid4().hex[:12]}"
    chosen = spark.createDataFrame(folders, "dt string, hour string")
    rows = spark.table(table).join(F.broadcast(chosen), ["dt", "hour"], "left_semi")
    (
        rows.select(*[f.name for f in RAW_EVENTS.fields])
        .hint("rebalance", "dt", "hour")
        .write.option("maxRecordsPerFile", records_per_file)
        .partitionBy("dt", "hour")
        .parquet(target)
    )
    moved = []
    for dt, hour in folders:
        location = f"{target}/dt={dt}/hour={hour}"
        spark.sql(f"ALTER TABLE {table} PARTITION (dt='{dt}', hour='{hour}') SET LOCATION '{location}'")
        moved.append((dt, hour, location))
    spark.catalog.refreshTable(table)
    return spark.createDataFrame(moved, "dt string, hour string, location string")


def folder_file_counts(spark: SparkSession, table: str) -> DataFrame:
    """Files per folder as the catalog table currently lists them."""
    return (
        spark.table(table)
        .select("dt", "hour", F.input_file_name().alias("file"))
        .groupBy("dt", "hour")
        .agg(F.count_distinct("file").alias("files"))
    )
