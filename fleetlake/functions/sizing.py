"""Size-checked joins and dense numbering that never funnel data into one task.

Broadcasting is only safe for a side whose size is known; these helpers count
first and fall back to a shuffle join beyond the limit. Dense keys (1, 2, 3 ...
in key order) are numbered per key range with offsets, so no single task has
to see every row, whatever the input size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest row count a dimension may have to be broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is within ``max_rows``.

    Pass ``rows`` when the count is already known. Beyond the limit the frame
    is returned unchanged and the planner shuffles both sides (with adaptive
    skew splitting) instead.
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= max_rows else df


def with_dense_index(df: DataFrame, key: str, index_col: str, start: int = 1) -> DataFrame:
    """Number the rows 1, 2, 3 ... (plus ``start - 1``) in ascending binary order of ``key``.

    ``key`` must be non-null and unique. Spark deals the rows into ranges of the
    key; each range is numbered on its own and shifted by the sizes of the ranges
    before it, of which there is one number each. The dealt rows are checkpointed,
    so that both steps see the same ranges and ``df`` is computed once.
    """
    ranged = df.repartitionByRange(key).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(key))
    return (
        ranged.withColumn("_place", place)
        .join(F.broadcast(offsets), "_range")
        .withColumn(index_col, (F.lit(start - 1) + F.col("_offset") + F.col("_place")).cast("long"))
        .drop("_range", "_place", "_offset")
    )


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when it has fewer partitions than cores.

    For CPU-heavy row work (parsing and validating JSON) on inputs that arrive
    as few large splits; inputs already split wider are left alone, so large
    scans pay no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
