"""Running totals within groups of any size, without sorting a group in one task."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_SLICE = 20_000


def running_total(df: DataFrame, group: str, value: Column, order: Column, total: str, rows: int,
                  coarse: Column | None = None) -> DataFrame:
    """Add ``total``: the sum of ``value`` over the rows of the same ``group`` that come before.

    Rows are ordered by ``coarse`` (a small whole number), then by slices of a hash
    of ``order``, then by ``order``. Each slice holds some 20,000 rows and is summed
    on its own; the sums of earlier slices, one number each, are added after.
    ``rows`` is the size of the table. A null group is a group.
    """
    slices = max(1, math.ceil(rows / ROWS_PER_SLICE))
    place = F.coalesce(coarse, F.lit(0)).cast("long") if coarse is not None else F.lit(0).cast("long")
    keyed = (df.withColumn("_key", F.coalesce(F.xxhash64(F.lit(17), order), F.lit(0)))
             .withColumn("_slice", place * slices + F.pmod(F.col("_key"), F.lit(slices)))
             .withColumn("_value", value).withColumn("_group", F.struct(F.col(group))))
    before = Window.partitionBy("_group").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (keyed.groupBy("_group", "_slice").agg(F.sum("_value").alias("_sum"))
              .withColumn("_start", F.coalesce(F.sum("_sum").over(before), F.lit(0))).drop("_sum"))
    inside = Window.partitionBy("_group", "_slice").orderBy("_key", order).rowsBetween(Window.unboundedPreceding, -1)
    return (keyed.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .join(starts, ["_group", "_slice"])
            .withColumn(total, F.col("_start") + F.col("_inside"))
            .select(*df.columns, total))
