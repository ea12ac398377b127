"""Raw zone to staging: drop unusable rows and keep one copy per event.

Delivery is at least once and clocks drift, so the raw zone holds repeated and
re-stamped copies. Staging keeps, for each ``event_id``, the copy with the
earliest event time; ties are broken by the remaining columns so the result
never depends on row order or partitioning.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.clock import AsOf, ts_lit, to_utc, utc_date_text, utc_hour_text
from fleetlake.schemas import CLEAN_COLUMNS, RAW_EVENT_COLUMNS, REQUIRED_FIELDS

# Columns that must be non-null in staging (the required wire fields).
REQUIRED_COLUMNS = tuple(f for f in REQUIRED_FIELDS)
# How far ahead of the run an event time may lie and still be accepted.
MAX_CLOCK_SKEW = timedelta(hours=1)


def _required_present(ts_col: str) -> Column:
    cond = F.lit(True)
    for c in REQUIRED_COLUMNS:
        cond = cond & F.col(ts_col if c == "timestamp" else c).isNotNull()
    return cond


def _not_too_far_ahead(ts_col: str, as_of: AsOf, max_skew: timedelta) -> Column:
    return F.col(ts_col) <= ts_lit(to_utc(as_of) + max_skew)


def filter_valid_events(raw: DataFrame, as_of: AsOf, max_skew: timedelta = MAX_CLOCK_SKEW) -> DataFrame:
    """Raw rows with all eight required fields and a time at most ``max_skew`` after ``as_of``.

    Exactly ``max_skew`` ahead is kept and there is no lower bound. Nothing else
    is checked: odd spellings pass unchanged. ``timestamp`` becomes ``event_ts``
    and the folder columns are dropped.
    """
    return raw.where(
        _required_present("timestamp") & _not_too_far_ahead("timestamp", as_of, max_skew)
    ).select(*[F.col(c).alias("event_ts") if c == "timestamp" else F.col(c) for c in RAW_EVENT_COLUMNS])


def clean_order() -> list[Column]:
    """The staging preference: earliest time, then smallest remaining columns, NULLs last."""
    rest = [c for c in CLEAN_COLUMNS if c not in ("event_id", "event_ts")]
    return [F.col("event_ts").asc()] + [F.col(c).asc_nulls_last() for c in rest]


def dedupe_earliest(events: DataFrame, key: str = "event_id") -> DataFrame:
    """One row per ``key``: the first in :func:`clean_order`.

    Rows are dealt by key before they are sorted. Few events have copies, so sorting
    each split of the input first, to drop some copies early, would save next to nothing and
    take memory for a whole split, which unpacks to many times its size.
    """
    w = Window.partitionBy(key).orderBy(*clean_order())
    return events.repartition(key).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def events_clean(raw: DataFrame, as_of: AsOf, max_skew: timedelta = MAX_CLOCK_SKEW) -> DataFrame:
    """The staging table: valid raw rows, one per ``event_id``, earliest copy first."""
    return dedupe_earliest(filter_valid_events(raw, as_of, max_skew))


def merge_into_staging(staging: DataFrame, slice_rows: DataFrame, as_of: AsOf,
                       max_skew: timedelta = MAX_CLOCK_SKEW) -> DataFrame:
    """Upsert a new slice of raw rows into an existing staging table.

    A slice row replaces the stored row of its ``event_id`` only when it comes
    first in the staging order; new ids are added. Because the order is total,
    the merge equals rebuilding staging from all rows and rerunning it changes
    nothing.
    """
    incoming = filter_valid_events(slice_rows, as_of, max_skew)
    return dedupe_earliest(staging.select(*CLEAN_COLUMNS).unionByName(incoming))


def staging_drop_counts(raw: DataFrame, as_of: AsOf, max_skew: timedelta = MAX_CLOCK_SKEW) -> DataFrame:
    """Raw rows counted by what staging does with them.

    Outcomes, first match wins: ``missing_required``, ``future`` (more than
    ``max_skew`` after the run), ``duplicate`` (valid but not the kept copy) and
    ``kept``.
    """
    rows = raw.select(*[F.col(c).alias("event_ts") if c == "timestamp" else F.col(c) for c in RAW_EVENT_COLUMNS])
    missing = ~_required_present("event_ts")
    future = ~_not_too_far_ahead("event_ts", as_of, max_skew)
    stage = F.when(missing, F.lit("missing_required")).when(future, F.lit("future")).otherwise(F.lit("valid"))
    staged = rows.select("event_id", stage.alias("outcome"))
    rejected = (
        staged.where(F.col("outcome") != "valid")
        .groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    # Staging keeps exactly one valid row per event_id, so per id one row is
    # kept and the rest are duplicates; counting per id needs no ordering.
    per_id = staged.where(F.col("outcome") == "valid").groupBy("event_id").agg(F.count(F.lit(1)).alias("n"))
    split = per_id.select(
        F.inline(
            F.array(
                F.struct(F.lit("kept").alias("outcome"), F.lit(1).cast("long").alias("c")),
                F.struct(F.lit("duplicate").alias("outcome"), (F.col("n") - 1).alias("c")),
            )
        )
    )
    valid = split.groupBy("outcome").agg(F.sum("c").alias("row_count"))
    return rejected.unionByName(valid).where(F.col("row_count") > 0)


def misfiled_raw_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose ``dt``/``hour`` folder is not the UTC date and hour of their time.

    Backfill files an event under the hour it was generated for, so drifted
    clocks and re-stamped copies land in other folders; such rows escape
    pruning by folder. Rows without a time are not reported.
    """
    expected_dt = utc_date_text("timestamp")
    expected_hour = utc_hour_text("timestamp")
    return (
        raw.where(F.col("timestamp").isNotNull())
        .select(
            "event_id",
            "timestamp",
            "dt",
            "hour",
            expected_dt.alias("expected_dt"),
            expected_hour.alias("expected_hour"),
        )
        .where((F.col("dt") != F.col("expected_dt")) | (F.col("hour") != F.col("expected_hour")))
    )
