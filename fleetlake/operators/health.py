"""Pipeline health: count reconciliation, run audits, ingest counters, alarms and
the dead-letter backlog.

Operational tables are small next to the event data; the point of these
operators is that the same plans run as batch reports and, where a stream makes
sense, as live streaming aggregations.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.clock import AsOf, ts_lit, to_utc

RECONCILE_THRESHOLD = 0.05
PERIOD = "5 minutes"
REJECT_THRESHOLD = 50
DLQ_LOOKBACK = timedelta(minutes=15)


class ReconciliationError(RuntimeError):
    """Raised when the curated fact and staging disagree beyond the threshold."""


def reconcile_counts(clean: DataFrame, facts: DataFrame, threshold: float = RECONCILE_THRESHOLD) -> DataFrame:
    """One row: staging and curated counts, their relative delta and whether it passes.

    ``delta = |staging - curated| / staging``; an empty staging passes with 0.0.
    Both counts are partial aggregates combined in one global aggregation, no join.
    """
    tagged = clean.select(F.lit(1).alias("_s"), F.lit(0).alias("_c")).unionByName(
        facts.select(F.lit(0).alias("_s"), F.lit(1).alias("_c"))
    )
    counts = tagged.agg(
        F.coalesce(F.sum("_s"), F.lit(0)).cast("long").alias("staging"),
        F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("curated"),
    )
    delta = F.when(F.col("staging") == 0, F.lit(0.0)).otherwise(
        F.abs(F.col("staging") - F.col("curated")).cast("double") / F.col("staging").cast("double")
    )
    return counts.select(
        "staging",
        "curated",
        delta.alias("delta"),
        F.lit(float(threshold)).alias("threshold"),
        (delta <= F.lit(float(threshold))).alias("ok"),
    )


def assert_reconciled(check: DataFrame) -> dict:
    """Evaluate a :func:`reconcile_counts` row and raise when it does not pass."""
    row = check.first().asDict()
    if not row["ok"]:
        raise ReconciliationError(
            f"curated count {row['curated']} differs from staging {row['staging']} "
            f"by {row['delta']:.4f} (threshold {row['threshold']})"
        )
    return row


def _newest_run(runs: DataFrame) -> DataFrame:
    # Identical repeated rows are interchangeable, so a top-1 needs no distinct.
    return runs.orderBy(F.col("started_at").desc_nulls_last(), F.col("run_id").desc_nulls_last()).limit(1)


def latest_pipeline_run(runs: DataFrame) -> DataFrame:
    """The audit row of the run that started last (ties: greatest run_id); 0 or 1 row."""
    return _newest_run(runs)


def last_successful_run(runs: DataFrame) -> DataFrame:
    """The newest run whose status is exactly ``success``; 0 or 1 row."""
    return _newest_run(runs.where(F.col("status") == "success"))


def _period(col: str, period: str):
    return F.window(F.col(col), period).start


def ingest_outcomes(metrics: DataFrame, period: str = PERIOD) -> DataFrame:
    """Batches, failed attempts and record counts per epoch-aligned period.

    Every reported row counts, including repeated reports and failed attempts.
    Works unchanged on a streaming DataFrame.
    """
    return metrics.groupBy(_period("batch_ts", period).alias("window_start")).agg(
        F.count(F.lit(1)).alias("invocations"),
        F.sum("errors").cast("long").alias("errors"),
        F.sum("processed").cast("long").alias("processed"),
        F.sum("rejected").cast("long").alias("rejected"),
    )


def reject_alarm(outcomes: DataFrame, threshold: int = REJECT_THRESHOLD) -> DataFrame:
    """Per period with reports: rejected total and whether it is strictly above ``threshold``."""
    return outcomes.select(
        "window_start", "rejected", (F.col("rejected") > F.lit(threshold)).alias("breaching")
    )


def run_outcomes(runs: DataFrame, period: str = PERIOD) -> DataFrame:
    """Successful and failed runs per period of their end time; repeated audit rows count once.

    Equal run ids are copies, so the dedupe shuffles only the three columns used.
    """
    distinct_runs = runs.select("run_id", "ended_at", "status").dropDuplicates(["run_id"])
    return (
        distinct_runs.groupBy(_period("ended_at", period).alias("window_start"))
        .agg(
            F.count_if(F.col("status") == "success").alias("succeeded"),
            F.count_if(F.col("status") == "failed").alias("failed"),
        )
        .orderBy("window_start")
    )


def dead_letter_depth(samples: DataFrame, as_of: AsOf, lookback: timedelta = DLQ_LOOKBACK) -> DataFrame:
    """The newest one-minute maximum of queue depth in ``[as_of - lookback, as_of]``; 0 if none.

    Always one row: a global aggregation picks the maximum of the newest minute.
    """
    start = ts_lit(to_utc(as_of) - lookback)
    per_minute = (
        samples.where((F.col("sample_ts") >= start) & (F.col("sample_ts") <= ts_lit(as_of)))
        .groupBy(F.window("sample_ts", "1 minute").start.alias("minute"))
        .agg(F.max("depth").alias("depth"))
    )
    return per_minute.agg(F.max_by("depth", "minute").alias("depth")).select(
        F.coalesce(F.col("depth"), F.lit(0)).cast("long").alias("depth")
    )


def dead_letter_backlog(metrics: DataFrame) -> DataFrame:
    """Rejected messages waiting at the end of each minute with a report: the running total of ``rejected``.

    Reports written twice count once, and late ones count in their own minute. Minutes are
    summed within their day, and days are added up after, so no task sees all minutes.
    """
    minutes = (
        metrics.distinct()
        .groupBy(F.date_trunc("minute", "batch_ts").alias("sample_ts"))
        .agg(F.sum("rejected").alias("_rejected"))
        .withColumn("_day", F.to_date("sample_ts"))
    )
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = minutes.groupBy("_day").agg(F.sum("_rejected").alias("_total")).select(
        "_day", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    so_far = F.sum("_rejected").over(Window.partitionBy("_day").orderBy("sample_ts"))
    return (
        minutes.withColumn("_so_far", so_far)
        .join(F.broadcast(days), "_day")
        .select("sample_ts", (F.col("_before") + F.col("_so_far")).cast("long").alias("depth"))
        .orderBy("sample_ts")
    )
