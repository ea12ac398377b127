"""The hourly ETL job and its table-writing steps.

``run_etl`` rebuilds staging from the whole raw zone; ``run_incremental_etl`` merges
newly filed raw rows into it. Both then bring the star schema up to date by
``refresh_star``, reconcile counts and append an audit row (also on failure, with the
counts reached so far, before re-raising).

Staging and the facts are kept by day. A day is written again only if its staging rows
changed, or if a device that sent events that day has a new current version. What was
done is read off the tables themselves: each fact day names the staging files it was made
from. So a run that was stopped is finished by the next one, and a run without new rows
writes nothing but its audit row.

Each written table is read back from its committed version by the next step, which cuts
lineage: a lost executor recomputes from the last written table, not from the raw zone.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.clock import EVENT_DATE, AsOf, to_utc, ts_lit
from fleetlake.functions.sizing import broadcast_if_small
from fleetlake.operators import health, history, staging, star
from fleetlake.plans.settings import report_clock
from fleetlake.schemas import DIM_DEVICES, EVENTS_CLEAN, RAW_EVENTS
from fleetlake.session import configure, new_work_dir
from fleetlake.sources.audit import RunRecord, append_run_audit, utc_now
from fleetlake.sources.day_tables import with_day
from fleetlake.sources.lake import Lake, current_snapshot_path, read_audit
from fleetlake.sources.tables import read_table

log = logging.getLogger(__name__)

STAGING = ("staging", "events_clean")
# Raw rows stamped too far ahead of the last run; they are tried again by every run.
EARLY = ("staging", "events_ahead")
# States that each device reported per day.
DEVICE_DAYS = ("staging", "device_days")
DIM_DEVICES_TABLE = ("curated", "dim_devices")
# Every event with the device version it was sent under.
EVENT_VERSIONS = ("curated", "fct_event_versions")
TABLES = (STAGING, ("curated", "dim_facilities"), ("curated", "dim_firmware"), DIM_DEVICES_TABLE, ("curated", "fct_events"), ("curated", "fct_errors"))


@dataclass
class EtlResult:
    audit: DataFrame
    run: RunRecord
    tables: dict[str, str]


def publish_dim_devices(spark: SparkSession, lake: Lake, latest: DataFrame, as_of: AsOf,
                        initial_dim: DataFrame | None = None, on_absent: str = "keep") -> tuple[str, int]:
    """Merge ``latest`` into the last published device dimension and publish the result.

    The merge reads the table it replaces; the new version goes to its own
    folder, so the old one stays readable until the commit. With nothing
    published yet it starts from ``initial_dim`` or an empty typed table.
    """
    stored = lake.read(spark, *DIM_DEVICES_TABLE, schema=DIM_DEVICES, initial=initial_dim)
    merged = star.scd2_merge(stored, latest, as_of, on_absent=on_absent)
    return lake.publish(merged, *DIM_DEVICES_TABLE)


def hold_back_early_rows(spark: SparkSession, lake: Lake, new_rows: DataFrame, as_of: AsOf, replace: bool = False) -> None:
    """Store raw rows stamped too far ahead of ``as_of``: they count from the run on at which they are due."""
    columns = [f.name for f in RAW_EVENTS.fields]
    too_early = F.col("timestamp") > ts_lit(to_utc(as_of) + staging.MAX_CLOCK_SKEW)
    early = new_rows.select(*columns).where(too_early)
    if not replace:
        waiting = lake.read(spark, *EARLY, schema=RAW_EVENTS)
        early = early.unionByName(waiting.where(too_early)).distinct()
        if early.exceptAll(waiting).isEmpty() and waiting.exceptAll(early).isEmpty():
            return
    lake.publish(early.coalesce(8), *EARLY)


def rebuild_staging(spark: SparkSession, lake: Lake, raw: DataFrame, as_of: AsOf) -> None:
    """Publish staging made from all raw rows."""
    lake.publish_days(staging.events_clean(raw, as_of), *STAGING)
    hold_back_early_rows(spark, lake, raw, as_of, replace=True)


@dataclass
class StagingChange:
    """Rows that a merge added to staging and those they replaced, both with their ``event_date``."""

    added: DataFrame
    replaced: DataFrame
    days: set[str]


def better_copies(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming rows that come before the stored copy of their event; of equal copies the stored one stays."""
    both = stored.withColumn("_new", F.lit(False)).unionByName(incoming.withColumn("_new", F.lit(True)))
    first = F.row_number().over(Window.partitionBy("event_id").orderBy(*staging.clean_order(), "_new"))
    return both.withColumn("_first", first).where("_first = 1 and _new").select(*incoming.columns)


def upsert_staging(spark: SparkSession, lake: Lake, new_rows: DataFrame, as_of: AsOf) -> StagingChange | None:
    """Merge new raw rows into staging; returns what changed, or None if nothing did.

    The ``event_id`` column of the stored days serves as index from event to day: only this
    column is read to find the days that hold a copy of an incoming event. Whole rows
    are read from those days alone, and only days whose rows change are written. Rows that an
    earlier run held back take part as soon as they are due.
    """
    columns = [f.name for f in RAW_EVENTS.fields]
    everything = new_rows.select(*columns).unionByName(lake.read(spark, *EARLY, schema=RAW_EVENTS))
    incoming = staging.dedupe_earliest(staging.filter_valid_events(everything, as_of)).checkpoint(eager=True)
    ids = broadcast_if_small(incoming.select("event_id"), rows=incoming.count())
    days_of = lambda rows: {str(r[0]) for r in rows.select(EVENT_DATE).distinct().collect()}

    # Few incoming events have a stored copy. Only these are compared as whole rows; all others are new.
    index = lake.read_days(spark, *STAGING, schema=EVENTS_CLEAN).select("event_id", EVENT_DATE)
    known = index.join(ids, "event_id", "left_semi").checkpoint(eager=True)
    known_ids = broadcast_if_small(known.select("event_id"))
    stored = lake.read_days(spark, *STAGING, schema=EVENTS_CLEAN, days=days_of(known)).join(known_ids, "event_id", "left_semi")
    incoming = with_day(incoming)
    better = better_copies(stored, incoming.join(known_ids, "event_id", "left_semi").select(*incoming.columns)).checkpoint(eager=True)
    better_ids = broadcast_if_small(better.select("event_id"))
    winners = incoming.join(known_ids, "event_id", "left_anti").select(*incoming.columns).unionByName(better)
    replaced = stored.join(better_ids, "event_id", "left_semi").select(*winners.columns).checkpoint(eager=True)
    days = days_of(winners.unionByName(replaced))
    if days:
        # A table that is not kept by day yet is written as a whole this once.
        whole = lake.day_list(spark, *STAGING) is None
        kept = lake.read_days(spark, *STAGING, schema=EVENTS_CLEAN, days=None if whole else days).join(better_ids, "event_id", "left_anti")
        merged = kept.select(*winners.columns).unionByName(winners)
        lake.publish_days(merged.select(*EVENTS_CLEAN.names), *STAGING, replace=None if whole else days)
    hold_back_early_rows(spark, lake, new_rows, as_of)
    return StagingChange(winners, replaced, days) if days else None


def _at_once(*steps) -> list:
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        return [done.result() for done in [pool.submit(step) for step in steps]]


def refresh_star(spark: SparkSession, lake: Lake, as_of: AsOf, initial_dim: DataFrame | None = None) -> dict[str, str]:
    """Bring dimensions and facts up to date with staging; returns the paths of the tables.

    A small table holds the states that each device reported per day; all dimensions are
    made from it. It is published last, and so marks the days that are done.
    """
    days = lake.day_list(spark, *STAGING).days
    states = lake.day_list(spark, *DEVICE_DAYS)
    done = states.sources if states else {}
    stale = {d for d in days.keys() | done.keys() if days.get(d) != done.get(d)}
    paths = lambda: {name: current_snapshot_path(spark, lake.table(zone, name)) for zone, name in TABLES}
    if not stale and None not in paths().values():
        return paths()

    fresh = star.device_days(lake.read_days(spark, *STAGING, schema=EVENTS_CLEAN, days=stale)).checkpoint(eager=True)
    known = fresh
    if states:
        known = fresh.unionByName(lake.read_days(spark, *DEVICE_DAYS, schema=states.schema, days=days.keys() - stale).select(*fresh.columns))
    # Small tables that don't depend on each other are written at the same time.
    _, _, (dim_path, dim_rows) = _at_once(
        lambda: lake.publish(star.dim_facilities(known), "curated", "dim_facilities"),
        lambda: lake.publish(star.dim_firmware(known.withColumnRenamed("first_ts", "event_ts")), "curated", "dim_firmware"),
        lambda: publish_dim_devices(spark, lake, star.latest_of_days(known), as_of, initial_dim))
    dim = lake.read(spark, *DIM_DEVICES_TABLE, schema=DIM_DEVICES)

    def update_fact(name: str, build) -> None:
        facts = lake.day_list(spark, "curated", name)
        rewrite = None
        if facts is not None:
            old_keys = star.current_keys(spark.read.schema(DIM_DEVICES).parquet(facts.stamp)).withColumnRenamed("device_sk", "_old")
            changed = star.current_keys(dim).join(old_keys, "device_id", "full_outer").where(~F.col("device_sk").eqNullSafe(F.col("_old")))
            touched = known.where("errors > 0") if name == "fct_errors" else known
            rewrite = {d for d in days.keys() | facts.sources.keys() if days.get(d) != facts.sources.get(d)}
            rewrite |= {str(r[0]) for r in touched.join(changed, "device_id", "left_semi").select(EVENT_DATE).distinct().collect()}
        clean = lake.read_days(spark, *STAGING, schema=EVENTS_CLEAN, days=rewrite)
        publish_fact(lake, build(clean, dim, dim_rows), name, rewrite, days, dim_path)

    _at_once(lambda: update_fact("fct_events", star.fct_events), lambda: update_fact("fct_errors", star.fct_errors))
    lake.publish_days(fresh, *DEVICE_DAYS, replace=stale if states else None, sources=days)
    return paths()


def _audited(spark: SparkSession, lake: Lake, raw: DataFrame, update, as_of: AsOf, initial_dim: DataFrame | None,
             threshold: float) -> EtlResult:
    """Update staging, then the star schema; check the counts and append the run's audit row."""
    configure(spark)
    run = RunRecord(started_at=utc_now())
    try:
        # A plain count (Parquet answers it from file footers); a count observed
        # inside the staging plan would run in a shuffle map stage, where a
        # re-run after a lost executor can add its rows twice.
        run.raw_records_read = raw.count()
        run.clean_records_written = update()
        tables = refresh_star(spark, lake, as_of, initial_dim)
        clean = lake.read_days(spark, *STAGING, schema=EVENTS_CLEAN)
        health.assert_reconciled(health.reconcile_counts(clean, read_fact(spark, lake, "fct_events"), threshold))
        run.ended_at = utc_now()
        audit = append_run_audit(spark, lake.audit, run)
        return EtlResult(audit=audit, run=run, tables=tables)
    except Exception as exc:
        run.status = "failed"
        run.failure_reason = f"{type(exc).__name__}: {exc}"
        run.ended_at = utc_now()
        try:
            append_run_audit(spark, lake.audit, run)
        except Exception:
            log.exception("could not append the audit row of failed run %s", run.run_id)
        raise


def run_etl(spark: SparkSession, lake: Lake, raw: DataFrame, as_of: AsOf,
            initial_dim: DataFrame | None = None, threshold: float = health.RECONCILE_THRESHOLD) -> EtlResult:
    """One ETL run at ``as_of`` over all raw rows; returns the appended audit row and the written table paths."""
    def update() -> int:
        rebuild_staging(spark, lake, raw, to_utc(as_of))
        return lake.read_days(spark, *STAGING, schema=EVENTS_CLEAN).count()

    return _audited(spark, lake, raw, update, to_utc(as_of), initial_dim, threshold)


def run_incremental_etl(spark: SparkSession, lake: Lake, new_rows: DataFrame, as_of: AsOf,
                        threshold: float = health.RECONCILE_THRESHOLD) -> EtlResult:
    """One ETL run that takes in only newly filed raw rows; the tables then equal a full rebuild.

    The audit row counts the new raw rows and those that staging took from them.
    """
    def update() -> int:
        change = upsert_staging(spark, lake, new_rows, to_utc(as_of))
        return change.added.count() if change else 0

    return _audited(spark, lake, new_rows, update, to_utc(as_of), None, threshold)


def publish_fact(lake: Lake, facts: DataFrame, name: str, replace: set[str] | None = None, sources: dict[str, str] | None = None,
                 dim_path: str | None = None) -> str:
    """Publish a fact table, or some days of it.

    Staging lies by day, so its rows are written as they come, without another shuffle.
    Lookback reports read only the folders of their window
    (:func:`fleetlake.functions.clock.in_window` adds the date bound).
    """
    return lake.publish_days(facts, "curated", name, replace=replace, sources=sources, stamp=dim_path, clustered=True)


def read_fact(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    """A published fact table, with its ``event_date`` partition column."""
    return lake.read(spark, "curated", name)


# -- jobs over a tables folder -------------------------------------------------


def _work_lake(spark: SparkSession, label: str) -> Lake:
    return Lake(new_work_dir(spark, label))


def events_clean_job(spark: SparkSession, tables_dir: str, as_of: AsOf | None = None) -> DataFrame:
    """Write the staging table from the raw zone and return it as published."""
    t = report_clock(spark, as_of).as_of
    lake = _work_lake(spark, "staging")
    raw = read_table(spark, tables_dir, "raw_events")
    lake.publish_days(staging.events_clean(raw, t), *STAGING)
    return lake.read(spark, *STAGING, schema=EVENTS_CLEAN)


def scd2_merge_job(spark: SparkSession, tables_dir: str, as_of: AsOf | None = None) -> DataFrame:
    """Merge staging's newest device states into the stored dimension and publish it."""
    t = report_clock(spark, as_of).as_of
    lake = _work_lake(spark, "dim-devices")
    clean = staging.events_clean(read_table(spark, tables_dir, "raw_events"), t)
    stored = read_table(spark, tables_dir, "device_versions")
    publish_dim_devices(spark, lake, star.latest_device_state(clean), t, initial_dim=stored)
    return lake.read(spark, *DIM_DEVICES_TABLE, schema=DIM_DEVICES)


def publish_snapshot_job(spark: SparkSession, tables_dir: str, as_of: AsOf | None = None) -> DataFrame:
    """Publish the merged device dimension and report its name and row count."""
    t = report_clock(spark, as_of).as_of
    lake = _work_lake(spark, "publish")
    clean = staging.events_clean(read_table(spark, tables_dir, "raw_events"), t)
    stored = read_table(spark, tables_dir, "device_versions")
    _, rows = publish_dim_devices(spark, lake, star.latest_device_state(clean), t, initial_dim=stored)
    return spark.createDataFrame([("dim_devices", rows)], "table_name string, row_count bigint")


def _facts_job(spark: SparkSession, tables_dir: str, as_of: AsOf | None, name: str) -> DataFrame:
    t = report_clock(spark, as_of).as_of
    lake = _work_lake(spark, name)
    raw = read_table(spark, tables_dir, "raw_events")
    lake.publish_days(staging.events_clean(raw, t), *STAGING)
    clean = lake.read_days(spark, *STAGING, schema=EVENTS_CLEAN)
    stored = read_table(spark, tables_dir, "device_versions")
    _, dim_rows = publish_dim_devices(spark, lake, star.latest_device_state(clean), t, initial_dim=stored)
    dim = lake.read(spark, *DIM_DEVICES_TABLE, schema=DIM_DEVICES)
    build = star.fct_events if name == "fct_events" else star.fct_errors
    publish_fact(lake, build(clean, dim, dim_rows), name)
    return read_fact(spark, lake, name).drop(EVENT_DATE)


def fct_events_job(spark: SparkSession, tables_dir: str, as_of: AsOf | None = None) -> DataFrame:
    """Write the event fact (after staging and the device dimension) and return it."""
    return _facts_job(spark, tables_dir, as_of, "fct_events")


def fct_errors_job(spark: SparkSession, tables_dir: str, as_of: AsOf | None = None) -> DataFrame:
    """Write the error fact (after staging and the device dimension) and return it."""
    return _facts_job(spark, tables_dir, as_of, "fct_errors")


def run_etl_job(spark: SparkSession, tables_dir: str, as_of: AsOf | None = None) -> DataFrame:
    """Run the hourly ETL over the folder's raw zone and stored dimension; return its audit row."""
    t = report_clock(spark, as_of).as_of
    lake = _work_lake(spark, "etl")
    raw = read_table(spark, tables_dir, "raw_events")
    stored = read_table(spark, tables_dir, "device_versions")
    run_etl(spark, lake, raw, t, initial_dim=stored)
    return read_audit(spark, lake.audit)


def device_history_by_event_time_job(spark: SparkSession, tables_dir: str, as_of: AsOf | None = None) -> DataFrame:
    """Write an event fact that names the device version each event was sent under; return the versions."""
    configure(spark)
    lake = Lake(new_work_dir(spark, "device-history"))
    clean = staging.events_clean(read_table(spark, tables_dir, "raw_events"), report_clock(spark, as_of).as_of)
    lake.publish(history.events_by_version(clean), *EVENT_VERSIONS)
    return history.versions_of_events(lake.read(spark, *EVENT_VERSIONS))
