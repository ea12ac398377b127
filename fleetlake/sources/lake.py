"""Lake layout and snapshot tables on plain Parquet.

A lake root holds three zones. The raw zone is append-only Parquet in
``dt=/hour=`` folders. Staging and curated tables are *snapshots*: every
publish writes a complete new version folder, and a version becomes visible
when Spark's job commit writes its ``_SUCCESS`` marker. Readers always take the
newest committed version, so:

* a job may read the very table it replaces (it never overwrites a path its
  plan reads);
* a failure before the commit leaves the previous version readable;
* the switch is one step, and a rerun after a crash starts from the last
  committed version.

Large event tables are kept by day: their versions share the files of days that did
not change (see ``day_tables``).

One writer per table is assumed. When a catalog database is given, the table
is also registered there anew with each version (see ``catalog``).
"""

from __future__ import annotations

import re
import time
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleetlake.functions.clock import EVENT_DATE
from fleetlake.schemas import INGEST_METRICS, PIPELINE_RUNS, QUARANTINE, RAW_EVENTS
from fleetlake.sources import day_tables, retention
from fleetlake.sources.catalog import register_version

# Columns of the stored quarantine: the write a row came with, in order of time, and its folder.
WRITE_ID = "write_id"
ARRIVAL_DAY = "arrival_day"
_VERSION = re.compile(r"^v(\d{6,})$")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def committed_versions(spark: SparkSession, table_root: str) -> list[int]:
    """Version numbers under ``table_root`` whose write committed, oldest first."""
    fs, root = _fs_path(spark, table_root)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if m and status.isDirectory() and fs.exists(status.getPath().suffix("/_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def _all_versions(spark: SparkSession, table_root: str) -> list[int]:
    fs, root = _fs_path(spark, table_root)
    if not fs.exists(root):
        return []
    return sorted(
        int(m.group(1))
        for m in (_VERSION.match(s.getPath().getName()) for s in fs.listStatus(root))
        if m
    )


def version_path(table_root: str, version: int) -> str:
    return f"{table_root.rstrip('/')}/v{version:06d}"


def current_snapshot_path(spark: SparkSession, table_root: str) -> str | None:
    """The newest version folder with a commit marker (checked newest first)."""
    fs, _ = _fs_path(spark, table_root)
    for version in reversed(_all_versions(spark, table_root)):
        path = version_path(table_root, version)
        if fs.exists(_fs_path(spark, f"{path}/_SUCCESS")[1]):
            return path
    return None


def read_snapshot(spark: SparkSession, table_root: str, schema: StructType | None = None,
                  initial: DataFrame | None = None) -> DataFrame:
    """The newest committed version; ``initial`` (or an empty typed table) when none exists."""
    path = current_snapshot_path(spark, table_root)
    if path is None:
        if initial is not None:
            return initial
        if schema is None:
            raise FileNotFoundError(f"no committed snapshot under {table_root}")
        return spark.createDataFrame([], schema)
    listed = day_tables.read_day_list(spark, path)
    if listed is not None:
        return day_tables.read_days(spark, table_root, listed).select(*(schema or listed.schema).names)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def publish_snapshot(df: DataFrame, table_root: str, catalog_table: str | None = None) -> tuple[str, int]:
    """Write ``df`` as the next version of the table and return ``(path, rows)``.

    The row count is observed by the writing tasks themselves (the result
    stage, where each task's count is applied exactly once), not by a second
    query. The
    new version is written to its own folder; the previous one stays readable
    until this commit and is never touched.
    """
    spark = df.sparkSession
    existing = _all_versions(spark, table_root)
    path = version_path(table_root, (existing[-1] + 1) if existing else 1)
    retention.remember(path)
    obs = Observation("publish")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    rows = int(obs.get["rows"])
    if catalog_table:
        register_version(spark, catalog_table, table_root, path)
    return path, rows


def publish_days(rows: DataFrame, table_root: str, replace: set[str] | None = None, sources: dict[str, str] | None = None,
                 stamp: str | None = None, catalog_table: str | None = None, clustered: bool = False) -> str:
    """Publish a version in which ``rows`` replace the days of ``replace`` (default: all days).

    ``rows`` may hold no other days; a replaced day without rows is gone. Its columns other
    than ``event_date`` are the table's.
    """
    spark = rows.sparkSession
    before = day_tables.read_day_list(spark, current_snapshot_path(spark, table_root))
    written = day_tables.write_days(day_tables.with_day(rows), table_root, clustered)
    kept = {d: w for d, w in before.days.items() if d not in replace} if before is not None and replace is not None else {}
    origin = {d: s for d, s in before.sources.items() if d in kept} if before is not None else {}
    listed = day_tables.DayList(rows.schema, dict(sorted((kept | written).items())), origin | {d: s for d, s in (sources or {}).items() if d in written}, stamp)
    existing = _all_versions(spark, table_root)
    path = version_path(table_root, (existing[-1] + 1) if existing else 1)
    retention.remember(path, *(f"{table_root.rstrip('/')}/data/{day_tables.WRITE}={w}" for w in set(written.values())))
    day_tables._write_text(spark, f"{path}/{day_tables.DAYS_FILE}", listed.to_json())
    day_tables._write_text(spark, f"{path}/_SUCCESS", "")
    if catalog_table:
        register_version(spark, catalog_table, table_root, path)
    return path


@dataclass(frozen=True)
class Lake:
    """Paths of one lake: the raw zone, sinks of the ingest and snapshot tables."""

    root: str
    catalog_prefix: str | None = None

    @property
    def raw(self) -> str:
        return f"{self.root}/raw/events"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/raw/quarantine"

    @property
    def redrives(self) -> str:
        """Journals of quarantined messages that were taken in again."""
        return f"{self.root}/raw/redrives"

    @property
    def ingest_metrics(self) -> str:
        return f"{self.root}/raw/ingest_metrics"

    @property
    def audit(self) -> str:
        return f"{self.root}/curated/pipeline_runs"

    def table(self, zone: str, name: str) -> str:
        return f"{self.root}/{zone}/{name}"

    def catalog_name(self, zone: str, name: str) -> str | None:
        return f"{self.catalog_prefix}_{zone}.{name}" if self.catalog_prefix else None

    def publish(self, df: DataFrame, zone: str, name: str) -> tuple[str, int]:
        return publish_snapshot(df, self.table(zone, name), self.catalog_name(zone, name))

    def publish_days(self, rows: DataFrame, zone: str, name: str, **how) -> str:
        """See :func:`publish_days`."""
        return publish_days(rows, self.table(zone, name), catalog_table=self.catalog_name(zone, name), **how)

    def day_list(self, spark: SparkSession, zone: str, name: str) -> day_tables.DayList | None:
        return day_tables.read_day_list(spark, current_snapshot_path(spark, self.table(zone, name)))

    def read_days(self, spark: SparkSession, zone: str, name: str, schema: StructType, days: set[str] | None = None) -> DataFrame:
        """Rows of a table (or of some of its days) with their ``event_date``, also if it is not kept by day."""
        listed = self.day_list(spark, zone, name)
        if listed is not None:
            return day_tables.read_days(spark, self.table(zone, name), listed, days).select(
                *[c for c in schema.names if c != EVENT_DATE], EVENT_DATE)
        rows = day_tables.with_day(self.read(spark, zone, name, schema))
        return rows if days is None else rows.where(F.col(EVENT_DATE).isin(*days))

    def read(self, spark: SparkSession, zone: str, name: str, schema: StructType | None = None,
             initial: DataFrame | None = None) -> DataFrame:
        return read_snapshot(spark, self.table(zone, name), schema, initial)


# -- append-only sinks -----------------------------------------------------

# Largest number of rows per written file; bounds file size in busy folders.
MAX_RECORDS_PER_FILE = 1_000_000


def write_raw_events(rows: DataFrame, path: str, observation: Observation | None = None) -> None:
    """Append rows to the raw zone in ``dt=/hour=`` folders.

    ``rebalance`` groups each folder's rows into few tasks, and adaptive
    execution splits a folder that is far larger than the rest, so a busy hour
    is written by several tasks rather than one; files are capped in rows.
    An empty input writes nothing. An ``observation`` counts the written rows
    in the writing stage itself, where each task's count is applied once.
    """
    cols = [f.name for f in RAW_EVENTS.fields]
    out = rows.select(*cols).hint("rebalance", "dt", "hour")
    if observation is not None:
        out = out.observe(observation, F.count(F.lit(1)).alias("rows"))
    (
        out.write.mode("append")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy("dt", "hour")
        .parquet(path)
    )


def write_quarantine(rejects: DataFrame, path: str) -> None:
    """Append rejected envelopes in folders by day of arrival; nothing stored is ever replaced.

    Each write carries its own id, by which :func:`read_quarantine` finds the newest row
    of an envelope that a rerun wrote again. A row without a reason clears its envelope.
    """
    (
        rejects.select(*[f.name for f in QUARANTINE.fields], F.to_date("arrival_ts").alias(ARRIVAL_DAY))
        .withColumn(WRITE_ID, F.lit(f"{time.time_ns():020d}-{uuid4().hex}"))
        .write.mode("append")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(ARRIVAL_DAY)
        .parquet(path)
    )


def append_ingest_metrics(rows: DataFrame, path: str) -> None:
    """Append ingest counter rows."""
    rows.select(*[f.name for f in INGEST_METRICS.fields]).coalesce(1).write.mode("append").parquet(path)


def read_raw_zone(spark: SparkSession, path: str) -> DataFrame:
    """The raw zone under ``path`` (see :func:`fleetlake.sources.tables.read_raw_events`); empty if none."""
    from fleetlake.sources.tables import read_raw_events

    if not path_exists(spark, path):
        return spark.createDataFrame([], RAW_EVENTS)
    return read_raw_events(spark, path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Every rejected envelope once, with the reason that was found last."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], QUARANTINE)
    stored = spark.read.schema(StructType([*QUARANTINE.fields, StructField(WRITE_ID, StringType())])).parquet(path)
    newest = F.max(F.struct(WRITE_ID, *[c for c in QUARANTINE.names if c != "seq"])).alias("_newest")
    return (stored.groupBy("seq").agg(newest).select("seq", "_newest.*").where("reject_reason is not null")
            .select(*QUARANTINE.names))


def read_ingest_metrics(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INGEST_METRICS).parquet(path)


def read_audit(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], PIPELINE_RUNS)
    return spark.read.schema(PIPELINE_RUNS).parquet(path)
