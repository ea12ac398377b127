"""Tables kept by day, of which a new version rewrites only the days that changed.

A version is a folder beside the table's other versions (see ``lake``), but holds just a
list that names, for every day, the write that its rows came with::

    v000007/_days.json                     {"days": {"2026-03-09": "3f2a...", ...}, ...}
    data/write=3f2a.../event_date=2026-03-09/*.parquet

Days without changes keep their files. The list appears with the version's commit marker,
so readers see a version as a whole or not at all. All days are read by one scan with
``event_date`` as partition column, so a filter on it skips folders.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from fleetlake.functions.clock import EVENT_DATE

DAYS_FILE = "_days.json"
WRITE = "write"


def _path(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


@dataclass
class DayList:
    """What one version consists of.

    ``days`` maps each day to the write that holds its rows, ``sources`` to whatever the
    rows were made from, and ``stamp`` names what all days were made with.
    """

    schema: StructType
    days: dict[str, str] = field(default_factory=dict)
    sources: dict[str, str] = field(default_factory=dict)
    stamp: str | None = None

    def to_json(self) -> str:
        return json.dumps({"schema": json.loads(self.schema.json()), "days": self.days, "sources": self.sources, "stamp": self.stamp})


def read_day_list(spark: SparkSession, version: str | None) -> DayList | None:
    """The list of a version folder; None if there is no version or it is not kept by day."""
    if version is None:
        return None
    fs, p = _path(spark, f"{version}/{DAYS_FILE}")
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    found = json.loads(text)
    return DayList(StructType.fromJson(found["schema"]), found["days"], found["sources"], found["stamp"])


def day_paths(table_root: str, listed: DayList) -> dict[str, str]:
    """Folder of each day."""
    return {day: f"{table_root.rstrip('/')}/data/{WRITE}={write}/{EVENT_DATE}={day}" for day, write in listed.days.items()}


def read_days(spark: SparkSession, table_root: str, listed: DayList, days: set[str] | None = None) -> DataFrame:
    """Rows of the listed days (or of those in ``days`` only) with their ``event_date``."""
    paths = [path for day, path in day_paths(table_root, listed).items() if days is None or day in days]
    columns = [f for f in listed.schema.fields if f.name != EVENT_DATE]
    schema = StructType([*columns, StructField(EVENT_DATE, DateType())])
    if not paths:
        return spark.createDataFrame([], schema)
    stored = StructType([*schema.fields, StructField(WRITE, StringType())])
    return spark.read.schema(stored).option("basePath", f"{table_root.rstrip('/')}/data").parquet(*paths).select(*schema.names)


def write_days(rows: DataFrame, table_root: str, clustered: bool = False) -> dict[str, str]:
    """Write rows by their ``event_date`` and return which write holds each of the days found.

    Nothing refers to the files yet: they become part of the table with the next version.
    ``clustered`` rows lie by day already and are written as they are. Days are stored for
    long and copied from table to table, so they are packed tighter than Spark does by default.
    """
    spark, write = rows.sparkSession, uuid4().hex
    rows = rows if clustered else rows.hint("rebalance", EVENT_DATE)
    root = f"{table_root.rstrip('/')}/data/{WRITE}={write}"
    rows.write.option("compression", "zstd").partitionBy(EVENT_DATE).parquet(root)
    fs, p = _path(spark, root)
    names = (status.getPath().getName() for status in fs.listStatus(p))
    return {name.partition("=")[2]: write for name in names if name.startswith(f"{EVENT_DATE}=")}


def with_day(rows: DataFrame, ts_col: str = "event_ts") -> DataFrame:
    """Add ``event_date``, the UTC date of an event, where it is missing."""
    return rows if EVENT_DATE in rows.columns else rows.withColumn(EVENT_DATE, F.to_date(ts_col))
