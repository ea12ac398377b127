"""All tables of a lake under their names, for plain SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.plans.etl import TABLES
from fleetlake.schemas import PIPELINE_RUNS, RAW_EVENTS
from fleetlake.session import configure
from fleetlake.sources.catalog import register_folders, register_version
from fleetlake.sources.lake import Lake, current_snapshot_path, path_exists
from fleetlake.sources.tables import raw_schema


def refresh_catalog(spark: SparkSession, lake: Lake, prefix: str = "") -> list[str]:
    """Register every table of the lake in its zone's database; returns the names.

    The raw table gains folders and columns that were added since the last refresh, and loses
    removed folders. Rebuilt tables read their newest version only. ``prefix`` goes before
    the databases ``raw``, ``staging`` and ``curated``, to keep several lakes apart.
    """
    configure(spark)
    raw, audit = f"{prefix}raw.events", f"{prefix}curated.pipeline_runs"
    register_folders(spark, raw, lake.raw, raw_schema(spark, lake.raw) if path_exists(spark, lake.raw) else RAW_EVENTS, ("dt", "hour"))
    register_folders(spark, audit, lake.audit, PIPELINE_RUNS)
    names = [raw, audit]
    for zone, table in TABLES:
        version = current_snapshot_path(spark, lake.table(zone, table))
        if version is not None:
            register_version(spark, f"{prefix}{zone}.{table}", lake.table(zone, table), version)
            names.append(f"{prefix}{zone}.{table}")
    return names


def row_counts(spark: SparkSession, tables: list[str]) -> DataFrame:
    """``table_name`` and ``row_count`` of catalog tables, as SQL by name counts them."""
    return spark.sql(" UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in sorted(tables)))
