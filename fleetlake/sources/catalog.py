"""Lake tables under their names in the session's catalog, for plain SQL.

Names are external tables: they point at files, and dropping one deletes no data. A new
version gets a new table, which then takes over the name, so that no day or column of an
older version lingers. Tables with folders are brought in line with the folders that
exist, new and removed ones alike.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from fleetlake.functions.clock import EVENT_DATE
from fleetlake.sources import day_tables

# Partitions added per statement.
PARTITIONS_PER_STATEMENT = 500


def _columns(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _create_database(spark: SparkSession, table: str) -> None:
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.split('.')[0]}")


def _take_over(spark: SparkSession, table: str, fresh: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"ALTER TABLE {fresh} RENAME TO {table}")
    spark.catalog.refreshTable(table)


def register_version(spark: SparkSession, table: str, table_root: str, version: str, schema: StructType | None = None) -> None:
    """Let ``table`` read one version of a snapshot table, and nothing else."""
    _create_database(spark, table)
    fresh = f"{table}__next"
    spark.sql(f"DROP TABLE IF EXISTS {fresh}")
    listed = day_tables.read_day_list(spark, version)
    if listed is not None:
        columns = StructType([f for f in listed.schema.fields if f.name != EVENT_DATE])
        spark.sql(f"CREATE TABLE {fresh} ({_columns(columns)}, {EVENT_DATE} date) USING parquet PARTITIONED BY ({EVENT_DATE}) "
                  f"LOCATION '{table_root}/data'")
        parts = [f"PARTITION ({EVENT_DATE}='{day}') LOCATION '{path}'" for day, path in day_tables.day_paths(table_root, listed).items()]
        for first in range(0, len(parts), PARTITIONS_PER_STATEMENT):
            spark.sql(f"ALTER TABLE {fresh} ADD {' '.join(parts[first:first + PARTITIONS_PER_STATEMENT])}")
    else:
        schema = schema or spark.read.parquet(version).schema
        spark.sql(f"CREATE TABLE {fresh} ({_columns(schema)}) USING parquet LOCATION '{version}'")
    _take_over(spark, table, fresh)


def register_folders(spark: SparkSession, table: str, path: str, schema: StructType, partition_by: tuple[str, ...] = ()) -> None:
    """Let ``table`` read all files below ``path``, and find added and removed partition folders.

    Columns that the files gained since the last time are picked up, too.
    """
    _create_database(spark, table)
    if not spark.catalog.tableExists(table) or _location(spark, table) != path.removeprefix("file:") or spark.table(table).schema != schema:
        fresh = f"{table}__next"
        spark.sql(f"DROP TABLE IF EXISTS {fresh}")
        by = f"PARTITIONED BY ({', '.join(partition_by)}) " if partition_by else ""
        spark.sql(f"CREATE TABLE {fresh} ({_columns(schema)}) USING parquet {by}LOCATION '{path}'")
        _take_over(spark, table, fresh)
    fs, p = day_tables._path(spark, path)
    if partition_by and fs.exists(p):
        spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")
    spark.catalog.refreshTable(table)


def _location(spark: SparkSession, table: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"].removeprefix("file:") if rows else None
