"""Reading the input tables of a lake folder.

A tables folder holds one Parquet dataset per table (``<dir>/<name>.parquet``).
Each is read with its declared schema so a scan never infers types and Catalyst
can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetlake.schemas import RAW_EVENTS, TABLE_SCHEMAS
from fleetlake.session import configure


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, typed by its declared schema."""
    configure(spark)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_raw_events(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    """The raw zone as one table: every ``dt=/hour=`` folder under ``path``.

    Partition discovery turns the folders into the ``dt`` and ``hour`` string
    columns, so a filter on them prunes whole folders. New partitions are seen
    on every read. With ``merge_schema``, columns that only some files have are read
    too (see :func:`raw_schema`), as NULL where a file lacks them.
    """
    configure(spark)
    schema = raw_schema(spark, path) if merge_schema else RAW_EVENTS
    return spark.read.option("basePath", path).schema(schema).parquet(path)


def raw_schema(spark: SparkSession, path: str) -> StructType:
    """The event columns and, in order of name, all others that any file of the raw zone has.

    It does not depend on which folder is read first. The folder names stay text.
    """
    found = spark.read.option("basePath", path).option("mergeSchema", "true").parquet(path).schema
    known = set(RAW_EVENTS.names)
    more = sorted((f for f in found.fields if f.name not in known), key=lambda f: f.name)
    return StructType([*RAW_EVENTS.fields[:-2], *more, *RAW_EVENTS.fields[-2:]])
