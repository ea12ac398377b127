"""Session settings and the shared working folder.

Jobs that write (staging snapshots, raw appends, quarantine, audit rows) work
under the folder the cluster names in ``spark.checkpoint.dir``: it is shared by
all executors and survives the loss of any of them. A machine-local temporary
folder would not.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings every job relies on: UTC times, adaptive re-planning,
# skew splitting for sort-merge joins and coalescing of small shuffle partitions.
RUNTIME_SQL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need; safe to call repeatedly."""
    for key, value in RUNTIME_SQL_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Raises when the cluster names none: writing jobs must not fall back to a
    folder only one machine can see.
    """
    sc = spark.sparkContext
    directory = sc.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if directory:
            sc.setCheckpointDir(directory)
            directory = sc.getCheckpointDir()
    if not directory:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return directory.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/fleetlake/{label}-{uuid.uuid4().hex[:12]}"
