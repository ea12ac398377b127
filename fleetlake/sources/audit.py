"""The ETL run audit table: one appended row per run, never rewritten."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from fleetlake.schemas import PIPELINE_RUNS


@dataclass
class RunRecord:
    """What one run reports. ``rejected_records`` is derived: ``max(raw - clean, 0)``."""

    started_at: datetime
    ended_at: datetime | None = None
    raw_records_read: int = 0
    clean_records_written: int = 0
    status: str = "success"
    failure_reason: str | None = None
    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))

    @property
    def rejected_records(self) -> int:
        return max(self.raw_records_read - self.clean_records_written, 0)

    def as_row(self) -> tuple:
        ended = self.ended_at or datetime.now(timezone.utc)
        return (
            self.run_id,
            self.started_at,
            max(ended, self.started_at),
            int(self.raw_records_read),
            int(self.clean_records_written),
            int(self.rejected_records),
            self.status,
            self.failure_reason,
        )


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def run_row(spark: SparkSession, run: RunRecord) -> DataFrame:
    """The audit row of a run as a one-row DataFrame."""
    return spark.createDataFrame([run.as_row()], PIPELINE_RUNS)


def append_run_audit(spark: SparkSession, audit_path: str, run: RunRecord) -> DataFrame:
    """Append the run's row to the audit table and return that row.

    Appending adds a new file; earlier rows are never rewritten.
    """
    row = run_row(spark, run)
    row.coalesce(1).write.mode("append").parquet(audit_path)
    return row
