"""Taking quarantined messages in again after the event schema was opened to new fields.

Messages move between two tables that cannot change in one step, so each redrive keeps a
journal in a folder of its own: first the raw rows and the new verdicts, then the mark that
they are complete. From there on the redrive is only carried out: files move into the raw
zone under names that follow from the journal, and verdicts are appended to the quarantine.
Both can be repeated. The next run finishes a redrive that was stopped before it starts
another, so no message is lost and none is taken in twice.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import ingest
from fleetlake.plans.ingest_jobs import RAW_COLUMNS
from fleetlake.schemas import ENVELOPES, QUARANTINE
from fleetlake.session import configure
from fleetlake.sources.day_tables import _path, _write_text
from fleetlake.sources.lake import Lake, path_exists, read_quarantine, write_quarantine, write_raw_events


def prepare_redrive(spark: SparkSession, lake: Lake) -> str | None:
    """Check all quarantined messages again, by the open schema, and journal what is to change.

    Returns the journal's folder, or None if every message still fails as before. Of several
    messages with one event id the last to arrive is taken in, and all leave the quarantine.
    """
    stored = read_quarantine(spark, lake.quarantine)
    checked = ingest.check_envelopes(stored.select(*ENVELOPES.names, F.col("reject_reason").alias("_before")), open_schema=True)
    # The check adds its own reason; the stored one is kept aside.
    checked = checked.checkpoint(eager=True)
    verdicts = checked.where(~F.col("reject_reason").eqNullSafe(F.col("_before"))).select(
        *ENVELOPES.names, "reject_reason", ingest.batch_minute().alias("batch_start"))
    if verdicts.isEmpty():
        return None
    journal = f"{lake.redrives}/{uuid4().hex}"
    verdicts.select(*QUARANTINE.names).write.parquet(f"{journal}/verdicts")
    kept = ingest.dedupe_last_wins(ingest.flatten_events(ingest.accepted(checked)), [])
    write_raw_events(kept.select(*RAW_COLUMNS), f"{journal}/rows")
    _write_text(spark, f"{journal}/_ready", "")
    return journal


def carry_out(spark: SparkSession, lake: Lake, journal: str) -> None:
    """Apply a complete journal; what an earlier attempt has done is left as it is."""
    fs, rows = _path(spark, f"{journal}/rows")
    name = journal.rpartition("/")[2]
    files = fs.listFiles(rows, True)
    while files.hasNext():
        source = files.next().getPath()
        hour, day = source.getParent(), source.getParent().getParent()
        if not source.getName().startswith("part-"):
            continue
        folder = f"{lake.raw}/{day.getName()}/{hour.getName()}"
        _, target_folder = _path(spark, folder)
        _, target = _path(spark, f"{folder}/redrive-{name}-{source.getName()}")
        fs.mkdirs(target_folder)
        if not fs.rename(source, target):
            raise OSError(f"could not move {source} to {target}")
    write_quarantine(spark.read.schema(QUARANTINE).parquet(f"{journal}/verdicts"), lake.quarantine)
    _write_text(spark, f"{journal}/_done", "")


def redrive_quarantine(spark: SparkSession, lake: Lake) -> int:
    """Finish redrives that were stopped, then do a new one; returns how many were carried out."""
    configure(spark)
    fs, root = _path(spark, lake.redrives)
    found = [f"{lake.redrives}/{s.getPath().getName()}" for s in fs.listStatus(root)] if fs.exists(root) else []
    open_ones = [j for j in found if path_exists(spark, f"{j}/_ready") and not path_exists(spark, f"{j}/_done")]
    for journal in open_ones:
        carry_out(spark, lake, journal)
    journal = prepare_redrive(spark, lake)
    if journal is not None:
        carry_out(spark, lake, journal)
    return len(open_ones) + (journal is not None)
