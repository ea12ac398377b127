"""The live alarm for silent devices against a plain restatement, in one run and across restarts."""

from __future__ import annotations

import tempfile
from collections import defaultdict

from pyspark.sql import functions as F

from fleetlake.operators import ingest
from fleetlake.schemas import ENVELOPES
from fleetlake.sources.streams import read_parquet_stream
from fleetlake.sources.tables import read_table
from fleetlake.streaming import silence_alarm

HALF_HOUR = 30 * 60 * 1_000_000


def expected(envelopes):
    """Per device, the state between any two arrivals, joined to unbroken silences."""
    flat = ingest.flatten_events(ingest.accepted(ingest.check_envelopes(envelopes)), keep=("arrival_ts",))
    end = envelopes.select(F.max(F.unix_micros("arrival_ts"))).first()[0]
    sent = defaultdict(lambda: defaultdict(list))
    for r in flat.select("device_id", F.unix_micros("arrival_ts").alias("a"), F.unix_micros("timestamp").alias("e")).collect():
        if r.e <= r.a + 2 * HALF_HOUR:
            sent[r.device_id][r.a].append(r.e)
    out = set()
    for device, arrivals in sent.items():
        times = sorted(arrivals)
        open_, newest = None, 0
        for at, until in zip(times, [*times[1:], None]):
            newest = max(newest, *arrivals[at])
            if open_ and newest + HALF_HOUR >= at:
                out.add((device, *open_, at))
                open_ = None
            if not open_ and newest + HALF_HOUR < (end if until is None else until):
                open_ = (newest, max(newest + HALF_HOUR, times[0]))
        if open_:
            out.add((device, *open_, None))
    return out


def found(spark, folder):
    rows = silence_alarm.alarms(spark, folder).select(
        "device_id", *[F.unix_micros(c) for c in ("last_event_ts", "alarm_ts", "cleared_ts")]).collect()
    assert len({(r[0], r[2]) for r in rows}) == len(rows)
    return {tuple(r) for r in rows}


def test_all_silences_in_one_run(spark, small_tables):
    rows = silence_alarm.silent_device_alarm_job(spark, small_tables).select(
        "device_id", *[F.unix_micros(c) for c in ("last_event_ts", "alarm_ts", "cleared_ts")]).collect()
    wanted = expected(read_table(spark, small_tables, "envelopes"))
    assert len(wanted) > 100 and any(w[3] for w in wanted) and any(w[3] is None for w in wanted)
    assert {tuple(r) for r in rows} == wanted and len(rows) == len(wanted)


def test_restarts_neither_repeat_nor_lose_alarms(spark, small_tables):
    envelopes = read_table(spark, small_tables, "envelopes")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cuts = [0, *envelopes.approxQuantile("seq", [0.3, 0.7], 0.0), 10**12]
    for low, high in zip(cuts, cuts[1:]):
        part = envelopes.where((F.col("seq") >= low) & (F.col("seq") < high))
        part.coalesce(1).write.mode("append").parquet(f"{root}/in")
        stream = read_parquet_stream(spark, f"{root}/in", ENVELOPES)
        silence_alarm.start_silence_alarm(spark, stream, f"{root}/out", f"{root}/checkpoint", available_now=True).awaitTermination()
    assert found(spark, f"{root}/out") == expected(envelopes)
    changes = spark.read.parquet(f"{root}/out")
    assert changes.count() == changes.distinct().count()
