"""Parameters of the scheduled reports.

Each report job runs at one fixed ``as_of`` instant. A scheduler passes it
explicitly, or sets the Spark conf keys below for a whole session; without
either, the defaults below are the reporting calendar of the bundled history.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession

from fleetlake.functions.clock import AsOf, to_utc

AS_OF_CONF = "fleetlake.report.asOf"
STATE_AT_CONF = "fleetlake.report.stateAt"

# Default run instant of the reports, and the default instant of the
# point-in-time device view.
DEFAULT_AS_OF = "2026-03-16T00:00:00+00:00"
DEFAULT_STATE_AT = "2026-03-05T12:00:00+00:00"

# First and last run of the hourly ETL replay: runs at five past each hour.
REPLAY_FIRST_RUN = "2026-03-02T01:05:00+00:00"
REPLAY_LAST_RUN = "2026-03-16T00:05:00+00:00"


@dataclass(frozen=True)
class ReportClock:
    as_of: datetime
    state_at: datetime


def report_clock(spark: SparkSession, as_of: AsOf | None = None, state_at: AsOf | None = None) -> ReportClock:
    """Explicit arguments first, then the session's conf keys, then the defaults."""
    a = as_of if as_of is not None else spark.conf.get(AS_OF_CONF, None) or DEFAULT_AS_OF
    s = state_at if state_at is not None else spark.conf.get(STATE_AT_CONF, None) or DEFAULT_STATE_AT
    return ReportClock(as_of=to_utc(a), state_at=to_utc(s))
