"""Run clock, lookback windows and UTC calendar columns.

A run fixes one ``as_of`` instant and every statement of the run uses it, so a
run is reproducible and a replay of old data can be evaluated at its own time.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AsOf = datetime | str


def to_utc(as_of: AsOf) -> datetime:
    """Parse an ISO string or datetime; naive values are taken as UTC."""
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def ts_lit(as_of: AsOf) -> Column:
    """A timestamp literal that means the same instant in any session time zone."""
    return F.lit(to_utc(as_of).isoformat()).cast("timestamp")


def since(col: str | Column, as_of: AsOf, lookback: timedelta) -> Column:
    """``col >= as_of - lookback``: inclusive, with no upper bound.

    Events stamped up to an hour ahead of the run pass staging, and they count
    in every window, as the dashboards always did.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c >= ts_lit(to_utc(as_of) - lookback)


# Partition column of published facts: the UTC date of the event time.
EVENT_DATE = "event_date"


def in_window(df: DataFrame, as_of: AsOf, lookback: timedelta, col: str = "event_ts") -> DataFrame:
    """Rows of ``df`` in the lookback window (:func:`since`).

    When ``df`` carries the ``event_date`` partition column of published facts,
    the matching date bound is added as well, so the scan skips every folder
    before the window instead of reading all history.
    """
    out = df.where(since(col, as_of, lookback))
    if EVENT_DATE in df.columns:
        first_day = (to_utc(as_of) - lookback).date().isoformat()
        out = out.where(F.col(EVENT_DATE) >= F.lit(first_day).cast("date"))
    return out


def hour_bucket(col: str | Column) -> Column:
    """The UTC hour an instant falls in (jobs run with a UTC session)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_trunc("hour", c)


def utc_date_text(col: str | Column) -> Column:
    """UTC calendar date as ``yyyy-MM-dd``, the raw zone's ``dt`` folder."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM-dd")


def utc_hour_text(col: str | Column) -> Column:
    """Two-digit UTC hour, the raw zone's ``hour`` folder."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "HH")
