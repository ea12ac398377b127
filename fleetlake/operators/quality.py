"""Data quality checks declared as data, and the sizes of raw folders.

A :class:`Check` names a table, a column and a rule. All rules about single rows
of a table are counted in one pass; rules about keys take one aggregation each.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.clock import AsOf, to_utc, ts_lit
from fleetlake.operators.staging import MAX_CLOCK_SKEW, REQUIRED_COLUMNS
from fleetlake.schemas import EVENT_TYPES, SEVERITIES


@dataclass(frozen=True)
class Check:
    table: str
    column: str
    rule: str
    allowed: tuple[str, ...] = ()


# When a row fails. A condition that is NULL does not fail.
ROW_RULES: dict[str, Callable[[Check, AsOf], Column]] = {
    "not_null": lambda c, _: F.col(c.column).isNull(),
    "allowed_values": lambda c, _: ~F.col(c.column).isin(*c.allowed),
    "not_future": lambda c, as_of: F.col(c.column) > ts_lit(to_utc(as_of) + MAX_CLOCK_SKEW),
    "closed_when_replaced": lambda c, _: F.col("is_current") == F.col(c.column).isNotNull(),
}
# When all rows of a key fail, as an aggregate over them.
KEY_RULES: dict[str, Callable[[], Column]] = {
    "unique": lambda: F.count(F.lit(1)) > 1,
    "one_current": lambda: F.count_if("is_current") != 1,
}


def _event_checks(table: str, time: str) -> list[Check]:
    required = [time if c == "timestamp" else c for c in REQUIRED_COLUMNS]
    return [*[Check(table, c, "not_null") for c in required],
            Check(table, "event_type", "allowed_values", tuple(EVENT_TYPES)),
            Check(table, "severity", "allowed_values", tuple(SEVERITIES)),
            Check(table, time, "not_future"), Check(table, "event_id", "unique")]


CHECKS = [
    *_event_checks("raw_events", "timestamp"),
    *_event_checks("events_clean", "event_ts"),
    Check("device_versions", "device_sk", "unique"),
    Check("device_versions", "device_id", "one_current"),
    Check("device_versions", "valid_to", "closed_when_replaced"),
]


def _result(check: Check, failed: Column) -> Column:
    failed = F.coalesce(failed, F.lit(0)).cast("long")
    return F.struct(F.lit(check.table).alias("table_name"), F.lit(check.column).alias("column_name"),
                    F.lit(check.rule).alias("check_name"), failed.alias("rows_failed"), (failed == 0).alias("passed"))


def run_checks(tables: dict[str, DataFrame], checks: list[Check], as_of: AsOf) -> DataFrame:
    """One row per check with the number of rows that fail it; an empty table passes every check."""
    results = []
    for name in dict.fromkeys(c.table for c in checks):
        table, own = tables[name], [c for c in checks if c.table == name]
        rows = [c for c in own if c.rule in ROW_RULES]
        if rows:
            counts = table.agg(*[F.count_if(ROW_RULES[c.rule](c, as_of)).alias(f"_{n}") for n, c in enumerate(rows)])
            results.append(counts.select(F.inline(F.array(*[_result(c, F.col(f"_{n}")) for n, c in enumerate(rows)]))))
        for check in (c for c in own if c.rule in KEY_RULES):
            keys = (table.where(F.col(check.column).isNotNull()).groupBy(check.column)
                    .agg(F.count(F.lit(1)).alias("_rows"), KEY_RULES[check.rule]().alias("_fails")))
            failed = keys.agg(F.sum(F.when(F.col("_fails"), F.col("_rows"))).alias("_failed"))
            results.append(failed.select(F.inline(F.array(_result(check, F.col("_failed"))))))
    return reduce(DataFrame.unionByName, results)


def raw_partition_sizes(files: DataFrame) -> DataFrame:
    """Number, rows and bytes of the listed files per ``dt``/``hour`` folder."""
    return files.groupBy("dt", "hour").agg(F.count(F.lit(1)).alias("file_count"), F.sum("row_count").alias("row_count"),
                                           F.sum("size_bytes").alias("size_bytes"))
