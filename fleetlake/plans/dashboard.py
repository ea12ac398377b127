"""The operations dashboard refreshed by one scheduled job.

Every tile, table and chart is computed from one star schema at the run's
``as_of`` (built in-plan from a tables folder, or the tables the last ETL run
published in a lake) and written as one snapshot table per tile, so the
dashboard reads precomputed results and every tile agrees on the same instant.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from fleetlake.functions.clock import AsOf, in_window
from fleetlake.operators import health, metrics
from fleetlake.plans.etl import DIM_DEVICES_TABLE, STAGING, read_fact
from fleetlake.plans.reports import Star, build_star
from fleetlake.schemas import DIM_DEVICES, EVENTS_CLEAN
from fleetlake.plans.settings import report_clock
from fleetlake.session import new_work_dir
from fleetlake.sources.lake import Lake
from fleetlake.sources.tables import read_table


# Tile tables written at the same time by one refresh.
TILE_WRITERS = 4


def dashboard_tiles(star_tables: Star, runs: DataFrame, samples: DataFrame, as_of: AsOf) -> dict[str, DataFrame]:
    """Every dashboard tile as a lazy DataFrame over one shared star schema.

    No tile looks back further than a week, so the week of facts and errors is
    checkpointed once and every tile reads it instead of rescanning the facts.
    """
    s = star_tables
    facts = in_window(s.facts, as_of, metrics.WEEK).checkpoint(eager=True)
    errors = in_window(s.errors, as_of, metrics.WEEK).checkpoint(eager=True)
    rates = metrics.error_rate_by_device(facts, s.dim, as_of, dim_rows=s.dim_rows)
    mtbe = metrics.mtbe_per_device(errors, s.dim, as_of, dim_rows=s.dim_rows)
    hourly = metrics.events_per_hour(facts, as_of)
    return {
        "overview_totals": metrics.overview_totals(facts, as_of),
        "error_rate_by_device": rates,
        "top_error_codes": metrics.top_error_codes(errors, as_of),
        "mtbe_per_device": mtbe,
        "silent_devices": metrics.silent_devices(facts, s.dim, as_of),
        "firmware_cohort_errors": metrics.firmware_cohort_errors(facts, s.dim, as_of, dim_rows=s.dim_rows),
        "anomaly_error_burst": metrics.anomaly_error_burst(errors, s.dim, as_of, dim_rows=s.dim_rows),
        "events_per_hour": hourly,
        "hourly_series_long": metrics.hourly_series_long(hourly),
        "recent_errors": metrics.recent_errors(errors, s.dim, as_of, dim_rows=s.dim_rows),
        "device_health": metrics.device_health(rates, mtbe),
        "latest_etl_run": health.latest_pipeline_run(runs),
        "last_successful_run": health.last_successful_run(runs),
        "dead_letter_depth": health.dead_letter_depth(samples, as_of),
    }


def published_star(spark: SparkSession, lake: Lake) -> Star:
    """The star schema the last ETL run published in ``lake``; facts keep their date partitions."""
    dim = lake.read(spark, *DIM_DEVICES_TABLE, schema=DIM_DEVICES)
    return Star(
        clean=lake.read(spark, *STAGING, schema=EVENTS_CLEAN),
        dim=dim,
        dim_rows=dim.count(),
        facts=read_fact(spark, lake, "fct_events"),
        errors=read_fact(spark, lake, "fct_errors"),
    )


def refresh_dashboard(spark: SparkSession, lake: Lake, tiles: dict[str, DataFrame],
                      concurrent_writes: int = TILE_WRITERS) -> DataFrame:
    """Write every tile as a new snapshot under the lake's ``dashboard`` zone; return a tile index.

    Tiles are independent small tables, so their write jobs are submitted from
    a few threads at once and share the cluster instead of queueing behind each
    other's fixed start-up cost.
    """
    def write(item):
        name, tile = item
        path, count = lake.publish(tile, "dashboard", name)
        return name, path, count

    with ThreadPoolExecutor(max_workers=max(1, concurrent_writes)) as pool:
        rows = list(pool.map(write, tiles.items()))
    return spark.createDataFrame(rows, "tile string, path string, row_count bigint")


def dashboard_snapshot_job(spark: SparkSession, tables_dir: str, as_of: AsOf | None = None) -> DataFrame:
    """Refresh all dashboard tiles at the report instant; return one row per tile written."""
    t = report_clock(spark, as_of).as_of
    tiles = dashboard_tiles(build_star(spark, tables_dir, t), read_table(spark, tables_dir, "etl_runs"),
                            read_table(spark, tables_dir, "dlq_depth_samples"), t)
    return refresh_dashboard(spark, Lake(new_work_dir(spark, "dashboard")), tiles)
