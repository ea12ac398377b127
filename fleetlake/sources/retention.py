"""Freeing the storage of old table versions that nobody reads any more.

Readers that take long protect the version they use by a lease, a small file beside the
table's versions. A lease ends with its reader, or at its expiry time if the reader died.
Only versions that the running program itself published are ever deleted; those of
earlier runs are left to the storage's own lifecycle rules.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from fleetlake.sources import day_tables

LEASES = "_leases"
_made: set[str] = set()


def remember(*paths: str) -> None:
    """Note folders that this program is about to write."""
    _made.update(paths)


@contextmanager
def lease(spark: SparkSession, table_root: str, version: int, seconds: int = 6 * 3600) -> Iterator[str]:
    """Keep a version readable while the block runs; yields its folder."""
    from fleetlake.sources.lake import path_exists, version_path

    name = f"{table_root.rstrip('/')}/{LEASES}/{version}.{int(time.time()) + seconds}.{uuid4().hex}"
    day_tables._write_text(spark, name, "")
    try:
        path = version_path(table_root, version)
        if not path_exists(spark, f"{path}/_SUCCESS"):
            raise FileNotFoundError(f"{path} is gone; take the newest version")
        yield path
    finally:
        fs, p = day_tables._path(spark, name)
        fs.delete(p, False)


def leased_versions(spark: SparkSession, table_root: str) -> set[int]:
    """Versions with a reader whose lease has not run out."""
    fs, p = day_tables._path(spark, f"{table_root.rstrip('/')}/{LEASES}")
    if not fs.exists(p):
        return set()
    names = [s.getPath().getName().split(".") for s in fs.listStatus(p)]
    return {int(n[0]) for n in names if len(n) == 3 and int(n[1]) >= time.time()}


def expire_snapshots(spark: SparkSession, table_root: str, keep: int = 2) -> list[int]:
    """Delete versions other than the newest ``keep`` and those in use; returns the versions deleted.

    Also deletes what publishes that failed have left. A publish that is under way has a higher
    number than the current version and is not touched.
    """
    from fleetlake.sources.lake import _all_versions, committed_versions, version_path

    if keep < 1:
        raise ValueError("the current version has to be kept")
    committed, leased = committed_versions(spark, table_root), leased_versions(spark, table_root)
    stay = set(committed[-keep:]) | leased
    old = [v for v in _all_versions(spark, table_root)
           if committed and v < committed[-1] and v not in stay and version_path(table_root, v) in _made]
    files = lambda v: set(day_tables.day_paths(table_root, listed).values()) if (
        listed := day_tables.read_day_list(spark, version_path(table_root, v))) else set()
    # Days of a table kept by day may be shared with versions that stay.
    unused = set().union(*map(files, old)) - set().union(*(files(v) for v in committed if v not in old))
    for path in [*(version_path(table_root, v) for v in old), *(f for f in unused if f.rpartition("/")[0] in _made)]:
        fs, p = day_tables._path(spark, path)
        fs.delete(p, True)
    return old
