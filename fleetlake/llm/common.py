"""Shared pieces of the corpus jobs: saved intermediates, data splits and word hashing.

A word is a run of characters other than the space and the five ASCII control
spaces (tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.session import configure, new_work_dir

WORD = r"[^\x20\x09-\x0D]+"

# Texts vary from a few bytes to many MB, so few of them travel to Python at once.
ROWS_PER_ARROW_BATCH = 256
# Characters hashed at once; a longer text is hashed whole, on its own.
BLOCK_CHARS = 1 << 19
# Written files collect this many bytes in memory before they go to disk.
ROW_GROUP_BYTES = 16 << 20


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings of the corpus jobs: the library's own, and small batches of rows.

    Python workers on this machine also find the package where the session found it;
    on other machines it has to be installed or shipped with the job.
    """
    configure(spark)
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_ARROW_BATCH))
    # A batch of the usual 4,096 texts fills arrays of tens of MB, for which executors keep enlarging their heap.
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", str(ROWS_PER_ARROW_BATCH))
    return spark


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A corpus table of the folder (``documents``, ``labels``, ``embeddings`` ...)."""
    return prepare(spark).read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def save(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage: later jobs read files that outlive any executor.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold_of(id_col: str, folds: int) -> Column:
    """The data split a row belongs to: CRC-32 of its id as text, modulo ``folds`` (null id: 0)."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds)), F.lit(0))


def _splitmix(seed: int, n: int) -> np.ndarray:
    x = np.uint64(seed) + np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(x)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (every output bit depends on all input bits)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_EXACT = _splitmix(7, 256)
_BYTE = _BYTE_EXACT.copy()
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers


def blocks(texts: Sequence[str], limit: int = BLOCK_CHARS) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into index ranges of at most ``limit`` characters (or one text)."""
    start = total = 0
    for i, text in enumerate(texts):
        if total and total + len(text) > limit:
            yield start, i
            start, total = i, 0
        total += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def text_bytes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes with spaces around each, where each begins, and which are spaces."""
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" " + b" ".join(raw) + b" ", dtype=np.uint8)
    return data, np.cumsum([1] + [len(r) + 1 for r in raw]), _SPACE[data]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """64-bit hashes of the byte ranges ``data[starts:ends]``, none of which may begin at 0; A-Z count as a-z.

    The hash of a range is a polynomial in its bytes, read off running sums over the
    whole buffer.
    """
    power, inverse = _power_tables(len(data))
    sums = np.cumsum((_BYTE if fold_case else _BYTE_EXACT)[data] * power[: len(data)])
    return mix((sums[ends - 1] - sums[starts - 1]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_hashes(texts: Sequence[str], fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words and where each text's words begin; A-Z count as a-z.

    Text ``i`` owns ``hashes[bounds[i]:bounds[i + 1]]``.
    """
    data, text_at, space = text_bytes(texts)
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    return span_hashes(data, starts, ends, fold_case), np.searchsorted(starts, text_at)


_STEP = _splitmix(11, 64)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words (none if there are fewer words)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        total = mix(total * _STEP[k % 64] + hashes[k:k + n])
    return total


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct word runs of a text; a shorter text is one run, an empty one has none."""
    if not len(hashes):
        return hashes
    found = np.sort(window_hashes(hashes, min(size, len(hashes))))
    return found[np.concatenate(([True], found[1:] != found[:-1]))]
