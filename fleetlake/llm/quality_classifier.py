"""Quality scores from a logistic regression over hashed word n-grams.

Words, and runs of signs such as ``$$$`` or ``|``, are tokens. Single tokens and pairs
of neighbours are hashed into a fixed number of buckets, so the model has the same
size whatever the vocabulary. A token followed by itself is the same pair for all tokens. It is trained by follow-the-regularised-leader updates
(FTRL-Proximal): every bucket has a learning rate of its own, and buckets that say
little keep the weight 0. A score is one sparse dot product.

Training rows are dealt into parts that are trained side by side. After each pass the
parts' states are averaged and every part goes on from the average, so neither a task
nor the driver ever holds more than a batch of texts and one state per part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import blocks, prepare, save, span_hashes, text_bytes, window_hashes

BUCKETS = 1 << 18
# Training rows per part; a model of few labelled rows is trained in one piece.
ROWS_PER_PART = 5_000

# Stands for every pair of equal tokens.
REPEAT = np.uint64(1)

# Kinds of bytes: 0 white space, 1 letters, digits and everything beyond ASCII, 2 signs.
_KIND = np.full(256, 2, np.uint8)
_KIND[[0x20, *range(0x09, 0x0E)]] = 0
_KIND[[b for b in range(256) if b >= 128 or chr(b).isalnum()]] = 1


@dataclass(frozen=True)
class Rates:
    """Step size, its damping, and the pull towards zero and towards small weights."""

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 0.05
    l2: float = 0.01


def features(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text, the buckets of its n-grams and their values, which have length 1 together.

    The value of a bucket grows with the logarithm of its count. A text without tokens
    has no buckets.
    """
    for first, last in blocks(texts):
        data, text_at, _ = text_bytes(texts[first:last])
        kind = _KIND[data]
        edges = np.flatnonzero(kind[1:] != kind[:-1]) + 1
        starts, ends = edges[:-1], edges[1:]
        token = kind[starts] > 0
        starts, ends = starts[token], ends[token]
        hashes = span_hashes(data, starts, ends)
        bounds = np.searchsorted(starts, text_at)
        for a, b in zip(bounds[:-1], bounds[1:]):
            own = hashes[a:b]
            pairs = np.where(own[1:] == own[:-1], REPEAT, window_hashes(own, 2))
            found = np.concatenate([own, pairs])
            at, counts = np.unique(found % np.uint64(BUCKETS), return_counts=True)
            values = 1.0 + np.log(counts)
            yield at.astype(np.int64), values / max(1.0, float(np.sqrt(values @ values)))


class Learner:
    """FTRL-Proximal state: per bucket the adjusted gradient sum and the squared gradient sum.

    The last place is the intercept, which is not pulled towards zero.
    """

    def __init__(self, state: np.ndarray | None = None, rates: Rates = Rates()):
        self.state = np.zeros((2, BUCKETS + 1)) if state is None else state.copy()
        self.rates = rates

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        r, (z, n) = self.rates, self.state[:, at]
        pulled = np.sign(z) * np.maximum(np.abs(z) - r.l1, 0.0)
        return -pulled / ((r.beta + np.sqrt(n)) / r.alpha + r.l2)

    def learn(self, at: np.ndarray, values: np.ndarray, label: float) -> None:
        at, values = np.append(at, BUCKETS), np.append(values, 1.0)
        w = self.weights(at)
        slope = (sigmoid(w @ values) - label) * values
        n = self.state[1, at]
        self.state[0, at] += slope - (np.sqrt(n + slope * slope) - np.sqrt(n)) / self.rates.alpha * w
        self.state[1, at] += slope * slope


def sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


def fit_quality(labelled: DataFrame, text_col: str = "text", label_col: str = "quality", id_col: str = "doc_id",
                max_documents: int = 20_000, passes: int = 4, rates: Rates = Rates()) -> np.ndarray:
    """Weights of all buckets and the intercept, learned from rows labelled 0 or above.

    Uses about ``max_documents`` rows, picked by a hash of their ids. Rows without a
    label are ignored; without any, all weights are 0 and every score is one half.
    """
    spark = prepare(labelled.sparkSession)
    known = labelled.where(F.col(label_col).isNotNull())
    rows = known.count()
    order = F.xxhash64(F.lit(5), F.col(id_col))
    chosen = F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) * F.lit(rows) < max_documents * 1_000_000
    parts = max(1, math.ceil(min(rows, max_documents) / ROWS_PER_PART))
    sample = known.where(chosen).select(
        F.pmod(order, F.lit(parts)).cast("int").alias("part"), order.alias("place"),
        F.coalesce(text_col, F.lit("")).alias("text"), (F.col(label_col) > 0).cast("double").alias("label"))
    # Each part is written as one file, in the order in which every pass reads it.
    dealt = save(sample.repartition(parts, "part").sortWithinPartitions("part", "place", "text"), "labelled-texts")
    state = np.zeros((2, BUCKETS + 1))
    for _ in range(passes):
        shared = spark.sparkContext.broadcast(state)

        def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            learner, part = Learner(shared.value, rates), None
            for batch in batches:
                for p, label, (at, values) in zip(batch["part"], batch["label"], features(batch["text"].tolist())):
                    if part is not None and p != part:
                        yield pd.DataFrame({"part": [part], "state": [learner.state.tobytes()]})
                        learner = Learner(shared.value, rates)
                    part = p
                    learner.learn(at, values, label)
            if part is not None:
                yield pd.DataFrame({"part": [part], "state": [learner.state.tobytes()]})

        trained = sorted(dealt.mapInPandas(train, "part int, state binary").toLocalIterator(), key=lambda r: r.part)
        if trained:
            state = sum(np.frombuffer(r.state).reshape(state.shape) for r in trained) / len(trained)
    return Learner(state, rates).weights()


def score_quality(docs: DataFrame, weights: np.ndarray, text_col: str = "text") -> DataFrame:
    """Add ``score`` from 0 to 1; texts that are null or hold no token get the intercept's score."""
    spark = prepare(docs.sparkSession)
    shared = spark.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        w = shared.value
        for texts in batches:
            found = [w[at] @ values for at, values in features(texts.fillna("").tolist())]
            yield pd.Series(sigmoid(np.array(found, float) + w[BUCKETS]), dtype=float)

    return docs.withColumn("score", run(F.col(text_col)))
