"""Corpus-wide bigram language model with deleted interpolation.

A word's probability mixes three maximum-likelihood estimates: given the word
before, on its own, and uniform. How far the first can be trusted depends on how
often the word before was seen, so the mixture weights are learned per bucket of
that count, by expectation-maximisation on counts from which the scored text itself
is deleted.

Counts never become one table that every task needs. The corpus is dealt into
chunks; each chunk asks for the counts of just the words and word pairs it holds,
the requests are added up by key range, and the totals go back to the chunks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import prepare, save, window_hashes, word_hashes

# UTF-8 bytes of text per chunk, and keys per range that one task adds up (about).
CHUNK_BYTES = 4_000_000
CHUNKS_PER_RANGE = 2
END = np.uint64(0x9DDFEA08EB382D69)
BUCKETS = 32
_STEPS_PER_DOUBLING = 4


def pack_numbers(values: np.ndarray) -> bytes:
    """Ascending 64-bit numbers as differences, byte by byte of equal rank, which compress well."""
    steps = np.diff(values, prepend=np.uint64(0)).astype("<u8")
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_numbers(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).reshape(-1).view("<u8"), dtype=np.uint64)


def pack_counts(values: np.ndarray) -> bytes:
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_counts(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).reshape(-1).view("<u8").astype(np.int64)


class Chunk:
    """The tokens of a group of texts, as positions in its distinct words and word pairs.

    Every text is its words and an end mark; the word before the first is an end mark.
    """

    def __init__(self, texts: pd.Series, learn: pd.Series):
        hashes, bounds = word_hashes(texts.fillna("").tolist())
        words = np.diff(bounds)
        self.lengths = words + 1
        self.starts = np.concatenate(([0], np.cumsum(self.lengths)[:-1])).astype(np.int64)
        tokens = np.insert(hashes, bounds[1:], END)
        pairs = window_hashes(np.concatenate(([END], tokens)), 2)
        learned = np.repeat(learn.to_numpy(bool), self.lengths)
        self.keys, self.at, self.own = [], [], []
        for level in (tokens, pairs):
            keys, at = np.unique(level, return_inverse=True)
            self.keys.append(keys)
            self.at.append(at)
            self.own.append(np.bincount(at, weights=learned, minlength=len(keys)).astype(np.int64))
        self.end_at = int(np.searchsorted(self.keys[0], END))

    def counts(self, totals: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Corpus counts of every token, of its pair with the one before, and of the one before."""
        word = totals[0][self.at[0]]
        before = np.concatenate(([totals[0][self.end_at]], word[:-1]))
        return word, totals[1][self.at[1]], before


def _requests(ranges: int):
    """Distinct keys of a chunk, cut into ranges, with the chunk's own training counts."""
    width = np.uint64(min((1 << 64) // ranges + 1, (1 << 64) - 1))

    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        chunk, out = Chunk(group["text"], group["learn"]), []
        for order in (0, 1):
            keys, own = chunk.keys[order], chunk.own[order]
            part = keys // width
            cuts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1], [True])))
            out += [(key[0], order, int(part[a]), pack_numbers(keys[a:b]), pack_counts(own[a:b])) for a, b in zip(cuts[:-1], cuts[1:])]
        return pd.DataFrame(out, columns=["chunk", "ngram", "part", "keys", "counts"])

    return run


def _totals(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
    """Corpus counts of one key range, for each chunk that asked; sizes of the range go with one row."""
    asked = [unpack_numbers(k) for k in group["keys"]]
    keys, at = np.unique(np.concatenate(asked), return_inverse=True)
    total = np.bincount(at, weights=np.concatenate([unpack_counts(c) for c in group["counts"]]), minlength=len(keys)).astype(np.int64)
    answers = np.split(total[at], np.cumsum([len(a) for a in asked])[:-1])
    first = np.arange(len(group)) == 0
    return pd.DataFrame({"chunk": group["chunk"], "ngram": group["ngram"], "part": group["part"],
                         "counts": [pack_counts(a) for a in answers],
                         "tokens": np.where(first, total.sum(), 0), "types": np.where(first, (total > 0).sum(), 0)})


def _answers(group: pd.DataFrame) -> list[np.ndarray]:
    ordered = group.sort_values(["ngram", "part"])
    return [np.concatenate([unpack_counts(c) for c in ordered.loc[ordered["ngram"] == n, "counts"]]) for n in (0, 1)]


def estimates(word: np.ndarray, pair: np.ndarray, before: np.ndarray, tokens: int, types: int) -> np.ndarray:
    """One row per token: its probability given the word before, on its own, and uniform."""
    return np.column_stack([pair / np.maximum(before, 1), word / max(tokens, 1), np.full(len(word), 1 / (types + 1))])


def count_bucket(before: np.ndarray) -> np.ndarray:
    """Buckets of context counts, one per doubling; 0 is for unseen contexts."""
    return np.minimum(np.ceil(np.log2(before + 1.0)), BUCKETS - 1).astype(np.int64)


def learn_weights(cells: pd.DataFrame, types: int, rounds: int = 60) -> np.ndarray:
    """Mixture weights per bucket by expectation-maximisation.

    ``cells`` counts tokens by bucket and by their two estimates, rounded to quarter
    doublings (-1: zero), so its size has a bound whatever the corpus.
    """
    weights = np.tile([0.4, 0.4, 0.2], (BUCKETS, 1))
    weights[0] = [0.0, 0.8, 0.2]
    level = lambda c: np.where(c < 0, 0.0, 2.0 ** (-c / _STEPS_PER_DOUBLING))
    p = np.column_stack([level(cells["pair"].to_numpy(float)), level(cells["word"].to_numpy(float)), np.full(len(cells), 1 / (types + 1))])
    bucket, n = cells["bucket"].to_numpy(np.int64), cells["n"].to_numpy(float)
    for _ in range(rounds):
        share = weights[bucket] * p
        share *= (n / share.sum(axis=1))[:, None]
        use = np.column_stack([np.bincount(bucket, weights=share[:, k], minlength=BUCKETS) for k in range(3)]).astype(float)
        # A trace of every estimate stays, so that no text gets probability zero.
        use += np.where(np.arange(BUCKETS)[:, None] > 0, 1e-3, [0.0, 1e-3, 1e-3])
        weights = np.where(use.sum(axis=1, keepdims=True) > 0.01, use / use.sum(axis=1, keepdims=True), weights)
    return weights


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Log10 probabilities of all texts under the model of the rows where ``learn`` is true.

    Returns ``id_col``, ``learned``, ``n_tokens`` (words and one end mark), ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (add-one unigrams) and
    ``score`` (the interpolated model). Null texts count as empty: one end mark. If
    nothing is learned, all tokens are equally likely.
    """
    spark = prepare(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(1, math.ceil(size / chunk_bytes))
    dealt = rows.withColumn("chunk", F.pmod(F.xxhash64(F.lit(3), "id"), F.lit(chunks)))

    requests = dealt.groupBy("chunk").applyInPandas(
        _requests(max(1, chunks // CHUNKS_PER_RANGE)), "chunk long, ngram int, part long, keys binary, counts binary")
    answers = save(requests.groupBy("ngram", "part").applyInPandas(
        _totals, "chunk long, ngram int, part long, counts binary, tokens long, types long"), "counts")
    tokens, types = (v or 0 for v in answers.where("ngram = 0").agg(F.sum("tokens"), F.sum("types")).first())

    def tally(key: tuple, group: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        if not len(group):
            return pd.DataFrame({"bucket": [], "pair": [], "word": [], "n": []})
        chunk = Chunk(group["text"], group["learn"])
        word, pair, before = chunk.counts(_answers(totals))
        mine = np.repeat(group["learn"].to_numpy(bool), chunk.lengths)
        # The token at hand is deleted from all counts before they predict it.
        p = estimates(word[mine] - 1, pair[mine] - 1, before[mine] - 1, tokens - 1, types)
        with np.errstate(divide="ignore"):
            cells = np.where(p[:, :2] > 0, np.round(-_STEPS_PER_DOUBLING * np.log2(p[:, :2])), -1)
        cells = pd.DataFrame({"bucket": count_bucket(before[mine] - 1), "pair": cells[:, 0], "word": cells[:, 1]}).astype("int64")
        return cells.value_counts().rename("n").reset_index()

    cells = (dealt.groupBy("chunk").cogroup(answers.groupBy("chunk"))
             .applyInPandas(tally, "bucket long, pair long, word long, n long")
             .groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toPandas())
    weights = learn_weights(cells, types)

    def score(key: tuple, group: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        if not len(group):
            return pd.DataFrame({c: [] for c in ("id", "learned", "n_tokens", "n_known", "train_tokens", "base_score", "score")})
        chunk = Chunk(group["text"], group["learn"])
        word, pair, before = chunk.counts(_answers(totals))
        mixed = (estimates(word, pair, before, tokens, types) * weights[count_bucket(before)]).sum(axis=1)
        per_text = lambda values: np.add.reduceat(values, chunk.starts)
        return pd.DataFrame({"id": group["id"], "learned": group["learn"], "n_tokens": chunk.lengths, "n_known": per_text((word > 0).astype(np.int64)),
                             "train_tokens": tokens, "base_score": per_text(np.log10((word + 1.0) / (tokens + types + 1.0))),
                             "score": per_text(np.log10(mixed))})

    return (dealt.groupBy("chunk").cogroup(answers.groupBy("chunk"))
            .applyInPandas(score, "id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
            .withColumnRenamed("id", id_col))
