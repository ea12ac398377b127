"""Toxicity scores from a weighted lexicon.

Texts are folded first, so that look-alike letters and digits cannot hide a term.
One Aho-Corasick pass finds all terms; a term inside an exception phrase does not
count. The weights of the terms found, in total and per hundred words, give the
score. Terms are word beginnings whose share among documents labelled toxic is
well above that among others, so inflected and compounded forms are covered.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import prepare

# Look-alikes and the letters they stand for: digits, signs, Cyrillic, Greek, full-width.
LOOKALIKES = {
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i",
    "а": "a", "в": "b", "е": "e", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p",
    "с": "c", "т": "t", "у": "y", "х": "x", "ѕ": "s", "ԁ": "d", "ո": "n",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i",
} | {chr(0xFF41 + i): chr(0x61 + i) for i in range(26)}
# Harmless phrases around words that are insults elsewhere.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "not stupid", "not worthless", "sore loser")

SHORTEST_TERM, LONGEST_TERM = 4, 10
MAX_TERMS = 5000
MIN_LOG_ODDS = 2.0
MIN_DOCUMENTS = 3

# Other ASCII signs end a word; zero-width characters vanish.
_FOLD = str.maketrans({chr(c): " " for c in range(128) if not chr(c).isalnum()} | LOOKALIKES
                      | dict.fromkeys("­​‌‍⁠﻿", ""))


def fold(text: str | None) -> str:
    """Lower case with look-alikes replaced and words set off by single-character spaces."""
    return f" {(text or '').lower().translate(_FOLD)} "


def beginnings(folded: str) -> set[str]:
    """The beginnings of all words, and the whole words (which end in a space)."""
    found = set()
    for word in set(folded.split()):
        if len(word) >= SHORTEST_TERM:
            found.update(word[:n] for n in range(SHORTEST_TERM, min(len(word), LONGEST_TERM) + 1))
            found.add(word[:LONGEST_TERM * 2] + " ")
    return found


@dataclass(frozen=True)
class ToxicityModel:
    terms: dict[str, float]
    exceptions: tuple[str, ...]
    weights: tuple[float, float, float]

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for phrase in self.exceptions:
            folded = fold(phrase)
            found.add_word(folded, (len(folded), 0.0, True))
        for term, weight in self.terms.items():
            found.add_word(" " + term, (len(term) + 1, weight, False))
        if len(found):
            found.make_automaton()
        return found


def term_weight(folded: str, automaton) -> float:
    """Summed weights of the terms in a folded text, the best one per word, outside exceptions."""
    if not len(automaton):
        return 0.0
    best: dict[int, float] = {}
    excused: list[tuple[int, int]] = []
    for end, (length, weight, exception) in automaton.iter(folded):
        start = end - length + 1
        if exception:
            excused.append((start, end))
        elif weight > best.get(start, 0.0):
            best[start] = weight
    for first, last in excused:
        for start in [s for s in best if first <= s < last]:
            del best[start]
    return sum(best.values())


def features(text: str | None, automaton) -> tuple[float, float]:
    """Log of the total term weight, and of the weight per hundred words."""
    folded = fold(text)
    weight = term_weight(folded, automaton)
    return float(np.log1p(weight)), float(np.log1p(100 * weight / (folded.count(" ") + 1)))


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", id_col: str = "doc_id",
                 exceptions: tuple[str, ...] = EXCEPTIONS, max_documents: int = 20_000) -> ToxicityModel:
    """Learn terms, their weights and the score's scale from labelled rows.

    Uses about ``max_documents`` rows, picked by a hash of their ids. Rows without
    a label are ignored. Without toxic or without harmless rows no term is learned.
    """
    spark = prepare(labelled.sparkSession)
    known = labelled.where(F.col(label_col).isNotNull())
    rows = known.count()
    sample = (known.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) * F.lit(rows) < max_documents * 1_000_000)
              .select(F.col(text_col).alias("text"), (F.col(label_col) > 0).alias("toxic")))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {True: Counter(), False: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                found[toxic].update(beginnings(fold(text)))
                found[toxic][""] += 1
            yield pd.DataFrame([(t, found[True][t], found[False][t]) for t in found[True] | found[False]],
                               columns=["term", "bad", "good"])

    counts = sample.mapInPandas(count, "term string, bad long, good long").groupBy("term").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good")).where(F.col("bad") >= MIN_DOCUMENTS).persist()
    try:
        totals = counts.where("term = ''").collect()
        bad, good = (totals[0].bad, totals[0].good) if totals else (0, 0)
        odds = F.log((F.col("bad") + 0.5) / (bad + 1.0)) - F.log((F.col("good") + 0.5) / (good + 1.0))
        chosen = (counts.where("term <> ''").withColumn("weight", odds).where(F.col("weight") >= MIN_LOG_ODDS)
                  .orderBy(F.desc("bad"), "term").limit(MAX_TERMS).collect()) if bad and good else []
    finally:
        counts.unpersist()
    # Of beginnings that the same documents share, the longest says best what it stands for.
    bad_of = {row.term: row.bad for row in chosen}
    longer = {term[:-1] for term, n in bad_of.items() if n >= 0.9 * bad_of.get(term[:-1], n + 1)}
    chosen = [row for row in chosen if row.term not in longer]
    terms: dict[str, float] = {}
    for row in sorted(chosen, key=lambda r: (len(r.term), r.term)):
        # A longer beginning is worth keeping only where it says more than a shorter one.
        shorter = max((terms.get(row.term[:n], 0.0) for n in range(SHORTEST_TERM, len(row.term))), default=0.0)
        if row.weight > shorter + 0.1:
            terms[row.term] = float(row.weight)

    shared = spark.sparkContext.broadcast(ToxicityModel(terms, exceptions, (0.0, 0.0, 0.0)))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = shared.value.automaton()
        for batch in batches:
            found = [features(text, automaton) for text in batch["text"]]
            yield pd.DataFrame({"total": [f[0] for f in found], "density": [f[1] for f in found], "toxic": batch["toxic"]})

    seen = sample.mapInPandas(measure, "total double, density double, toxic boolean").toPandas()
    return ToxicityModel(terms, exceptions, _logistic(seen[["total", "density"]].to_numpy(float), seen["toxic"].to_numpy(float)))


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float, float]:
    """Ridge-regularised logistic regression by Newton's method; the last weight is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(3)
    for _ in range(steps if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + 0.1 * w
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        w = w - np.clip(np.linalg.solve(bend, slope), -3, 3)
    return tuple(w.tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``score`` from 0 to 1. Null and empty texts have no term and get the lowest score."""
    spark = prepare(docs.sparkSession)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = shared.value.automaton()
        weights = np.array(shared.value.weights)
        for texts in batches:
            x = np.array([(*features(text, automaton), 1.0) for text in texts]).reshape(-1, 3)
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))))

    return docs.withColumn("score", run(F.col(text_col)))
