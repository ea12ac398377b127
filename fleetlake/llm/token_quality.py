"""Document quality by how a public tokeniser copes with the text.

Prose that a vocabulary was made for takes few tokens per character, hardly ever
falls back to bytes and uses many different tokens. Markup, keyboard noise and
endless repetition do not. Each document is measured, and a document far outside
what is usual for its language and length is rejected.
"""

from __future__ import annotations

import os
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import blocks, prepare, save, text_bytes, window_hashes, word_hashes

# Texts of fewer words, or with more than half their words in repeated runs, always fail.
# A language and length needs so many documents for a band of its own.
MIN_CLASS = 10
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A measure may stray from the median of its like by this many median deviations ...
DEVIATIONS = 6.0
# ... and by these amounts in any case.
SLACK = {"chars_per_token": 0.5, "byte_share": 0.10, "token_entropy": 0.2}

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = ("chars_per_token", "byte_share", "token_entropy")
_SCHEMA = ", ".join([*(f"{c} long" for c in COUNTS), *(f"{c} double" for c in MEASURES), "script string"])
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True


def repeated_words(hashes: np.ndarray, size: int = 3) -> int:
    """How many words lie in a run of ``size`` words that occurs twice or more in the text."""
    windows = window_hashes(hashes, size)
    if len(windows) < 2:
        return 0
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    twice = np.zeros(len(windows), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(hashes), bool)
    for k in range(size):
        covered[k:k + len(windows)] |= twice
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = Counter(text.split("\n"))
    return sum(n - 1 for line, n in lines.items() if n > 1 and line.strip(" \t\n\v\f\r"))


def script_of(text: str) -> str:
    """The script of most letters of a text, by their Unicode names; empty without letters."""
    letters: Counter = Counter()
    for char in sorted(set(text)):
        if char.isalpha():
            letters[unicodedata.name(char, "OTHER").split(" ")[0]] += text.count(char)
    return letters.most_common(1)[0][0] if letters else ""


def token_measures(ids: np.ndarray, is_byte: np.ndarray, chars: int) -> tuple[float, float, float]:
    """Characters per token, share of byte tokens, and token entropy in nats."""
    if not len(ids):
        return 0.0, 0.0, 0.0
    use = np.bincount(ids)
    share = use[use > 0] / len(ids)
    return chars / len(ids), float(is_byte[ids].mean()), float(-(share * np.log(share)).sum())


def measure_documents(docs: DataFrame, text_col: str, model_path: str) -> DataFrame:
    """Add the word counts and token measures of every whole text (null counts as empty)."""

    @F.pandas_udf(_SCHEMA)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        is_byte = np.array([model.is_byte(i) for i in range(model.get_piece_size())])
        for batch in batches:
            texts = batch.fillna("").tolist()
            out = []
            for lo, hi in blocks(texts):
                part = texts[lo:hi]
                hashes, bounds = word_hashes(part, fold_case=False)
                in_word, symbols = _per_text(part)
                for i, text in enumerate(part):
                    words = hashes[bounds[i]:bounds[i + 1]]
                    out.append((len(words), in_word[i], symbols[i], repeated_lines(text), repeated_words(words),
                                *token_measures(np.array(model.encode(text), np.int64), is_byte, in_word[i]), script_of(text)))
            yield pd.DataFrame(out, columns=[*COUNTS, *MEASURES, "script"])

    return docs.withColumn("_m", run(F.col(text_col))).select(*docs.columns, "_m.*")


def _per_text(texts: list[str]) -> tuple[list[int], list[int]]:
    """Characters inside words, and symbol characters, of each text."""
    data, at, space = text_bytes(texts)
    counts = []
    for what in (~space & ((data & 0xC0) != 0x80), _SYMBOL[data]):
        sums = np.concatenate(([0], np.cumsum(what)))
        counts.append((sums[at[1:] - 1] - sums[at[:-1]]).tolist())
    return counts[0], counts[1]


def rate_documents(docs: DataFrame, text_col: str = "text", lang_col: str | None = "lang",
                   model_path: str | None = None) -> DataFrame:
    """Counts, measures, ``script``, ``base_failed`` and ``kept`` for every row, without its text.

    ``base_failed``: fewer than 50 words, or over half of the words in repeated
    three-word runs. Others are kept if their measures lie in the band of documents
    of the same language (its script where the language is null or ``lang_col`` is
    None) and a like length: the median, plus or minus the larger of a fixed slack
    and six median deviations. Many tokens of few kinds and many byte tokens reject;
    their opposites do not. Null texts count as empty and fail.
    ``model_path`` defaults to ``piece_bpe_32k.model`` in TOKENIZER_DIR.
    """
    prepare(docs.sparkSession)
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    clash = {*COUNTS, *MEASURES, "script", "base_failed", "kept"}
    measured = measure_documents(docs.select(*[c for c in docs.columns if c not in clash]), text_col, path)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    saved = save(measured.withColumn("base_failed", failed).drop(text_col), "measures")
    family = F.coalesce(F.col(lang_col).cast("string"), F.col("script")) if lang_col else F.col("script")
    return with_verdict(saved, family)


def with_verdict(measured: DataFrame, family: Column) -> DataFrame:
    """Add ``kept`` to measured rows, by the bands of their family and length (in doublings).

    Where fewer than ``MIN_CLASS`` documents share both, the band is that of the whole
    family, and for a family as small, that of all documents. So no document is
    measured against itself alone, unless the table holds nothing else.
    """
    keyed = measured.withColumn("_family", family).withColumn("_length", F.floor(F.log2(F.col("n_words") + 1)))
    key, at = ["_family", "_length"], ["_level", "_of", "_long"]
    levels = F.explode(F.array(*[F.struct(F.lit(n).alias("_level"), of.alias("_of"), long.cast("long").alias("_long"))
                                 for n, (of, long) in enumerate([(F.col("_family"), F.col("_length")), (F.col("_family"), F.lit(-1)), (F.lit(""), F.lit(-1))])]))
    fit = keyed.where(~F.col("base_failed")).select(*MEASURES, levels.alias("_at")).select(*MEASURES, "_at.*")
    middle = save(fit.groupBy(at).agg(*[F.percentile_approx(m, 0.5, 1000).alias(f"{m}_mid") for m in MEASURES]), "middles")
    bands = save(fit.join(F.broadcast(middle), at).groupBy(at).agg(
        F.count(F.lit(1)).alias("_documents"), *[F.first(f"{m}_mid").alias(f"{m}_mid") for m in MEASURES],
        *[F.percentile_approx(F.abs(F.col(m) - F.col(f"{m}_mid")), 0.5, 1000).alias(f"{m}_dev") for m in MEASURES]), "bands")
    band = F.struct(*[f"{m}_{what}" for m in MEASURES for what in ("mid", "dev")])
    large = bands.where((F.col("_documents") >= MIN_CLASS) | (F.col("_level") == 2))
    chosen = (keyed.select(key).distinct().select(*key, levels.alias("_at")).select(*key, "_at.*").join(F.broadcast(large), at)
              .groupBy(key).agg(F.min_by(band, "_level").alias("_band")).select(*key, "_band.*"))
    width = {m: F.greatest(F.lit(SLACK[m]), DEVIATIONS * F.col(f"{m}_dev")) for m in MEASURES}
    off = {m: F.col(m) - F.col(f"{m}_mid") for m in MEASURES}
    inside = ((off["chars_per_token"] >= -width["chars_per_token"]) & (off["byte_share"] <= width["byte_share"])
              & (off["token_entropy"] >= -width["token_entropy"]))
    return (keyed.join(F.broadcast(chosen), key, "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))
            .select(*measured.columns, "kept"))
