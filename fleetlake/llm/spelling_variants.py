"""Words that differ by one letter, and the form that each rare variant stands for.

Near words share their first or their second half, so words are dealt into groups by
half and only groups are searched. A group's index is bit-sliced: for every position
and letter, one bit per word says whether the word has that letter there. Reading a
query word letter by letter, a few AND and OR steps over these bits tell for 64 indexed
words at a time which of them still match without an error, with one letter replaced,
or shifted by one position after an inserted or missing letter.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import prepare, save

# Letters, ASCII and Latin-1, in a row.
LETTER_RUN = r"[A-Za-zÀ-ÿ]+"
# Letters indexed per group; with words of ten letters, some 4,000 words.
LETTERS_PER_GROUP = 40_000
# Bits of queries times indexed words that are worked on at once.
CELLS = 1 << 21


def typed_words(docs: DataFrame, shortest: int, id_col: str = "doc_id", text_col: str = "text", one_in: int = 31) -> DataFrame:
    """Letter runs of all texts, A-Z lower-cased, as ``word`` and ``n``, with made typing errors.

    A run loses one letter in those documents in which the CRC-32 of id and run is
    divisible by ``one_in``, so that the true form of some variants is known. Results
    shorter than ``shortest`` are left out, as are null texts.
    """
    runs = F.regexp_extract_all(F.col(text_col), F.lit(LETTER_RUN.replace("+", f"{{{shortest},}}")), F.lit(0))
    lower = F.translate("_run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    code = F.crc32(F.concat(F.coalesce(F.col("_id"), F.lit("")), F.lit(":"), F.col("_run")).cast("binary"))
    lost = (F.col("_code") % F.length("_run")).cast("int")
    word = F.when(F.col("_code") % one_in == 0, F.concat(F.substr("_run", F.lit(1), lost), F.substr("_run", lost + 2))).otherwise(F.col("_run"))
    return (docs.select(F.col(id_col).cast("string").alias("_id"), F.explode(runs).alias("_run"))
            .withColumn("_run", lower).withColumn("_code", code).select(word.alias("word"))
            .where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def _halves(words: DataFrame) -> DataFrame:
    """Each word under the halves by which it meets all near words.

    Two near words have lengths L and L or L + 1. One edit leaves the first L // 2 letters
    or the last L - L // 2 as they are. So a word enters with its own length as L, and with one less.
    """
    length, half = F.length("word"), F.floor(F.col("size") / 2).cast("int")
    tail = F.substr("word", F.col("_length") - (F.col("size") - half) + 1)
    return (words.withColumn("_length", length)
            .withColumn("size", F.explode(F.filter(F.array(length, length - 1), lambda n: n > 0)))
            .withColumn("half", F.explode(F.array(F.concat(F.lit("<"), F.substr("word", F.lit(1), half)), F.concat(F.lit(">"), tail))))
            .drop("_length"))


class BitIndex:
    """Bit sets over a list of words, one per position and letter."""

    def __init__(self, words: list[str]):
        self.words = words
        self.longest = max(map(len, words))
        self.lengths = np.array([len(w) for w in words])
        codes = _codes(words, self.longest)
        self.letters = np.unique(codes[codes > 0])
        width = -(-len(words) // 64)
        # Row 0 and the last rows stand for positions outside of words; letter 0 is any other letter.
        self.bits = np.zeros((self.longest + 3, len(self.letters) + 1, width), np.uint64)
        for at in range(self.longest):
            for k, letter in enumerate(self.letters):
                self.bits[at + 1, k + 1] = self._set(codes[:, at] == letter)

    def _set(self, members: np.ndarray) -> np.ndarray:
        packed = np.zeros(self.bits.shape[2] * 8, np.uint8)
        found = np.packbits(members, bitorder="little")
        packed[: len(found)] = found
        return packed.view(np.uint64)

    def near(self, queries: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, indexed word), by place in their lists, that are exactly one edit apart.

        All queries have the same length.
        """
        length, last = len(queries[0]), self.bits.shape[0] - 1
        codes = _codes(queries, length)
        at = np.searchsorted(self.letters, codes)
        known = (at < len(self.letters)) & (self.letters[np.minimum(at, len(self.letters) - 1)] == codes)
        letter = np.where(known, at + 1, 0)
        shape = (len(queries), self.bits.shape[2])
        same = np.full(shape, np.iinfo(np.uint64).max)
        replaced, missing, extra = (np.zeros(shape, np.uint64) for _ in range(3))
        for i in range(length):
            behind, here, ahead = (self.bits[min(i + k, last), letter[:, i]] for k in range(3))
            # The query's letter has no counterpart; or the indexed word has a letter more before this one.
            extra = (extra & behind) | same
            missing = (missing | same) & ahead
            replaced = (replaced & here) | (same & ~here)
            same = same & here
        has = lambda n: self._set(self.lengths == n)
        found = (replaced & has(length)) | (extra & has(length - 1)) | ((missing | same) & has(length + 1))
        query, block = np.nonzero(found)
        bits = np.unpackbits(found[query, block].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        pair, bit = np.nonzero(bits)
        return query[pair], block[pair] * 64 + bit


def _codes(words: list[str], width: int) -> np.ndarray:
    """Code points, one row per word, filled up with 0."""
    return np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)


def _near_in_group(group: pd.DataFrame) -> pd.DataFrame:
    """Near pairs, each once and smaller word first, between a group's queries and its indexed words."""
    indexed, queries = group[group["indexed"]], group[group["asks"]]
    found = []
    if len(indexed) and len(queries):
        index = BitIndex(indexed["word"].tolist())
        n_indexed = indexed["n"].to_numpy()
        step = max(1, CELLS // (64 * index.bits.shape[2]))
        for _, same_length in queries.groupby(queries["word"].str.len()):
            for first in range(0, len(same_length), step):
                part = same_length.iloc[first:first + step]
                q, w = index.near(part["word"].tolist())
                found.append(pd.DataFrame({"a": part["word"].to_numpy()[q], "a_n": part["n"].to_numpy()[q],
                                           "b": np.array(index.words, object)[w], "b_n": n_indexed[w]}))
    pairs = pd.concat(found) if found else pd.DataFrame({"a": [], "a_n": [], "b": [], "b_n": []})
    turned = pairs["a"] > pairs["b"]
    pairs.loc[turned, ["a", "a_n", "b", "b_n"]] = pairs.loc[turned, ["b", "b_n", "a", "a_n"]].to_numpy()
    return pairs.drop_duplicates("a b".split()).astype({"a_n": "int64", "b_n": "int64"})


def near_words(words: DataFrame, letters_per_group: int = LETTERS_PER_GROUP) -> DataFrame:
    """All pairs of near words, both ways: ``word``, ``near`` and its ``near_n``.

    ``words`` holds distinct words with their ``n``. Halves that many words share are cut
    into parts, and every part meets every other in a group of its own, so groups stay small.
    """
    limit = F.greatest(F.lit(64), F.floor(F.lit(letters_per_group) / F.col("size")))
    halves = _halves(words)
    shared = (halves.groupBy("size", "half").agg(F.count(F.lit(1)).alias("_members")).where("_members > 1")
              .withColumn("_parts", F.ceil(F.col("_members") / limit)))
    dealt = save(halves.join(shared, ["size", "half"]), "word-halves")
    # One row per word length: how many groups its halves fill.
    groups = dealt.groupBy("size").agg(F.sum("_parts").alias("_rows")).withColumn("_groups", F.ceil(F.col("_rows") / limit))
    part = F.pmod(F.xxhash64(F.lit(3), "word"), F.col("_parts"))
    cell = F.concat_ws("/", "half", F.least("_part", "_other").cast("string"), F.greatest("_part", "_other").cast("string"))
    met = (dealt.join(F.broadcast(groups), "size").withColumn("_part", part)
           .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)))
           .select("size", F.pmod(F.xxhash64(cell), F.col("_groups")).alias("_group"), "word", "n",
                   (F.col("_part") <= F.col("_other")).alias("indexed"), (F.col("_part") >= F.col("_other")).alias("asks")))
    pairs = (met.groupBy("size", "_group").applyInPandas(_near_in_group, "a string, a_n long, b string, b_n long").distinct())
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                   F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    return pairs.select(F.inline(both))


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """Add ``form``, ``form_n``, ``n_near`` and ``root`` to distinct words with their ``n``.

    The form is the most frequent near word (ties: the smallest) if it occurs at least
    ``times`` as often as the word, else null. The root is reached by going from form to form.
    """
    prepare(words.sparkSession)
    words = save(words.select("word", "n"), "words")
    # Of equal counts the smallest word wins, so words are compared in reverse.
    best = F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("_best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    frequent = -F.col("_best.minus") >= times * F.col("n")
    found = save(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("_best.near")).alias("form"), F.when(frequent, -F.col("_best.minus")).alias("form_n")), "word-forms")

    # Every turn doubles the steps taken; counts grow with every step, so there are few.
    up = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = up.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        joined = save(up.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")), "roots")
        up = joined.select("word", "root")
        if joined.where("_moved").isEmpty():
            break
    return (found.join(up, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
