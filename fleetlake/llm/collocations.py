"""Phrases whose words occur together more often than apart, per language.

Phrases of two and three words are counted exactly. Tasks count chunks of text into
counting quotient filters (see ``quotient_filter``) and cut them into key ranges; filters
of the same range are merged a few at a time, so the number of filters passed on grows in
proportion to the text and no task sees more than a few of them. A phrase cannot be more
frequent than its parts, so phrases with a part known to be rare are never counted: first
come words, then pairs, then phrases of three.

Words are lower-cased (A-Z only). Spaces and tabs separate words; line breaks and
``. , ; : ! ?`` also end a piece, which no phrase crosses.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.common import prepare, save, span_hashes
from fleetlake.llm.quotient_filter import ID_BITS, CountingFilter, pack, unpack

# Characters counted at once; longer texts are cut where a piece ends.
CHUNK_CHARS = 1 << 21
# Filters are cut into, and merged from, up to 2 ** FAN_BITS at a time.
FAN_BITS = 5
# Ids from here on are given to words whose hash another word has too.
FIRST_SPARE_ID = (1 << ID_BITS) - (1 << 24)
# Size of the bit maps that tell rare words and pairs apart; they are sent to all tasks.
BITMAP_BITS = 1 << 25

ENDS = b".,;:!?\n\x0b\x0c\r"
_PIECE_END = re.compile("[.,;:!?\n\x0b\x0c\r]")
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_WORDS_ONLY = bytes.maketrans(bytes(range(65, 91)) + ENDS, bytes(range(97, 123)) + b" " * len(ENDS))
_SEPARATES = np.isin(np.arange(256), list(ENDS + b" \t"))
_ENDS_PIECE = np.isin(np.arange(256), list(ENDS))


def _chunks(batches: Iterator[pd.DataFrame], chunk_chars: int) -> Iterator[tuple[str, bytes]]:
    """Texts of one language each, joined by line feeds, in chunks of about ``chunk_chars``."""
    waiting: dict[str, list[str]] = defaultdict(list)
    size: Counter = Counter()

    def flush(lang: str) -> tuple[str, bytes]:
        size[lang] = 0
        return lang, "\n".join(["", *waiting.pop(lang), ""]).encode()

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            start = 0
            while start < len(text):
                end = _PIECE_END.search(text, start + chunk_chars)
                stop = end.end() if end else len(text)
                waiting[lang].append(text[start:stop])
                size[lang] += stop - start
                start = stop
                if size[lang] >= chunk_chars:
                    yield flush(lang)
    for lang in list(waiting):
        yield flush(lang)


def word_ids(data: bytes, starts: np.ndarray, ends: np.ndarray, id_bits: int) -> np.ndarray:
    """Ids from 1 on for words that are byte ranges of ``data``; different words may share one."""
    hashes = span_hashes(np.frombuffer(data, np.uint8), starts, ends)
    return hashes >> np.uint64(64 - id_bits) if id_bits < ID_BITS else hashes % np.uint64(FIRST_SPARE_ID - 1) + np.uint64(1)


def count_words(texts: DataFrame, chunk_chars: int = CHUNK_CHARS, id_bits: int = ID_BITS) -> DataFrame:
    """``lang``, ``word``, its ``id`` and ``n``, for all words of texts with ``lang`` and ``text``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, data in _chunks(batches, chunk_chars):
            # ASCII white space is all that still separates words.
            counts = Counter(data.translate(_WORDS_ONLY).split())
            words = list(counts)
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            ends = np.cumsum(sizes + 1)
            ids = word_ids(b" " + b" ".join(words) + b" ", ends - sizes, ends, id_bits) if words else []
            yield pd.DataFrame({"lang": lang, "word": [w.decode() for w in words], "id": np.asarray(ids, np.int64), "n": list(counts.values())})

    return texts.mapInPandas(run, "lang string, word string, id long, n long").groupBy("lang", "word").agg(
        F.first("id").alias("id"), F.sum("n").alias("n"))


def _with_own_ids(words: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Give words that share an id with a smaller word a spare one; also returns these words.

    With ids of 42 bits, a hundred million different words share about a thousand.
    """
    shared = words.groupBy("id").agg(F.min("word").alias("_least"), F.max("word").alias("_most")).where("_least <> _most").drop("_most")
    moved = words.join(F.broadcast(shared), "id").where(F.col("word") != F.col("_least")).select("word").distinct().orderBy("word")
    spare = {row.word: FIRST_SPARE_ID + i for i, row in enumerate(moved.toLocalIterator())}
    if not spare:
        return words, spare
    table = words.sparkSession.createDataFrame(list(spare.items()), "word string, _spare long")
    return words.join(F.broadcast(table), "word", "left").withColumn("id", F.coalesce("_spare", "id")).drop("_spare"), spare


def _bitmap(frequent: DataFrame, key_col: str) -> np.ndarray:
    """One bit for each remainder of the keys of frequent rows, a fixed number of bits in all."""
    place = F.pmod(F.col(key_col), F.lit(BITMAP_BITS)) + 1
    rows = frequent.groupBy(F.bitmap_bucket_number(place).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    found = np.zeros((BITMAP_BITS // 32768, 4096), np.uint8)
    for row in rows.toLocalIterator():
        found[row["at"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return found.reshape(-1)


def _in_bitmap(keys: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    place = keys % np.uint64(BITMAP_BITS)
    return bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0


def phrase_keys(data: bytes, spare: dict[str, int], words: np.ndarray, pairs: np.ndarray | None = None,
                id_bits: int = ID_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all pairs of words within a piece, but for those with a word known to be rare.

    Given the bit map of frequent ``pairs``, keys of three words in a row instead.
    """
    data = data.translate(_LOWER)
    raw = np.frombuffer(data, np.uint8)
    between = _SEPARATES[raw]
    edges = np.flatnonzero(between[1:] != between[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    ids = word_ids(data, starts, ends, id_bits)
    common = _in_bitmap(ids, words)
    if spare:
        moved = [w.encode() for w in spare]
        sizes = np.array([len(w) for w in moved])
        stops = np.cumsum(sizes + 1)
        taken = np.unique(word_ids(b" " + b" ".join(moved) + b" ", stops - sizes, stops, id_bits))
        for i in np.flatnonzero(np.isin(ids, taken)):
            own = spare.get(data[starts[i]:ends[i]].decode())
            if own is not None:
                ids[i], common[i] = own, True
    piece = np.cumsum(_ENDS_PIECE[raw], dtype=np.int32)[starts]
    two = np.flatnonzero((piece[1:] == piece[:-1]) & common[1:] & common[:-1])
    keys = pack(ids[two], ids[two + 1], np.zeros(len(two), np.uint64))
    if pairs is None:
        return keys
    two = two[_in_bitmap(keys[0], pairs)]
    three = two[:-1][two[1:] == two[:-1] + 1]
    return pack(ids[three], ids[three + 1], ids[three + 2])


def count_phrases(texts: DataFrame, spare: dict[str, int], words: np.ndarray, pairs: np.ndarray | None, least: int, chunks: int,
                  chunk_chars: int = CHUNK_CHARS, id_bits: int = ID_BITS, fan_bits: int = FAN_BITS) -> DataFrame:
    """Phrases that occur ``least`` times: ``lang``, ids ``w1``, ``w2``, ``w3`` (0: none), part of their ``key`` and count ``f``.

    ``words`` and ``pairs`` are as for ``phrase_keys``; ``chunks`` is about how many chunks the texts fill.
    """
    shared = texts.sparkSession.sparkContext.broadcast((spare, words, pairs))
    fields = "lang string, range long, chunk long, filter binary"

    def rows(lang: str, found: CountingFilter, prefix: int, skip: int, chunk: int) -> pd.DataFrame:
        parts = found.split(fan_bits, skip)
        return pd.DataFrame([(lang, prefix << fan_bits | d, chunk, part.to_bytes(skip + fan_bits)) for d, part in parts],
                            columns=["lang", "range", "chunk", "filter"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, data in _chunks(batches, chunk_chars):
            found = CountingFilter.of(*phrase_keys(data, *shared.value, id_bits))
            # Chunks are dealt by what they hold.
            yield rows(lang, found, 0, 0, int(found.high[-1] >> np.uint64(1)) if len(found.high) else 0)

    def merged(group: pd.DataFrame, skip: int) -> CountingFilter:
        return CountingFilter.merge([CountingFilter.from_bytes(f, int(group["range"].iloc[0]), skip) for f in group["filter"]])

    def merge_and_split(skip: int):
        return lambda key, group: rows(key[0], merged(group, skip), key[1], skip, key[2])

    def frequent_phrases(skip: int):
        def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
            found = merged(group, skip)
            often = found.counts >= least
            ids = unpack(found.high[often], found.low[often])
            return pd.DataFrame({"lang": key[0], **{f"w{i + 1}": w.astype(np.int64) for i, w in enumerate(ids)},
                                 "key": found.high[often].astype(np.int64), "f": found.counts[often]})
        return run

    filters, skip = texts.mapInPandas(count, fields), fan_bits
    while chunks > 1 << fan_bits:
        chunks = -(-chunks >> fan_bits)
        dealt = filters.withColumn("chunk", F.pmod(F.xxhash64(F.lit(skip), "chunk"), F.lit(chunks)))
        filters = save(dealt.groupBy("lang", "range", "chunk").applyInPandas(merge_and_split(skip), fields), "phrase-filters")
        skip += fan_bits
    return filters.groupBy("lang", "range").applyInPandas(frequent_phrases(skip), "lang string, w1 long, w2 long, w3 long, key long, f long")


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the parts' counts ``l``, ``r`` and the score of each phrase's lowest-scoring cut."""
    w = [F.col(f"w{i}") for i in (1, 2, 3)]
    none = F.lit(0).cast("long")
    cut = lambda k, left, right: F.struct(F.lit(k).alias("k"), F.struct(*[c.alias(f"w{i + 1}") for i, c in enumerate(left)]).alias("left"),
                                          F.struct(*[c.alias(f"w{i + 1}") for i, c in enumerate(right)]).alias("right"))
    one = cut(1, [w[0], none, none], [w[1], w[2], none])
    cuts = F.when(w[2] == 0, F.array(one)).otherwise(F.array(one, cut(2, [w[0], w[1], none], [w[2], none, none])))
    of = counts.select("lang", F.struct("w1", "w2", "w3").alias("part"), F.col("f").alias("_f"))
    whole = lambda c: F.col(c).cast("decimal(16,0)")
    score = F.expr("(cast(1000000 as decimal(7,0)) * _a * _a) div (_l * _r)")
    lowest = F.min(F.struct("score", "k", "l", "r")).alias("_cut")
    return (phrases.select("lang", "w1", "w2", "w3", F.col("f").alias("a"), F.inline(cuts))
            .join(of.withColumnsRenamed({"part": "left", "_f": "l"}), ["lang", "left"])
            .join(of.withColumnsRenamed({"part": "right", "_f": "r"}), ["lang", "right"])
            .withColumns({"_a": whole("a"), "_l": whole("l"), "_r": whole("r")}).withColumn("score", score)
            .groupBy("lang", "w1", "w2", "w3", "a").agg(lowest)
            .select("lang", "w1", "w2", "w3", "a", "_cut.l", "_cut.r", "_cut.score"))


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, inside_percent: int = 50, text_col: str = "text",
                 lang_col: str = "lang", chunk_chars: int = CHUNK_CHARS, id_bits: int = ID_BITS, fan_bits: int = FAN_BITS) -> DataFrame:
    """The ``top`` phrases of each language (null: ``und``) with ``lang``, ``rank``, ``phrase``, counts and ``score``.

    A phrase of count ``a`` is cut in two where that scores lowest: a million times
    a * a / (l * r), whole numbers only, with ``l`` and ``r`` the counts of its parts; ``n`` counts all
    words of the language. A phrase inside a longer one that has at least ``inside_percent``
    of its count is left out. Null and empty texts have no words.
    """
    prepare(docs.sparkSession)
    texts = docs.where(F.length(text_col) > 0).select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    words, spare = _with_own_ids(save(count_words(texts, chunk_chars, id_bits), "words"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = words.where(F.col("n") >= least).select("lang", "id", "word", "n")
    # Words have six or seven letters on average, and every task ends with a chunk that is not full.
    chunks = texts.rdd.getNumPartitions() + 7 * (totals.agg(F.sum("n")).first()[0] or 0) // chunk_chars
    count = lambda pairs: save(count_phrases(texts, spare, common, pairs, least, chunks, chunk_chars, id_bits, fan_bits), "phrases")
    common = _bitmap(frequent, "id")
    pairs = count(None)
    phrases = pairs.unionByName(count(_bitmap(pairs, "key"))).drop("key")

    zero = F.lit(0).cast("long")
    singles = frequent.select("lang", F.col("id").alias("w1"), zero.alias("w2"), zero.alias("w3"), F.col("n").alias("f"))
    scored = _scored(phrases, phrases.unionByName(singles))
    longer = (phrases.where("w3 <> 0")
              .select("lang", "f", F.inline(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")))))
              .groupBy("lang", "w1", "w2").agg(F.max("f").alias("_longer")).withColumn("w3", zero))
    alone = F.col("_longer").isNull() | (100 * F.col("_longer") < inside_percent * F.col("a"))
    # Phrases that tie for the last place stay until their words are known.
    order = [F.desc("score"), F.desc("a")]
    best = (scored.join(longer, ["lang", "w1", "w2", "w3"], "left").where(alone)
            .withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top))
    for i in (1, 2, 3):
        best = best.join(frequent.select("lang", F.col("id").alias(f"w{i}"), F.col("word").alias(f"_word{i}")), ["lang", f"w{i}"], "left")
    named = best.withColumn("phrase", F.concat_ws(" ", "_word1", "_word2", "_word3"))
    return (named.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")))
            .where(F.col("rank") <= top).join(F.broadcast(totals), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
