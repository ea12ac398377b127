"""Near-duplicate documents by one-permutation MinHash.

Every text becomes the set of its word runs (shingles). One hash of each shingle
picks a bin and a rank within it; the smallest rank of each bin is the signature,
and empty bins borrow from other bins along a fixed random walk (optimal
densification). Groups of bins form bands; texts that agree on a band share a
bucket. A bucket proposes a star, each member with one hub, so the number of
pairs grows with the members and not with their square. Every proposed pair is
confirmed on the full shingle sets, once. Buckets whose members the confirmed links
leave in different groups propose further stars, with other hubs, as long as that
leaves them with clearly fewer groups. So a bucket takes part in few turns, however
many members it has. Hubs that have met everyone leave their bucket.

Texts that still share a bucket but no group may have a long passage in common and
little else. They are compared by their rarest shingles: similar texts must agree on
one of these, and where the first such one stands bounds what they can share. This
leaves out no similar pair, and few others remain to be confirmed.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import blocks, mix, prepare, save, shingle_set, word_hashes

_ATTEMPTS = 64
# Members of a bucket that meet all its others in one turn, after the first turn.
HUBS = 4
# A bucket has further turns while each leaves it with at most this share of its groups.
SHRINKING = 0.75
# Shingles are counted in so many slots; shingles that share a slot count together.
SLOTS = 1 << 20


def _walks(bins: int) -> np.ndarray:
    """For each bin, the other bins it tries to borrow from, in order."""
    cells = np.arange(bins * _ATTEMPTS, dtype=np.uint64) + np.uint64(0xD6E8FEB86659FD93)
    return (mix(cells) % np.uint64(bins)).astype(np.int64).reshape(_ATTEMPTS, bins)


def signature(shingles: np.ndarray, bins: int, walks: np.ndarray) -> np.ndarray:
    """One-permutation MinHash of a sorted, non-empty shingle set, all bins filled."""
    # The high half of a hash picks the bin, so the sorted set lists each bin's smallest first.
    bin_of = ((shingles >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
    first = np.flatnonzero(np.concatenate(([True], bin_of[1:] != bin_of[:-1])))
    own = bin_of[first].astype(np.int64)
    values = np.zeros(bins, np.uint64)
    values[own] = shingles[first]
    filled = np.zeros(bins, bool)
    filled[own] = True
    missing = np.flatnonzero(~filled)
    for attempt in walks:
        if not len(missing):
            break
        donors = attempt[missing]
        lucky = filled[donors]
        values[missing[lucky]] = values[donors[lucky]]
        missing = missing[~lucky]
    values[missing] = shingles[0]
    return values


def signatures(docs: DataFrame, id_col: str, text_col: str, words: int, bands: int, rows: int) -> DataFrame:
    """Per document: shingle count, a 128-bit key of the whole set, and one bucket per band."""
    bins = bands * rows

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        walks = _walks(bins)
        salt = np.arange(bands, dtype=np.uint64)
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            out = []
            for lo, hi in blocks(texts):
                hashes, bounds = word_hashes(texts[lo:hi])
                for i in range(hi - lo):
                    shingles = shingle_set(hashes[bounds[i]:bounds[i + 1]], words)
                    if not len(shingles):
                        out.append((0, b"", None))
                        continue
                    values = signature(shingles, bins, walks).reshape(bands, rows)
                    bucket = mix(salt)
                    for k in range(rows):
                        bucket = mix(bucket * np.uint64(3) + values[:, k])
                    out.append((len(shingles), blake2b(shingles.tobytes(), digest_size=16).digest(), bucket.view(np.int64)))
            yield pd.DataFrame({"id": batch["id"], "n_shingles": [o[0] for o in out],
                                "set_key": [o[1] for o in out], "buckets": [o[2] for o in out]})

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInPandas(
        run, "id long, n_shingles long, set_key binary, buckets array<long>")


def confirmed_links(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets share ``percent`` of their union or more."""
    columns = pairs.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            both = list(zip(batch["text_a"], batch["text_b"]))
            for i, pair in enumerate(both):
                hashes, bounds = word_hashes(pair)
                a, b = (shingle_set(hashes[bounds[k]:bounds[k + 1]], words) for k in (0, 1))
                common = len(a) + len(b) - len(np.union1d(a, b))
                keep[i] = 100 * common >= percent * (len(a) + len(b) - common)
            yield batch.loc[keep, columns]

    with_a = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    with_b = with_a.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return with_b.select(*columns, "text_a", "text_b").mapInPandas(run, pairs.schema)


def _shingle_sets(texts: list[str], words: int) -> Iterator[np.ndarray]:
    for lo, hi in blocks(texts):
        hashes, bounds = word_hashes(texts[lo:hi])
        for i in range(hi - lo):
            yield shingle_set(hashes[bounds[i]:bounds[i + 1]], words)


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(SLOTS)).astype(np.int64)


def rarest_shingles(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The rarest shingles of every text (``id``, ``component``, ``text``), and their ``place`` from the rarest on.

    Two texts that share ``percent`` of their union share one of these. The order of
    shingles is the same for all texts: by how many texts have them, about, then by hash.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for shingles in _shingle_sets(batch["text"].tolist(), words):
                np.add.at(total, _slots(shingles), 1)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"slot": used, "n": total[used]})

    counted = texts.select("text").mapInPandas(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    common = np.zeros(SLOTS, np.float32)
    common[counted["slot"].to_numpy(np.int64)] = counted["n"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, rarest = [], []
            for shingles in _shingle_sets(batch["text"].tolist(), words):
                n = len(shingles)
                order = np.argsort(common[_slots(shingles)], kind="stable")
                sizes.append(n)
                rarest.append(shingles[order[:n + (-percent * n) // 100 + 1]])
            if rarest:
                taken = [len(r) for r in rarest]
                yield pd.DataFrame({"id": np.repeat(batch["id"].to_numpy(), taken), "component": np.repeat(batch["component"].to_numpy(), taken),
                                    "n_shingles": np.repeat(sizes, taken), "shingle": np.concatenate(rarest).view(np.int64),
                                    "place": np.concatenate([np.arange(t) for t in taken])})

    return texts.select("id", "component", "text").mapInPandas(
        run, "id long, component long, n_shingles long, shingle long, place long")


def _size_step(size: Column) -> Column:
    """Whole numbers that grow with a size, 32 per doubling."""
    shift = F.greatest(F.lit(0), F.length(F.bin(size)) - 6)
    return F.call_function("shiftright", size, shift) + 32 * shift


def possible_pairs(rarest: DataFrame, percent: int) -> DataFrame:
    """All pairs of texts of different groups that can share ``percent`` of their union, judged by their rarest shingles.

    Texts whose first common shingle has ``place`` p share at most the ``n_shingles`` - p
    from there on, which limits how large the other text may be. Pairs are looked up by
    shingle and both sizes, so that a shingle of many texts does not pair them all.
    """
    shared = rarest.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    size = F.col("n_shingles")
    limit = F.floor((100 + percent) * (size - F.col("place")) / percent) - size
    kept = save(rarest.join(shared, "shingle", "left_semi").withColumn("limit", limit), "rarest")
    least = F.ceil(percent * size / 100)
    smaller = (kept.where(F.col("limit") >= size).withColumn("step", _size_step(size))
               .withColumn("other_step", F.explode(F.sequence(_size_step(size), _size_step(F.col("limit"))))))
    larger = (kept.where(F.col("limit") >= least).withColumn("other_step", _size_step(size))
              .withColumn("step", F.explode(F.sequence(_size_step(least), _size_step(F.least(size, "limit"))))))
    both = smaller.alias("s").join(larger.alias("l"), ["shingle", "step", "other_step"])
    fits = (F.col("l.n_shingles").between(F.col("s.n_shingles"), F.col("s.limit")) & (F.col("s.n_shingles") <= F.col("l.limit"))
            & (F.col("s.component") != F.col("l.component")))
    one, other = (F.struct(f"{side}.id", f"{side}.component") for side in "sl")
    return (both.where(fits).select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()
            .select(F.col("a.id").alias("a"), F.col("b.id").alias("b"), F.col("a.component").alias("group_a"), F.col("b.component").alias("group_b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in the links (``a``, ``b``).

    Every node points to its smallest neighbour, chains of pointers are shortened
    to their ends, and the graph of those ends is solved the same way, until no
    link is left. Nothing is gathered per node, so a node may have any number of links.
    """
    edges = save(links.select("a", "b").where("a <> b").distinct(), "links")
    labels = save(edges.select(F.explode(F.array("a", "b")).alias("id")).distinct()
                  .withColumn("component", F.col("id")), "labels")
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        parents = save(both.groupBy("a").agg(F.min("b").alias("to")).where("to < a"), "parents")
        while True:
            onward = parents.select(F.col("a").alias("to"), F.col("to").alias("next"))
            parents = save(parents.join(onward, "to", "left")
                           .select("a", F.coalesce("next", "to").alias("to"), F.col("next").isNotNull().alias("moved")), "parents")
            moving = not parents.where("moved").isEmpty()
            parents = parents.select("a", "to")
            if not moving:
                break
        labels = save(_relabel(labels, parents, "component"), "labels")
        edges = save(_relabel(_relabel(edges, parents, "a"), parents, "b").where("a <> b").distinct(), "links")
    return labels


def _relabel(df: DataFrame, mapping: DataFrame, column: str) -> DataFrame:
    """Replace the values of ``column`` that ``mapping`` (``a`` -> ``to``) knows."""
    known = mapping.select(F.col("a").alias("_from"), F.col("to").alias("_to"))
    return (df.join(known, F.col(column) == F.col("_from"), "left")
            .withColumn(column, F.coalesce("_to", column)).select(*df.columns))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80, bands: int = 30, rows: int = 5) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents link when their distinct ``words``-word shingles overlap by
    ``percent`` of the union or more; ``component_id`` is the smallest id reachable
    over links and ``kept`` marks the document that carries it. Null and empty
    texts have no shingles and link with nothing. Repeated rows of one id share
    their group. A null id is kept and has no group. Other columns are ignored.
    """
    prepare(docs.sparkSession)
    found = save(signatures(docs, id_col, text_col, words, bands, rows), "signatures")

    # Equal sets need no comparison: the smallest id stands for them.
    shared = found.where("n_shingles > 0 and id is not null")
    sets = save(shared.groupBy("set_key").agg(F.min("id").alias("first_id")), "sets")
    alone = shared.join(sets.select(F.col("first_id").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    spread = alone.select("id", "n_shingles", F.explode("buckets").alias("bucket"))
    busy = save(spread.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select("bucket"), "busy")
    members = save(spread.join(busy, "bucket", "left_semi"), "buckets").withColumn("component", F.col("id"))

    ids = save(members.select("id").distinct(), "candidates")
    texts = save(docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
                 .join(ids, "id", "left_semi").dropDuplicates(["id"]), "texts")

    links = tried = None
    settled = []
    members = members.withColumn("groups", F.lit(None).cast("long"))
    turn = 0
    while True:
        mixed = save(_hubs(members, turn), "hubs")
        hubs = mixed.where("goes_on").select("bucket", "hubs", "groups")
        settled.append(members.join(mixed.where("not goes_on"), "bucket", "left_semi").select("bucket", "id", "component"))
        pairs = _star_pairs(members, hubs, percent)
        if not turn:  # most groups are whole once each document is linked to the hub it shares most buckets with
            pairs = pairs.groupBy("b", "group_b").agg(F.max(F.struct("shared", "a", "group_a")).alias("top")).select("top.*", "b", "group_b")
        else:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = save(pairs.select("a", "b", "group_a", "group_b"), "pairs")
        tried = pairs.select("a", "b") if tried is None else tried.union(pairs.select("a", "b"))
        new = save(confirmed_links(pairs, texts, words, percent)
                   .select(F.col("group_a").alias("a"), F.col("group_b").alias("b")), "confirmed")
        members = members.drop("groups").join(hubs, "bucket")
        if turn:  # a hub has met everyone in its bucket
            members = members.where(~F.array_contains("hubs.id", F.col("id")))
        else:  # one hub alone does not tell whether a bucket's groups belong together
            members = members.withColumn("groups", F.lit(None).cast("long"))
        members = members.drop("hubs")
        if not new.isEmpty():
            links = new if links is None else links.union(new)
            merged = connected_components(new).select(F.col("id").alias("a"), F.col("component").alias("to"))
            members = _relabel(members, merged, "component")
        elif turn:
            break
        members = save(members, "buckets")
        turn += 1

    # Hubs that leave have met everyone; the others in buckets of several groups have not.
    labels = None if links is None else connected_components(links)
    for part in settled:
        members = members.select("bucket", "id", "component").union(part)
    if labels is not None:
        members = _relabel(members, labels.select(F.col("id").alias("a"), F.col("component").alias("to")), "component")
    members = save(members, "buckets")
    several = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = save(members.join(several, "bucket", "left_semi").select("id", "component").distinct(), "apart")
    if not apart.isEmpty():
        unmet = save(texts.join(apart, "id"), "unmet")
        pairs = save(possible_pairs(save(rarest_shingles(unmet, words, percent), "shingles"), percent), "pairs")
        new = save(confirmed_links(pairs, unmet, words, percent)
                   .select(F.col("group_a").alias("a"), F.col("group_b").alias("b")), "confirmed")
        if not new.isEmpty():
            labels = connected_components(new if links is None else links.union(new))

    of_set = sets.select("set_key", F.col("first_id").alias("id"))
    if labels is not None:
        of_set = of_set.join(labels, "id", "left")
    else:
        of_set = of_set.withColumn("component", F.col("id"))
    of_set = save(of_set.select("set_key", F.coalesce("component", "id").alias("component")), "groups")
    return (found.join(of_set, "set_key", "left")
            .withColumn("component", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")))
            .select(F.col("id").alias(id_col), "n_shingles", F.col("component").alias("component_id"),
                    F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept")))


def _hubs(members: DataFrame, turn: int) -> DataFrame:
    """The ``hubs`` of every ``bucket`` with members of several groups, how many ``groups``, and whether it ``goes_on``.

    The first turn takes each bucket's smallest id, which copies share over all their
    buckets; later turns take a few members in an order of their own. A bucket does not
    go on if the turn before (which left its count in ``groups``) joined few of its groups.
    """
    orders = [F.xxhash64(F.lit(turn * HUBS + k), "id") for k in range(HUBS)] if turn else [F.col("id")]
    names = [f"hub{k}" for k in range(len(orders))]
    first = [F.min(F.struct(o.alias("order"), "id", "n_shingles", "component")).alias(name) for o, name in zip(orders, names)]
    by_group = members.groupBy("bucket", "component").agg(F.min("groups").alias("before"), *first)
    plain = [F.struct(h["id"].alias("id"), h["n_shingles"].alias("n_shingles"), h["component"].alias("component")) for h in map(F.min, names)]
    return (by_group.groupBy("bucket").agg(F.array_distinct(F.array(*plain)).alias("hubs"), F.count(F.lit(1)).alias("groups"), F.min("before").alias("before"))
            .where("groups > 1").withColumn("goes_on", F.coalesce(F.col("groups") <= SHRINKING * F.col("before"), F.lit(True))).drop("before"))


def _star_pairs(members: DataFrame, hubs: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a`` < ``b``) of hubs and members of other groups, and how many buckets they share.

    Pairs whose set sizes rule out the similarity are left out.
    """
    met = members.join(hubs, "bucket").withColumn("hub", F.explode("hubs")).where(F.col("hub.component") != F.col("component"))
    sizes = F.col("hub.n_shingles"), F.col("n_shingles")
    hub, member = F.struct("hub.id", "hub.component"), F.struct("id", "component")
    return (met.where(100 * F.least(*sizes) >= percent * F.greatest(*sizes))
            .select(F.least(hub, member).alias("a"), F.greatest(hub, member).alias("b"))
            .groupBy(F.col("a.id").alias("a"), F.col("a.component").alias("group_a"),
                     F.col("b.id").alias("b"), F.col("b.component").alias("group_b")).agg(F.count(F.lit(1)).alias("shared")))
