"""Phrase collocations, spelling variants and quality scores against plain restatements and held-out labels."""

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake.llm import queries
from fleetlake.llm.collocations import collocations
from fleetlake.llm.quotient_filter import CountingFilter, pack, unpack
from fleetlake.llm.spelling_variants import group_variants, near_words


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected_collocations(rows, least, top):
    texts, found = defaultdict(list), []
    for row in rows:
        texts[row.lang or "und"].append(lower(row.text))
    for lang, own in texts.items():
        counts, n = Counter(), 0
        for piece in (p for text in own for p in re.split("[.,;:!?\x0A-\x0D]", text)):
            words = re.findall("[^\x20\x09]+", piece)
            n += len(words)
            counts.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
        often = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in often.items():
            if len(p) == 2 and any(100 * b >= 50 * a for q, b in often.items() if len(q) == 3 and p in (q[:2], q[1:])):
                continue
            score, k = min((1_000_000 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(found)


def test_collocations(spark, odd_tables):
    docs = spark.read.parquet(f"{odd_tables}/documents.parquet")
    rows = docs.collect()
    assert sorted(map(tuple, queries.phrase_collocations(spark, odd_tables).collect())) == expected_collocations(rows, 10, 2000)


def test_collocations_over_many_chunks_and_with_shared_word_ids(spark, odd_tables):
    docs = spark.read.parquet(f"{odd_tables}/documents.parquet")
    found = collocations(docs, least=4, top=50, chunk_chars=3000, id_bits=8, fan_bits=1)
    assert sorted(map(tuple, found.collect())) == expected_collocations(docs.collect(), 4, 50)


def test_collocation_scores_beyond_64_bits(spark):
    from fleetlake.llm.collocations import _scored

    a, left, right = 9_000_000_000_007, 9_000_000_000_011, 9_000_000_000_021
    counts = spark.createDataFrame([("en", 1, 2, 0, a), ("en", 1, 0, 0, left), ("en", 2, 0, 0, right)], "lang string, w1 long, w2 long, w3 long, f long")
    assert _scored(counts.where("w2 <> 0"), counts).first().score == 1_000_000 * a * a // (left * right)


def test_counting_filters_keep_every_key_and_count():
    rng = np.random.default_rng(3)
    ids = rng.integers(0, 1 << 42, (3, 5000), dtype=np.uint64)
    ids[:, 2500:] = ids[:, :2500]
    keys = pack(*ids)
    assert all((a == b).all() for a, b in zip(unpack(*keys), ids))
    whole = CountingFilter.of(*keys, rng.integers(1, 900, 5000))
    parts = [(d, part.to_bytes(5)) for d, part in whole.split(5)]
    again = CountingFilter.merge([CountingFilter.from_bytes(data, d, 5) for d, data in parts])
    assert len(whole.high) == 2500 and whole.counts.sum() == again.counts.sum()
    assert all((getattr(whole, f) == getattr(again, f)).all() for f in ("high", "low", "counts"))


def expected_words(rows, shortest=7):
    counts = Counter()
    for row in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", row.text or ""):
            run = lower(run)
            code = zlib.crc32(f"{row.doc_id}:{run}".encode())
            if code % 31 == 0:
                run = run[:code % len(run)] + run[code % len(run) + 1:]
            counts[run] += len(run) >= shortest
    return {w: n for w, n in counts.items() if n >= 2}


def expected_forms(counts):
    holes = defaultdict(set)
    for w in counts:
        for i in range(len(w)):
            holes[w[:i] + w[i + 1:]].add((w, i))
    near = defaultdict(set)
    for rest, words in holes.items():
        for w, i in words:
            near[w].update(v for v, j in words if i == j and v != w)
            if rest in counts:
                near[w].add(rest)
                near[rest].add(w)
    forms = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    forms = {w: f for w, f in forms.items() if counts[f] >= 10 * counts[w]}

    def root(w):
        return root(forms[w]) if w in forms else w

    return {w: (forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_spelling_variants(spark, odd_tables, folder):
    tables = odd_tables.removesuffix("odd") + folder
    rows = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    found = queries.spelling_variants_of_words(spark, tables).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == expected_forms(expected_words(rows))


def test_variants_follow_forms_to_the_last_and_break_ties(spark):
    counts = {"aaaaaaa": 5, "aaaaaab": 50, "aaaaabb": 5000, "aaaabbb": 50_000, "aaaaaac": 50, "bbbbbbbb": 3, "x" * 3000: 90, "x" * 2999: 1, "é": 40, "e": 2}
    found = group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found.collect()} == expected_forms(counts)


def test_halves_that_many_words_share_are_searched_in_parts(spark):
    letters = "abcdefghijklmnop"
    words = [f"common{a}{b}" for a in letters for b in letters]
    found = near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long"), letters_per_group=100)
    pairs = [(r.word, r.near) for r in found.collect()]
    assert len(pairs) == len(set(pairs)) == len(words) * 30


def test_quality_scores_find_low_quality_that_was_held_out(spark, odd_tables):
    tables = odd_tables.removesuffix("odd") + "sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    rows = queries.quality_scores(spark, tables).where("held_out").join(labels, "doc_id").collect()
    right = defaultdict(list)
    for row in rows:
        assert zlib.crc32(str(row.doc_id).encode()) % 3 == 1 and 0 <= row.score <= 1
        right[row.quality].append(row.predicted == row.quality)
    assert np.mean(right[1]) > 0.98 and np.mean(right[0]) > 0.9


def test_quality_scores_do_not_depend_on_partitions(spark, mid_tables):
    from fleetlake.llm.quality_classifier import fit_quality

    docs = spark.read.parquet(f"{mid_tables}/documents.parquet").join(spark.read.parquet(f"{mid_tables}/labels.parquet"), "doc_id")
    assert np.allclose(fit_quality(docs, passes=2), fit_quality(docs.repartition(7, F.col("text")), passes=2))
