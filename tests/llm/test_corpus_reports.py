"""Every corpus report against a plain restatement of its result, on tables with nulls and repeats."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def fold(doc_id, n):
    return zlib.crc32(str(doc_id).encode()) % n


@pytest.fixture(scope="module")
def docs(spark, odd_tables):
    return spark.read.parquet(f"{odd_tables}/documents.parquet").toPandas().to_dict("records")


def by_id(df):
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_near_duplicate_groups(spark, odd_tables, docs):
    sets = {}
    for d in docs:
        w = WORD.findall(lower(d["text"]))
        sets[d["doc_id"]] = {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set()
    group = {i: i for i in sets}

    def top(x):
        while group[x] != x:
            x = group[x]
        return x

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            x, y = sets[a], sets[b]
            if x and y and 100 * min(len(x), len(y)) >= 85 * max(len(x), len(y)):
                common = len(x & y)
                if 100 * common >= 85 * (len(x) + len(y) - common) and top(a) != top(b):
                    group[max(top(a), top(b))] = min(top(a), top(b))
    found = by_id(queries.near_duplicate_groups(spark, odd_tables))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(s), top(i), top(i) == i) for i, s in sets.items()}


def test_personal_data(spark, odd_tables, docs):
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    card = re.compile(r"[0-9]([\x20-]?[0-9])+")
    phone = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

    def luhn(s):
        d = [int(c) for c in s][::-1]
        return (sum(d[::2]) + sum(sum(divmod(2 * x, 10)) for x in d[1::2])) % 10 == 0

    digits = lambda s: re.sub("[^0-9]", "", s)
    valid = [lambda s: True, lambda s: all(int(p) <= 255 for p in s.split(".")),
             lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s)), lambda s: 9 <= len(digits(s)) <= 15]
    found = by_id(queries.personal_data_spans(spark, odd_tables))
    seen = 0
    for d in docs:
        spans = [(m.start(), k, m.end()) for k, (p, ok) in enumerate(zip((email, ip, card, phone), valid))
                 for m in p.finditer(d["text"] or "") if ok(m[0])]
        seen += len(spans)
        row = found[d["doc_id"]]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[1] == k for s in spans) for k in range(4)]
        joined = [f"{('email', 'ip', 'card', 'phone')[k]}:{a}:{b}" for a, k, b in sorted(spans)]
        assert row.base_sha256 == hashlib.sha256(",".join(joined).encode()).hexdigest()
        assert set(joined) <= set(row.spans.split(",")) | {""}
    assert seen > 10


def test_resharding(spark, odd_tables, docs):
    found = by_id(queries.resharded_documents(spark, odd_tables))
    shards, sizes = defaultdict(list), Counter()
    for d in docs:
        row, data = found[d["doc_id"]], (d["text"] or "").encode()
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (len(data) + 16, zlib.crc32(data), "bytes", None)
        shards[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert set(shards) == set(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    mean = sum(sizes.values()) / 40
    assert max(abs(s - mean) for s in sizes.values()) < 0.03 * mean


def test_toxicity_on_held_out_rows(spark, mid_tables):
    found = queries.toxicity_scores(spark, mid_tables)
    labels = spark.read.parquet(f"{mid_tables}/labels.parquet")
    assert found.count() == spark.read.parquet(f"{mid_tables}/documents.parquet").count()
    rows = found.where("held_out").join(labels, "doc_id").where("toxic is not null").collect()
    assert sum(r.predicted == r.toxic for r in rows) > 0.93 * len(rows)
    assert all(0 <= r.score <= 1 and r.held_out == (fold(r.doc_id, 5) == 0) for r in found.collect())


def test_languages_of_held_out_rows(spark, odd_tables, docs):
    found = by_id(queries.document_languages(spark, odd_tables))
    held = [d for d in docs if found[d["doc_id"]].held_out and d["lang"] and d["text"]]
    assert sum(found[d["doc_id"]].lang_pred == d["lang"] for d in held) > 0.97 * len(held) > 50
    assert all(found[d["doc_id"]].lang_pred == "und" for d in docs if not any(c.isalpha() for c in d["text"] or ""))


def test_nearest_vectors(spark, odd_tables):
    rows = spark.read.parquet(f"{odd_tables}/embeddings.parquet").collect()
    good = [(r.vec_id, np.floor(1024 * np.array(r.embedding, float))) for r in rows
            if r.vec_id is not None and r.embedding is not None and None not in r.embedding and np.isfinite(r.embedding).all()]
    expected = []
    for q, v in good:
        if q % 100 == 0:
            best = sorted((-int(v @ w), i) for i, w in good if i != q and len(w) == len(v))[:10]
            expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(map(tuple, queries.nearest_vectors(spark, odd_tables).collect())) == sorted(expected)


def test_quality_counts(spark, odd_tables, docs):
    found = by_id(queries.document_quality(spark, odd_tables))
    for d in docs:
        text, row = d["text"] or "", found[d["doc_id"]]
        words, seen, doubles = WORD.findall(text), set(), 0
        for line in text.split("\n"):
            doubles += bool(WORD.search(line)) and line in seen
            seen.add(line)
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(runs)
        covered = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), doubles, len(covered), failed)
        assert not (failed and row.kept)


def test_packed_sequences(spark, odd_tables, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected, total = [], 0
    for d in docs:
        ids = [*tokenizer.encode(d["text"] or "", add_special_tokens=False).ids, 0]
        total += len(ids)
        expected += [(d["doc_id"], n, s, len(ids[s:s + 2048]), zlib.crc32(np.array(ids[s:s + 2048], "<u4").tobytes()))
                     for n, s in enumerate(range(0, len(ids), 2048))]
    rows = queries.packed_sequences(spark, odd_tables).collect()
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(expected)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(sequences) <= -(-total // 2048) + 1


def test_language_model(spark, odd_tables, docs):
    counts = Counter()
    tokens = {d["doc_id"]: [*WORD.findall(lower(d["text"])), None] for d in docs}
    for i, words in tokens.items():
        if fold(i, 7) != 2:
            counts.update(words)
    n, v = sum(counts.values()), len(counts)
    found = by_id(queries.language_model_scores(spark, odd_tables))
    for i, words in tokens.items():
        row = found[i]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (fold(i, 7) == 2, len(words), sum(counts[w] > 0 for w in words), n)
        assert row.base_score == pytest.approx(sum(log10((counts[w] + 1) / (n + v + 1)) for w in words))
    held = [r for r in found.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_source_mix(spark, odd_tables, docs):
    size = Counter()
    for d in docs:
        size[d["source"]] += len(WORD.findall(d["text"] or ""))
    names = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[n % 3] for n, s in enumerate(names)}
    target, free = {}, set(names)
    while free:
        left = sum(size.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 3 * size[s]}
        target |= {s: 3.0 * size[s] for s in over} if over else share
        free = free - over if over else set()
    taken = Counter()
    found = by_id(queries.source_mix(spark, odd_tables))
    for d in docs:
        row = found[d["doc_id"]]
        assert row.size == len(WORD.findall(d["text"] or "")) and row.source_size == size[d["source"]]
        assert row.target == pytest.approx(target[d["source"]]) and 0 <= row.taken <= 3 * row.size
        taken[d["source"]] += row.taken
    assert all(abs(taken[s] - target[s]) <= 128 for s in names)
    again = by_id(queries.source_mix(spark, odd_tables))
    assert again == found


def test_documents_in_folders_with_equal_file_names_are_resharded_once(spark, odd_tables, tmp_path):
    docs = spark.read.parquet(f"{odd_tables}/documents.parquet").coalesce(1)
    docs.withColumn("part", F.col("doc_id") % 5).write.partitionBy("part").parquet(f"{tmp_path}/documents.parquet")
    found = queries.resharded_documents(spark, str(tmp_path)).select("doc_id").collect()
    assert sorted(r.doc_id for r in found) == sorted(r.doc_id for r in docs.select("doc_id").collect())


def test_token_ids_of_texts_that_spell_out_special_tokens():
    from tokenizers import Tokenizer

    from fleetlake.llm.packing import WordTokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["a <|startoftext|> b", "A<|ENDOFTEXT|>b.", "x <|endoftext|", "plain, text.", "", " <|endoftext|>"]
    plain = Tokenizer.from_file(path)
    assert [ids.tolist() for ids in WordTokenizer(path).encode(texts)] == [
        [*plain.encode(t, add_special_tokens=False).ids, 0] for t in texts]


def test_signs_that_are_no_letters_name_no_language(spark):
    from fleetlake.llm.language_id import identify

    docs = spark.createDataFrame([("² ½ Ⅷ 12",), ("m² ab",)], "text string")
    found = identify(docs, ["en", "fr"], {"m": (0.5, 0.1), "ab": (0.5, 0.1)}).collect()
    assert [r.lang_pred for r in found] == ["und", "en"]
