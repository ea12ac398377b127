"""The local search of sequence packing, and packing in several groups."""

import os
import random

from pyspark.sql import functions as F

from fleetlake.llm import packing


def filled(bins, lengths):
    return [sum(lengths[i] for i in b) for b in bins]


def test_local_search_reaches_the_best_packing():
    lengths = [4, 4, 3, 3, 3, 3]
    first = packing.best_fit(lengths, 10)
    assert len(first) == 3
    assert filled(packing.improve(first, lengths, 10), lengths) == [10, 10]


def test_local_search_empties_sequences_of_middle_length_pieces():
    dice = random.Random(1)
    lengths = [dice.randint(300, 900) for _ in range(6000)]
    first = packing.best_fit(lengths, 2048)
    bins = packing.improve(first, lengths, 2048)
    assert sorted(i for b in bins for i in b) == list(range(6000))
    assert max(filled(bins, lengths)) <= 2048
    # Best fit alone leaves 50 sequences more than the tokens need; the search saves half of them.
    assert len(bins) <= len(first) - 20


def test_groups_leave_one_small_sequence(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 50)
    # Long pieces that share no sequence, and short ones that every group has some of.
    pieces = spark.range(600).select(F.col("id"), F.when(F.col("id") % 3 > 0, 70).otherwise(9).alias("length"), F.lit(1).alias("sequence_id"))
    rows = packing.pack(pieces, 100).collect()
    assert sorted(r.id for r in rows) == list(range(600))
    fills = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == fills.get(r.sequence_id, 0)
        fills[r.sequence_id] = r.offset + r.length
    assert max(fills.values()) <= 100
    assert sum(2 * f <= 100 for f in fills.values()) <= 1


def test_ids_put_together_from_words_are_those_of_the_whole_text():
    """The texts are made up; they mix letters, marks, digits, rare spaces and special signs."""
    words = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["", "  ", "It's DON'T a's!? 3.14, x,y. (z)", "É éa, naïve—dash x²", "a <|endoftext|> b",
             "café's ok! ok, ok.", "abc def\x85g\r\nj\x0bk", "x" * 3000 + " end.", "ΑΣ UPPER"]
    for _ in range(2):  # the second time, all words are remembered
        for text, ids in zip(texts, words.encode(texts)):
            assert ids.tolist() == [*words.tokenizer.encode(text, add_special_tokens=False).ids, packing.END]


def test_new_words_of_letters_are_tokenised_together():
    """Reading each word on its own took most of the time. The words are made up."""
    words = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole, single = words.tokenizer, []

    class Recorder:
        def encode_batch_fast(self, batch, **how):
            single.extend(batch)
            return whole.encode_batch_fast(batch, **how)

    words.tokenizer = Recorder()
    words.encode(["nerhanwh tioouly, elhanwh.", "tioouly nerhanly! 7"])
    assert sorted(single) == ["!", ",", ".", "7"]


def test_tokens_stay_out_of_the_groups(spark, monkeypatch):
    """Groups that held the tokens of 20,000 pieces took hundreds of MB."""
    sizes = spark.sparkContext.accumulator(0)
    packer = packing._packer

    def measured(*how):
        run = packer(*how)

        def pack_group(key, group):
            sizes.add(int(group.memory_usage(deep=True).sum()))
            return run(key, group)

        return pack_group

    monkeypatch.setattr(packing, "_packer", measured)
    pieces = spark.range(100).select("id", F.lit(40).alias("length"), F.repeat(F.lit("x"), 10_000).cast("binary").alias("ids"))
    rows = packing.pack(pieces, 100).collect()
    assert len(rows) == 100 and all(len(r.ids) == 10_000 for r in rows)
    assert 0 < sizes.value < 100 * 100
