"""Verdicts of documents in small classes."""

import random

from fleetlake.llm import token_quality


def test_lone_junk_is_judged_by_the_others(spark):
    # Made-up texts: prose of one length, one much longer prose text, and a text of strings without sense as long as that.
    dice = random.Random(3)
    words = "the old house near river was sold to a young teacher who likes long walks and quiet evenings with friends from school".split()
    prose = lambda n: " ".join(dice.choice(words) for _ in range(n))
    junk = " ".join("".join(chr(dice.randint(0x2500, 0x25FF)) for _ in range(6)) for _ in range(2000))
    rows = [(i, prose(100), "en") for i in range(30)] + [(98, prose(900), "en"), (99, junk, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id: r.kept for r in token_quality.rate_documents(docs).collect()}
    assert not kept.pop(99)
    assert all(kept.values())
