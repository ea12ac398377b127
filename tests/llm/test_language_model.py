"""Scores under the corpus-wide language model."""

import pytest
from pyspark.sql import functions as F

from fleetlake.llm import language_model


def test_scores_do_not_depend_on_chunks(spark):
    # Made-up texts: half of them repeat a phrase, the others shuffle its words.
    phrase = "one two three four five six seven eight".split()
    rows = [(i, " ".join(phrase * 5 if i % 2 else [phrase[(i * k + k * k) % 8] for k in range(40)])) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole, parts = ({r.doc_id: r.score for r in language_model.score_texts(docs, F.lit(True), chunk_bytes=size).collect()}
                    for size in (1_000_000, 1_500))
    assert parts == pytest.approx(whole)
