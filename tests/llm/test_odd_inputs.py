"""All corpus reports and the pipeline on tables without rows, and on rows of nulls, repeats and clashing columns."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlake.llm import queries

REPORTS = [queries.near_duplicate_groups, queries.personal_data_spans, queries.resharded_documents, queries.toxicity_scores,
           queries.document_languages, queries.document_quality, queries.packed_sequences, queries.language_model_scores,
           queries.source_mix, queries.quality_scores, corpus_pipeline.run]
WORD_REPORTS = [queries.phrase_collocations, queries.spelling_variants_of_words]
# Names that the reports use for columns of their own.
CLASHING = ["size", "score", "kept", "shard", "slot", "file", "piece", "length", "ids", "lang_pred", "spans", "target",
            "toxic", "n_words", "component_id", "learned", "token", "word", "n", "offset", "_group", "_size", "old_shard", "passes", "quality", "form", "chunk"]
TEXTS = [None, "", " \t\n ", "one", "7 7 7", " ", "Ünïcode \U0001f600 text", "the same text twice, word for word", "the same text twice, word for word",
         "observatory and observatory", "word " * 30_000, "x" * 60_000, "4111 1111 1111 1111 and +1 (555) 010-9999 and a@b.example and 10.0.0.1"]


def write_tables(spark, source, folder, texts):
    """Tables with the source's columns, null but for ids and texts, and with the clashing columns."""
    schema = spark.read.parquet(f"{source}/documents.parquet").schema
    rows = [tuple({"doc_id": i, "text": t}.get(f.name) for f in schema) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, schema).withColumns({c: F.lit("other") for c in CLASHING})
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    for name in ("labels", "embeddings"):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        table.limit(0).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def no_rows(spark, odd_tables, tmp_path_factory):
    return write_tables(spark, odd_tables, tmp_path_factory.mktemp("none"), [])


@pytest.fixture(scope="module")
def odd_rows(spark, odd_tables, tmp_path_factory):
    return write_tables(spark, odd_tables, tmp_path_factory.mktemp("odd"), TEXTS)


@pytest.mark.parametrize("report", [*REPORTS, *WORD_REPORTS, queries.nearest_vectors], ids=lambda f: f.__name__)
def test_tables_without_rows_give_no_rows(spark, no_rows, report):
    assert report(spark, no_rows).collect() == []


@pytest.mark.parametrize("report", REPORTS[:-1], ids=lambda f: f.__name__)
def test_odd_rows_all_come_back(spark, odd_rows, report):
    found = report(spark, odd_rows).collect()
    assert {r.doc_id for r in found} == set(range(len(TEXTS)))


def test_pipeline_takes_odd_rows(spark, odd_rows):
    corpus_pipeline.run(spark, odd_rows).collect()


@pytest.mark.parametrize("report", WORD_REPORTS, ids=lambda f: f.__name__)
def test_word_reports_take_odd_rows(spark, odd_rows, report):
    assert report(spark, odd_rows).count() >= 1
