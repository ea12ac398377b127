"""Reports over a folder of corpus tables, each the result of one corpus operation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import (collocations, language_id, language_model, mixing, near_dedup, packing, pii, quality_classifier,
                           resharding, spelling_variants, token_quality, topk, toxicity)
from fleetlake.llm.common import fold_of, read_corpus_table

SEQUENCE_TOKENS = 2048
SHARDS = 40


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word runs; one of each is kept."""
    return near_dedup.near_duplicates(read_corpus_table(spark, tables_dir, "documents"), words=3, percent=85)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold e-mail and IP addresses, card and phone numbers."""
    found = pii.find_personal_data(read_corpus_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["by_rule"])
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in pii.KINDS], F.sha2(joined(base), 256).alias("base_sha256"), joined("spans").alias("spans"))


def resharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents moved from the files they lie in to 40 shards of equal bytes."""
    table = read_corpus_table(spark, tables_dir, "documents")
    # Folders of a partitioned table may hold files of the same name, so files go by their whole path.
    path = F.col("_metadata.file_path").alias("file")
    files = [row.file for row in table.select(path).distinct().orderBy("file").toLocalIterator()]
    shards = spark.createDataFrame(list(enumerate(files)), "old_shard int, file string")
    docs = table.select("doc_id", "text", path).join(F.broadcast(shards), "file", "left").drop("file")
    moved = resharding.reshard(docs, SHARDS)
    data = F.coalesce("text", F.lit("")).cast("binary")
    return moved.select("doc_id", (F.octet_length(data) + 16).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
                        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    fold = fold_of("doc_id", 5)
    model = toxicity.fit_toxicity(docs.join(labels.where(fold != 0), "doc_id"))
    return (toxicity.score_toxicity(docs, model)
            .select("doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of those with a known one."""
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    fold = fold_of("doc_id", 5)
    return (language_id.detect_languages(docs, docs.where(fold != 0))
            .select("doc_id", (fold == 0).alias("held_out"), "lang_pred", "score"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors, by inner product, of every hundredth vector."""
    vectors = read_corpus_table(spark, tables_dir, "embeddings")
    return topk.exact_top_k(vectors, vectors.where("vec_id % 100 = 0"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents read like prose to a public tokeniser, with the counts behind it."""
    rated = token_quality.rate_documents(read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text", "lang"))
    return rated.select("doc_id", *token_quality.COUNTS, "base_failed", "kept", *token_quality.MEASURES)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, tokenised, packed into as few sequences of 2048 tokens as possible."""
    pieces = packing.tokenize_pieces(read_corpus_table(spark, tables_dir, "documents"), SEQUENCE_TOKENS)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    scored = language_model.score_texts(docs, fold_of("doc_id", 7) != 2)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix with weighted sources takes."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    sized = mixing.sized_documents(docs)
    return mixing.mix_sources(sized).select("doc_id", "size", "source_size", "target",
                                            (F.col("passes") * F.col("size") + F.col("part")).cast("long").alias("taken"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, tables_dir, "labels").select("doc_id", "quality")
    fold = fold_of("doc_id", 3)
    weights = quality_classifier.fit_quality(docs.join(labels.where(fold != 1), "doc_id"))
    return (quality_classifier.score_quality(docs, weights)
            .select("doc_id", (fold == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def spelling_variants_of_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long words of all documents with the frequent word that each rare variant stands for."""
    words = spelling_variants.typed_words(read_corpus_table(spark, tables_dir, "documents"), shortest=7)
    return spelling_variants.group_variants(words.where("n >= 2"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases per language whose words most belong together."""
    return collocations.collocations(read_corpus_table(spark, tables_dir, "documents"))
