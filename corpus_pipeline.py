"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that the
step before kept and the folder of tables, and returns a DataFrame; ``run`` applies
them all, writing each result before the next step reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import language_id, mixing, near_dedup, packing, pii
from fleetlake.llm.common import read_corpus_table, save

# Documents whose most likely language has less than this probability are dropped.
LEAST_CERTAIN = 0.5
SEQUENCE_TOKENS = 2048


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language stays unclear."""
    found = language_id.detect_languages(docs, docs)
    kept = (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_CERTAIN)
    return found.where(kept).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near copies, also where ids repeat or are null."""
    numbered = save(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_dedup.near_duplicates(numbered, id_col="_row")
    return numbered.join(groups.where(~F.col("kept")).select("_row"), "_row", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace e-mail and IP addresses, card and phone numbers by their kind."""
    masked = pii.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop whole documents so that sources come near their target weights."""
    sized = docs.withColumn("_size", mixing.word_count(F.col("text")))
    chosen = mixing.mix_sources(sized, size_col="_size")
    # The last document of a source is taken whole or not at all, whichever is nearer to the target.
    chosen = chosen.withColumn("part", F.when(2 * F.col("part") >= F.col("_size"), F.col("_size")).otherwise(0))
    mixed = mixing.mixed_texts(chosen, size_col="_size")
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces with their sequence and their place in it."""
    return packing.pack(packing.tokenize_pieces(docs, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("language ID", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
