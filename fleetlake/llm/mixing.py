"""Mixing sources to target weights with Sainte-Lague apportionment.

Sources share as many words as the corpus has, by weight, but none may give more
than a few times its own size; what it cannot give is shared among the others.
The total is cut into blocks of equal size, and the blocks go to the sources by
highest quotients (target / 1, 3, 5 ...). Each source fills its blocks from its
documents in a seeded order, in whole passes and a part of one more. All of it
runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.common import prepare, save
from fleetlake.llm.positions import running_total

WEIGHTS = (5, 2, 1)
MAX_PASSES = 3
BLOCK_WORDS = 64


def word_count(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def sized_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Ids, sources and word counts (``size``), counted once and saved."""
    prepare(docs.sparkSession)
    return save(docs.select(id_col, source_col, word_count(F.col(text_col)).alias("size")), "word-counts")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Weights repeat over the sources in code-point order, null last. The targets
    are the weights times a common level, cut off at ``max_passes`` times the size;
    the level is such that they add up to the total size. A source is cut off
    exactly if its limit per unit of weight lies below the level that the sources
    with lower limits leave to the rest.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (place - 1) % len(weights) + 1)
    everything = Window.partitionBy()
    by_limit = Window.orderBy("_ratio", F.asc_nulls_last("source"))
    return (sizes.withColumn("weight", weight.cast("double"))
            .withColumn("_limit", F.col("source_size") * F.lit(float(max_passes)))
            .withColumn("_ratio", F.col("_limit") / F.col("weight"))
            .withColumn("_below", F.coalesce(F.sum("_limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            .withColumn("_left", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("_level", (F.sum("source_size").over(everything) - F.col("_below")) / F.col("_left"))
            .withColumn("_level", F.coalesce(F.min(F.when(F.col("_ratio") > F.col("_level"), F.struct("_ratio", "_level"))).over(everything)["_level"],
                                             F.max("_ratio").over(everything)))
            .withColumn("target", F.least(F.col("_limit"), F.col("weight") * F.col("_level")))
            .select("source", "source_size", "target"))


def apportion(targets: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """Add ``blocks``, each source's whole number of blocks by the Sainte-Lague method.

    Only the last few blocks are contested: every source is sure of slightly less
    than its share and can't exceed slightly more, so quotients are compared for
    the blocks between, about two per source.
    """
    everything = Window.partitionBy()
    shares = (targets.withColumn("_all", F.sum("target").over(everything))
              .withColumn("_blocks", F.ceil(F.col("_all") / block))
              .withColumn("_sources", F.sum(F.when(F.col("target") > 0, 1).otherwise(0)).over(everything))
              .withColumn("_share", F.when(F.col("_all") > 0, F.col("target") / F.col("_all")).otherwise(0.0))
              .withColumn("_sure", F.greatest(F.lit(0), F.floor(F.col("_share") * (F.col("_blocks") - F.col("_sources") / 2) - 0.5)))
              .withColumn("_most", F.when(F.col("target") > 0, F.ceil(F.col("_share") * (F.col("_blocks") + F.col("_sources") / 2) + 0.5)).otherwise(0))
              .withColumn("_open", F.col("_blocks") - F.sum("_sure").over(everything)))
    contested = (shares.where("_most > _sure").withColumn("_n", F.explode(F.sequence(F.col("_sure") + 1, F.col("_most"))))
                 .withColumn("_rank", F.row_number().over(Window.orderBy(F.desc(F.col("target") / (2 * F.col("_n") - 1)), F.asc_nulls_last("source"))))
                 .where(F.col("_rank") <= F.col("_open")).groupBy("source").agg(F.count(F.lit(1)).alias("_won")))
    won = contested.select(F.col("source").alias("_source"), "_won")
    return (shares.join(won, F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumn("blocks", F.col("_sure") + F.coalesce("_won", F.lit(0)))
            .select(*targets.columns, "blocks"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", size_col: str = "size",
                weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES, block: int = BLOCK_WORDS) -> DataFrame:
    """Add ``source_size``, ``target``, ``passes`` and ``part`` to documents with a word count.

    The mix takes every document ``passes`` times whole and its first ``part`` words
    once more, ``passes * size + part`` words in all. Documents of a null source form
    a source; empty documents give nothing. The order of documents is a fixed hash
    of their ids, so reruns agree; rows with equal ids are told apart by size alone.
    """
    prepare(docs.sparkSession)
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(size_col).alias("source_size"), F.count(F.lit(1)).alias("rows"))
    sizes = save(sizes, "sources")
    rows = sizes.agg(F.sum("rows")).first()[0] or 0
    quotas = save(apportion(source_targets(sizes.drop("rows"), weights, max_passes), block), "quotas")
    wanted = F.least(F.col("blocks") * block, F.col("source_size") * max_passes)
    quotas = quotas.select(F.col("source").alias("_source"), "source_size", "target",
                           F.when(F.col("source_size") > 0, F.floor(wanted / F.col("source_size"))).otherwise(0).alias("passes"),
                           wanted.alias("_wanted"))
    clash = {"source_size", "target", "passes", "part"}
    placed = running_total(docs.select(*[c for c in docs.columns if c not in clash]), source_col, F.col(size_col),
                           F.struct(id_col, size_col), "_at", rows)
    rest = F.col("_wanted") - F.col("passes") * F.col("source_size")
    return (placed.join(quotas, F.col(source_col).eqNullSafe(F.col("_source")))
            .withColumn("part", F.greatest(F.lit(0), F.least(F.col(size_col), rest - F.col("_at"))))
            .drop("_source", "_wanted", "_at"))


def mixed_texts(mixed: DataFrame, size_col: str = "size", text_col: str = "text") -> DataFrame:
    """The mix itself: one row per copy of a document, the last one cut where its source's share ends.

    A cut text keeps its spacing up to the last word taken. Documents that the mix
    does not take are gone.
    """
    whole = F.col("passes") + F.when(F.col("part") >= F.col(size_col), 1).otherwise(0)
    whole = F.when(F.col(size_col) > 0, whole).otherwise(0).cast("int")
    cut = (F.col("part") > 0) & (F.col("part") < F.col(size_col))
    copies = F.concat(F.array_repeat(F.lit(False), whole), F.when(cut, F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>")))
    # Cut before every word, so that pieces keep the space after them; leading space is a piece of its own.
    pieces = F.split(text_col, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    taken = (F.col("part") + F.when(F.col(text_col).rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)).cast("int")
    return (mixed.withColumn("_cut", F.explode(copies))
            .withColumn(text_col, F.when(F.col("_cut"), F.array_join(F.slice(pieces, 1, taken), "")).otherwise(F.col(text_col)))
            .drop("_cut"))
