"""Resharding with the fewest moved bytes.

Old shards supply bytes, new shards have capacities, and a minimum-cost flow
between them says how many bytes go where: staying costs nothing, moving costs one
per byte. Only these totals reach the driver. Each shard's documents are laid out
in one line and the flows cut that line. Further rounds move small documents until
the shards are almost exactly as planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.common import prepare, save
from fleetlake.llm.positions import running_total
from fleetlake.session import new_work_dir


# Places of up to so many documents, some 60 bytes each, are sent to every executor.
BROADCAST_ROWS = 1_000_000


def cheapest_flows(supply: dict[int, int], capacity: dict[int, int]) -> list[tuple[int, int, int]]:
    """Flows (old shard, new shard, bytes) that move the fewest bytes.

    Successive cheapest paths: first the free ones, each shard to itself, then
    those of unit cost from what is left over to what is still free. No detour can
    be cheaper than a direct move, so no flow is ever taken back. Capacities must
    add up to the supply or more.
    """
    flows = [(s, s, min(n, capacity.get(s, 0))) for s, n in sorted(supply.items())]
    kept = {s: n for s, _, n in flows}
    free = [[s, n - kept.get(s, 0)] for s, n in sorted(capacity.items()) if n > kept.get(s, 0)]
    for shard, size in sorted(supply.items()):
        left = size - kept[shard]
        while left > 0:
            target = free[-1]
            moved = min(left, target[1])
            flows.append((shard, target[0], moved))
            left -= moved
            target[1] -= moved
            if not target[1]:
                free.pop()
    return [f for f in flows if f[2] > 0]


def equal_capacities(total: int, shards: int) -> dict[int, int]:
    """``total`` bytes over shards 0, 1, 2 ..., at most one byte apart."""
    return {s: total // shards + (s < total % shards) for s in range(shards)}


def assign_shards(sizes: DataFrame, shards: int, rounds: int = 4) -> DataFrame:
    """Add ``shard`` to documents with ``id``, ``size`` (bytes) and ``old_shard``.

    The first round follows the flows up to the documents that straddle a cut, and
    gives every shard documents of all sizes. The others even out what is left over
    with the smallest documents.
    """
    now = sizes.withColumn("shard", F.col("old_shard").cast("int"))
    for turn in range(rounds):
        totals = now.groupBy("shard").agg(F.sum("size"), F.count(F.lit(1))).collect()
        supply, rows = {r[0]: r[1] for r in totals}, sum(r[2] for r in totals)
        flows = cheapest_flows(supply, equal_capacities(sum(supply.values()), shards))
        cuts, upto = [], {}
        for old, new, moved in flows:
            upto[old] = upto.get(old, 0) + moved
            cuts.append((old, new, upto[old]))
        plan = (sizes.sparkSession.createDataFrame(cuts, "shard int, new int, upto long").groupBy("shard")
                .agg(F.array_sort(F.collect_list(F.struct("upto", "new"))).alias("cuts")))
        # Doublings of size, largest first, keep the small documents for the end of the line.
        by_size = 62 - F.floor(F.log2(F.col("size") + 1)) if turn else None
        line = running_total(now, "shard", F.col("size"), F.struct("id", "size"), "_at", rows, coarse=by_size)
        middle = F.col("_at") + F.col("size") / 2
        into = F.filter("cuts", lambda c: c["upto"] > middle)[0]["new"]
        now = save(line.join(F.broadcast(plan), "shard")
                   .withColumn("shard", F.coalesce(into, F.element_at("cuts", -1)["new"])).select(*now.columns), "shards")
    return now


def reshard(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
            old_shard_col: str = "old_shard", overhead: int = 16) -> DataFrame:
    """Rewrite documents into ``shards`` shards of almost equal bytes; returns the written table.

    A document weighs its text's UTF-8 bytes (null: none) plus ``overhead``. Rows
    with equal ids (null included) stay together. The result has all columns of
    ``docs`` but the old shard, plus ``shard`` and ``slot``, its place there from 0.
    It lies in one folder per shard; at large sizes a folder holds several files.
    """
    spark = prepare(docs.sparkSession)
    weight = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + overhead
    key = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    units = save(docs.groupBy(key.alias("id")).agg(F.sum(weight).alias("size"), F.count(F.lit(1)).alias("rows"),
                                                   F.coalesce(F.min(old_shard_col), F.lit(-1)).cast("int").alias("old_shard")), "sizes")
    assigned = assign_shards(units, shards)
    count = assigned.count()
    slots = save(running_total(assigned, "shard", F.col("rows"), F.col("id"), "slot", count)
                 .select(F.col("id").alias("_id"), "shard", "slot", "rows"), "slots")
    repeated = not slots.where("rows > 1").isEmpty()
    clash = {old_shard_col, "shard", "slot", "rows"}
    rows = docs.select(*[c for c in docs.columns if c not in clash], key.alias("_id"))
    placed = rows.join(F.broadcast(slots) if count <= BROADCAST_ROWS else slots, "_id")
    if repeated:
        twins = F.row_number().over(Window.partitionBy("_id").orderBy("_id")) - 1
        placed = placed.withColumn("slot", (F.col("slot") + twins).cast("long"))
    path = new_work_dir(spark, "resharded")
    placed = placed.select(*[c for c in docs.columns if c not in clash], F.col("slot").cast("long"), "shard")
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return spark.read.schema(placed.schema).parquet(path)
