"""Near copies among texts that all share a long passage."""

from pyspark.sql import functions as F

from fleetlake.llm import near_dedup


def test_near_copies_within_large_buckets(spark):
    # Made-up words. Any two texts share 78% of their word runs, the two of a pair 86%.
    passage = [f"common{k}" for k in range(261)]
    rows = []
    for doc in range(1200):
        pair = [f"pair{doc // 2}n{k}" for k in range(15)]
        rows.append((doc, " ".join(passage + pair + [f"own{doc}n{k}" for k in range(22)])))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    found = near_dedup.near_duplicates(docs, words=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in found} == {doc: doc - doc % 2 for doc in range(1200)}


def test_a_large_bucket_takes_part_in_few_turns(spark, monkeypatch):
    # Made-up words. With one band, nearly all texts share one bucket, in which a hub links with one text only.
    passage = [f"common{k}" for k in range(261)]
    rows = []
    for doc in range(40):
        pair = [f"pair{doc // 2}n{k}" for k in range(15)]
        rows.append((doc, " ".join(passage + pair + [f"own{doc}n{k}" for k in range(22)])))
    met, star_pairs = [], near_dedup._star_pairs

    def counted(members, hubs, percent):
        met.append(members.join(hubs, "bucket").agg(F.sum(F.size("hubs"))).first()[0] or 0)
        assert met[0] > 20 and sum(met) <= 2 * near_dedup.HUBS * met[0]
        return star_pairs(members, hubs, percent)

    monkeypatch.setattr(near_dedup, "_star_pairs", counted)
    near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=3, percent=85, bands=1, rows=1)
    assert len(met) > 1
