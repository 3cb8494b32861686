import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from newsdesk.llm import sharding


def test_shares_follow_the_weights_and_few_records_move(spark):
    weights = [1.0, 2.0, 0.0, 5.0]
    rows = spark.range(40_000).select(
        sharding.shard_of(F.col("id"), weights).alias("old"), sharding.shard_of(F.col("id"), [*weights, 2.0]).alias("new")
    ).collect()
    share = Counter(r.old for r in rows)
    assert all(abs(share[s] / 40_000 - w / 8) < 0.01 for s, w in enumerate(weights))
    assert {r.new for r in rows if r.new != r.old} == {4}
    assert abs(sum(r.new == 4 for r in rows) / 40_000 - 0.2) < 0.01


def test_slots_have_no_gaps(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_RUN", 100)
    rows = spark.range(3000).select((F.col("id") % 2900).alias("key"), F.col("id").alias("tie"), (F.col("id") % 3).alias("shard"))
    found = defaultdict(list)
    for r in sharding.with_slots(rows, "shard", "key", "tie").collect():
        found[r.shard].append(r.slot)
    assert {s: sorted(x) for s, x in found.items()} == {s: list(range(1000)) for s in range(3)}


def test_documents_with_odd_texts(spark, scratch):
    rows = [(1, None), (2, ""), (3, "é" * 50_000), (None, "x"), (3, "é")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {(r.doc_id, r.size, r.text_crc32) for r in sharding.document_shards(spark, scratch).collect()}
    assert got == {(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows}


def test_written_shards_hold_every_record_once(spark, scratch):
    docs = spark.range(500).withColumn("text", F.lit("t"))
    sharding.write_shards(docs, f"{scratch}/out", "id", [1.0, 1.0])
    assert sorted(r.id for r in spark.read.parquet(f"{scratch}/out").collect()) == list(range(500))
    assert spark.read.parquet(f"{scratch}/out/shard=0").count() not in (0, 500)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, shard int")
    assert sharding.with_slots(empty, "shard", "doc_id").collect() == []
