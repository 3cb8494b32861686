"""Weighted shards by rendezvous hashing.

Every shard draws a number for a record key, and the shard with the best draw for its
weight takes the record. A draw depends on nothing but the key and the shard, so adding a
shard moves only the records that the new one wins, and taking one away moves only its own.
The draws are expressions over the key: assigning shards needs no shuffle and no state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsdesk.llm.columns import partitions_for, read_columns, utf8
from newsdesk.session import materialize

SHARDS = 8
ROWS_PER_RUN = 20_000


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The number, from 0, of the shard that wins the key; shards of weight 0 get nothing.

    A shard of weight w draws -ln(u) / w for a hashed u in (0, 1) and the smallest draw
    wins, so each shard gets its share of the weights. Null keys all go to one shard.
    """
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            # Hashing twice makes draws of neighbouring shards independent of each other.
            hashed = F.xxhash64(F.xxhash64(key, F.lit(shard)), F.lit(shard))
            u = (F.shiftrightunsigned(hashed, 11) + F.lit(0.5)) / F.lit(2.0**53)
            draws.append(F.struct((-F.log(u) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard")))
    return F.least(*draws)["shard"] if len(draws) > 1 else F.lit(next(s for s, w in enumerate(weights) if w > 0))


def with_slots(rows: DataFrame, shard: str, key: str, *ties: str, slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in an order that is random but fixed by the key.

    A shard is cut into runs of about ROWS_PER_RUN rows by key hash. Runs are numbered side
    by side, and running sums of their row counts say where each one starts. `ties` order
    rows of equal keys. The rows are stored first, as they are read twice.
    """
    rows = materialize(rows, "shards")
    runs = partitions_for(rows.count(), ROWS_PER_RUN)
    order = F.pmod(F.xxhash64(F.lit(7), key), F.lit(1 << 40))
    placed = rows.withColumn("_order", order).withColumn("_run", F.floor(F.col("_order") * runs / F.lit(1 << 40)))
    before = Window.partitionBy(shard).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(shard, "_run").agg(F.count(F.lit(1)).alias("_n")).select(
        shard, "_run", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    place = F.row_number().over(Window.partitionBy(shard, "_run").orderBy("_order", key, *ties)) - 1
    numbered = placed.withColumn("_place", place).join(starts, [shard, "_run"])
    return numbered.select(*[rows[c] for c in rows.columns if c != slot], (F.col("_start") + F.col("_place")).alias(slot))


def write_shards(docs: DataFrame, path: str, key: str, weights: Sequence[float]) -> None:
    """Write the records to a new folder with one subfolder `shard=N` for each shard."""
    docs.withColumn("shard", shard_of(F.col(key), weights)).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in one of eight equal shards and show where a ninth would take it."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    text = utf8("text")
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), [1.0] * SHARDS).alias("shard"),
        shard_of(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    return with_slots(placed, "shard", "doc_id", "text_crc32", "size")
