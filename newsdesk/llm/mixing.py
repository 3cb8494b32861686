"""Mix sources to target shares of words by pivotal dependent rounding.

Each source has a weight. Its target is its share of all words by weight, but at most
max_repeats times what it has; what it can not take goes to the others by weight. A
document is then wanted target / source size times: some whole copies and a fraction of one
more. Drawing each fraction by itself would miss the targets by chance. Pivotal rounding
pairs two documents instead and moves probability between them so that the expected words
of the pair stay the same, until one of the two is certainly in or out. Each pair settles
one document, so a source ends with one open document and misses its target by less than
that document's words.

The pairs form a tree: blocks of a source are reduced side by side, each to one open
document; those meet in blocks of the next level, until one is left for each source. A
source of any size is spread over many blocks. The random numbers are hashes of the keys,
so every run takes the same documents.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsdesk.llm.columns import ddl, partitions_for, read_columns, small_side
from newsdesk.session import materialize

MAX_REPEATS = 3
BLOCK_ROWS = 20_000
WORD = r"[^\x20\x09-\x0D]+"


def cyclic_weights(sources: DataFrame, source: str, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Weigh the sources in turn, in code point order with null last."""
    order = Window.orderBy(F.col(source).asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))


def targets(sources: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add each source's target words, from one row per source with source_size and weight.

    Targets are level * weight, cut at max_repeats * source_size, with the one level at which
    they sum to all words. Ordered by the level at which they are cut, sources before some
    place are cut and the others share the rest, so running sums give the level at once.
    """
    room = F.lit(float(max_repeats)) * F.col("source_size")
    total = F.sum("source_size").over(Window.partitionBy())
    filled = Window.orderBy(F.col("cut_at"), F.col("weight"))
    before = F.coalesce(F.sum("room").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    behind = F.sum("weight").over(filled.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = (
        sources.withColumn("room", room).withColumn("cut_at", room / F.col("weight")).withColumn("total", total)
        .withColumn("level", (F.col("total") - before) / behind)
    )
    open_level = F.min(F.when(F.col("level") <= F.col("cut_at"), F.struct("cut_at", "level"))).over(Window.partitionBy())
    level = F.coalesce(open_level["level"], F.max("cut_at").over(Window.partitionBy()))
    return levels.withColumn("target", F.least("room", level * F.col("weight"))).drop("room", "cut_at", "total", "level")


def settle(rows: list[tuple[float, float, float]]) -> tuple[list[int], int | None, float]:
    """Settle (size, share, random) rows, largest first, by moving words between two of them at a time.

    Returns 0 or 1 for each row, and the one row left open with its share; a share of exactly
    0 or 1 is settled from the start. Rows without words are out.
    """
    taken = [0] * len(rows)
    held, held_share = None, 0.0
    for i, (size, share, random) in enumerate(rows):
        if size <= 0 or share <= 0 or share >= 1:
            taken[i] = int(size > 0 and share >= 1)
            continue
        if held is None:
            held, held_share = i, share
            continue
        # Words that can flow to the held row or from it before one of the two is settled.
        held_size = rows[held][0]
        to_held = min((1 - held_share) * held_size, share * size)
        from_held = min(held_share * held_size, (1 - share) * size)
        if random * (to_held + from_held) < from_held:
            full = to_held == (1 - held_share) * held_size
            settled, value = (held, 1) if full else (i, 0)
            moved = to_held
        else:
            full = from_held == held_share * held_size
            settled, value = (held, 0) if full else (i, 1)
            moved = -from_held
        taken[settled] = value
        if settled == held:
            held, held_share = i, share - moved / size
        else:
            held_share += moved / held_size
        held_share = min(1.0, max(0.0, held_share))
    return taken, held, held_share


def _settle_blocks(rows: DataFrame) -> DataFrame:
    """Settle each block; its open row keeps extra = null and its new share."""

    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by([("size", "descending"), ("random", "ascending"), ("tie", "ascending")])
        taken, held, share = settle(list(zip(*(block.column(c).to_pylist() for c in ("size", "share", "random")))))
        shares = block.column("share").to_pylist()
        if held is not None:
            taken[held], shares[held] = None, share
        names = block.schema.names
        block = block.set_column(names.index("share"), "share", pa.array(shares, pa.float64()))
        return block.set_column(names.index("extra"), "extra", pa.array(taken, pa.int32()))

    return rows.groupBy("source", "block").applyInArrow(run, ddl(rows))


def plan_copies(
    units: DataFrame, key: str, source: str, size: str = "size", weights: tuple[float, ...] = (1.0, 2.0, 3.0),
    max_repeats: float = MAX_REPEATS, seed: int = 0,
) -> DataFrame:
    """Add source_size, target and copies to stored (key, source, size) rows, one row for each.

    Sources are weighed in turn by `weights`. Sources without words have target 0, and
    documents without words are left out.
    """
    sizes = units.groupBy(source).agg(F.sum(size).alias("source_size"))
    planned = targets(cyclic_weights(sizes, source, weights), max_repeats).withColumnRenamed(source, "_source")
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    # A number of copies within rounding error of a whole number is that number.
    wanted = F.when(F.abs(wanted - F.round(wanted)) < 1e-9, F.round(wanted)).otherwise(wanted)
    rows = units.join(planned, F.col(source).eqNullSafe(F.col("_source"))).select(
        F.col(key).alias("key"), F.col(source).alias("source"), F.col(size).alias("size"), "source_size", "target",
        F.floor(wanted).cast("int").alias("whole"), (wanted - F.floor(wanted)).alias("share"),
        F.xxhash64(F.lit(seed), key).alias("tie"), F.lit(None).cast("int").alias("extra"),
    )
    n_blocks, level, settled = partitions_for(units.count(), BLOCK_ROWS), 0, []
    while True:
        mixed = F.xxhash64("tie", F.lit(level))  # blocks and random numbers depend on the keys alone
        placed = rows.withColumn("random", _fraction(mixed)).withColumn("block", F.pmod(F.xxhash64(mixed), F.lit(n_blocks)))
        rows = materialize(_settle_blocks(placed).drop("random", "block"), "mixing")
        settled.append(rows.filter(F.col("extra").isNotNull()))
        rows = rows.filter(F.col("extra").isNull())
        if n_blocks == 1:
            break
        n_blocks, level = partitions_for(n_blocks, BLOCK_ROWS), level + 1
    # The last open document of a source goes in with the share it holds.
    settled.append(rows.withColumn("extra", (_fraction(F.xxhash64("tie", F.lit(-1))) < F.col("share")).cast("int")))
    return reduce(DataFrame.unionByName, settled).select(
        F.col("key").alias(key), F.col("source").alias(source), F.col("size").alias(size), "source_size", "target",
        (F.col("whole") + F.col("extra")).alias("copies"),
    )


def _fraction(hashed) -> Column:
    """A number from 0 to below 1 out of a 64-bit hash."""
    return F.pmod(hashed, F.lit(1 << 40)) / F.lit(float(1 << 40))


def word_counts(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """Stored (key, source, size) rows: the words of each document; rows that share key and source count as one."""
    words = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    return materialize(docs.groupBy(key, source).agg(F.sum(words).alias("size")), "word_counts")


def mix(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", **options) -> DataFrame:
    """The mixed table: each document as often as its source's target asks for, with its columns unchanged."""
    plan = plan_copies(word_counts(docs, key, source, text), key, source, **options).filter("copies > 0")
    plan = materialize(plan.select(F.col(key).alias("_key"), F.col(source).alias("_source"), "copies"), "mixing_plan")
    same = docs[key].eqNullSafe(F.col("_key")) & docs[source].eqNullSafe(F.col("_source"))
    taken = docs.join(small_side(plan), same)
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*[docs[c] for c in docs.columns])


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of all sources, weighed 1, 2 and 3 in turn, takes from each document."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "source", "text")
    plan = plan_copies(word_counts(docs), "doc_id", "source")
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
