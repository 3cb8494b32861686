"""Near-duplicate texts by MinHash with tensored banding, each link confirmed on the full sets.

A text is the set of its word shingles. Banding needs many table keys of several min-hashes
each to find nearly all similar pairs. Tensoring forms the keys from two small collections:
with 10 groups of 3 min-hashes on either side, every group of one joined with every group of
the other gives 100 keys of 6 from only 60 min-hashes instead of 600. A pair that shares 80 %
of its shingles has a common key with probability 0.998, one that shares 90 % practically
always.

1. Equal sets are told by a 128-bit hash and represented by their smallest key, so a text
   copied a million times is compared once.
2. In every table, texts with the same key are first compared with the smallest and the
   largest of them only. That is linear in the size of a group and joins most near copies.
3. Where texts with the same key still lie in different components, all pairs across the
   components follow.
   In both steps a sketch of each set rules out most pairs: it counts at most the shingles
   that only one of two sets has, so no similar pair is lost.
4. Both texts of each candidate are read again and their full shingle sets compared.
5. Components of the confirmed links give each document its group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsdesk.llm.byte_arrays import Texts, mix, small_arrays, small_batches, windows
from newsdesk.llm.columns import read_columns, small_side
from newsdesk.llm.components import components
from newsdesk.session import materialize

GROUPS = 10
HASHES_PER_GROUP = 3
# 64-bit words of a sketch; its bits tell sets of up to about 2,000 shingles apart.
SKETCH_WORDS = 16
# Texts of one table group that a task compares with as many others at a time.
BLOCK_TEXTS = 2_000

SIGNATURE = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("n_shingles", "set_a", "set_b")]
    + [T.StructField(c, T.ArrayType(T.LongType())) for c in ("groups", "sketch")]
)


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct word shingles of each text, and the text each belongs to, in order of texts.

    A-Z count as a-z. A text of fewer than `size` words has its whole word sequence as its
    one shingle; a text without words has none.
    """
    starts, ends, text = texts.words()
    words = texts.hashes(starts, ends, fold_case=True)
    shingles, first = windows(words, text, size)
    owner = text[first]
    n_words = np.bincount(text, minlength=len(texts))
    for n in range(1, size):
        if (n_words == n).any():
            whole, first = windows(words, text, n)
            short = n_words[text[first]] == n
            shingles = np.concatenate([shingles, mix(whole[short], n)])
            owner = np.concatenate([owner, text[first[short]]])
    order = np.argsort(owner, kind="stable")
    shingles, owner = shingles[order], owner[order]
    marked = mix(shingles ^ mix(owner.astype(np.uint64), 1))
    order = np.argsort(marked)
    once = np.ones(len(order), bool)
    once[order[1:]] = marked[order[1:]] != marked[order[:-1]]
    return shingles[once], owner[once]


def _signatures(texts: Texts, size: int) -> pa.Array:
    shingles, owner = shingle_sets(texts, size)
    n = np.bincount(owner, minlength=len(texts))
    full = np.flatnonzero(n)
    starts = np.concatenate([[0], np.cumsum(n[full])])[:-1].astype(np.int64)
    sums = np.zeros((2, len(texts)), np.uint64)
    groups = np.zeros((len(full), 2 * GROUPS), np.uint64)
    if len(full):
        for i in range(2):
            sums[i, full] = np.add.reduceat(mix(shingles, 101 + i), starts)
        for i in range(2 * GROUPS):
            for j in range(i * HASHES_PER_GROUP, (i + 1) * HASHES_PER_GROUP):
                salt, factor = mix(np.array([2 * j, 2 * j + 1], np.uint64), 55)
                smallest = np.minimum.reduceat((shingles ^ salt) * (factor | np.uint64(1)), starts)
                groups[:, i] = mix(groups[:, i] * np.uint64(3) + smallest)
    # Each shingle flips one bit, so two sketches differ in no more bits than their sets in shingles.
    sketch = np.zeros(len(texts) * SKETCH_WORDS, np.uint64)
    place = mix(shingles, 77)
    word = (place >> np.uint64(6)) % np.uint64(SKETCH_WORDS)
    np.bitwise_xor.at(sketch, owner * SKETCH_WORDS + word.astype(np.int64), np.uint64(1) << (place & np.uint64(63)))

    def lists(values: np.ndarray, width: int) -> pa.Array:
        cuts = np.concatenate([[0], np.cumsum(np.where(n > 0, width, 0))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(cuts), pa.array(values.reshape(-1).view(np.int64)))

    numbers = [pa.array(column.view(np.int64)) for column in (n.astype(np.int64), *sums)]
    sketches = sketch.reshape(-1, SKETCH_WORDS)[full]
    return pa.StructArray.from_arrays([*numbers, lists(groups, 2 * GROUPS), lists(sketches, SKETCH_WORDS)], names=SIGNATURE.names)


def signature(text: str | Column, shingle_words: int) -> Column:
    """Struct of the shingle count, a 128-bit hash of the set, the hashed groups of min-hashes of both collections, and the sketch."""

    def run(column: pa.Array) -> pa.Array:
        parts = [_signatures(Texts(part), shingle_words) for part in small_arrays(column)]
        return pa.concat_arrays(parts) if parts else _signatures(Texts(column), shingle_words)

    return F.arrow_udf(run, SIGNATURE)(text)


def similar(a: str, b: str, shingle_words: int, percent: int) -> Column:
    """True where the shingle sets of two texts share at least percent of their union."""

    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for batch in small_batches(iter([pa.RecordBatch.from_arrays([left, right], ["a", "b"])]), "a"):
            sets = [shingle_sets(Texts(batch.column(i)), shingle_words) for i in (0, 1)]
            marked = np.concatenate([mix(s ^ mix(owner.astype(np.uint64), 1)) for s, owner in sets])
            owner = np.concatenate([owner for _, owner in sets])
            order = np.argsort(marked)
            twice = order[1:][marked[order[1:]] == marked[order[:-1]]]
            both = np.bincount(owner[twice], minlength=len(batch))
            union = np.bincount(owner, minlength=len(batch)) - both
            found.append((100 * both >= percent * union) & (both > 0))
        return pa.array(np.concatenate(found) if found else np.zeros(0, bool))

    return F.arrow_udf(run, T.BooleanType())(a, b)


def table_groups(texts: DataFrame) -> DataFrame:
    """(bucket, key, low, high) for each table key that several (key, groups) rows have: low and high are its end texts."""
    left = texts.select("key", "groups", F.posexplode(F.slice("groups", 1, GROUPS)).alias("i", "x"))
    keys = left.select("key", "i", "x", F.posexplode(F.slice("groups", GROUPS + 1, GROUPS)).alias("j", "y"))
    keys = keys.select("key", F.xxhash64("i", "j", "x", "y").alias("bucket"))
    ends = keys.groupBy("bucket").agg(F.min("key").alias("low"), F.max("key").alias("high")).filter("low < high")
    return keys.join(ends, "bucket")


def may_be_similar(percent: int) -> Column:
    """False where the sizes and sketches of the sets a and b rule out that they share percent of their union."""
    total, gap = F.expr("a.n_shingles + b.n_shingles"), F.expr("abs(a.n_shingles - b.n_shingles)")
    bits = F.expr(" + ".join(f"bit_count(a.sketch[{w}] ^ b.sketch[{w}])" for w in range(SKETCH_WORDS)))
    # Similar sets differ in at most this part of their summed sizes.
    return ((100 + percent) * gap <= (100 - percent) * total) & ((100 + percent) * bits <= (100 - percent) * total)


def end_pairs(met: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs a < b to compare: each text with both ends of its table groups, if sizes and sketches allow it.

    sets: key, n_shingles, sketch.
    """
    ends_of_key = F.explode(F.array("low", "high")).alias("end")
    pairs = met.select("key", ends_of_key).filter("key != end")
    pairs = pairs.select(F.least("key", "end").alias("low"), F.greatest("key", "end").alias("high")).distinct()
    known = pairs.join(sets.alias("a"), F.col("low") == F.col("a.key")).join(sets.alias("b"), F.col("high") == F.col("b.key"))
    return known.filter(may_be_similar(percent)).select(F.col("low").alias("a"), F.col("high").alias("b"))


def pairs_across(met: DataFrame, sets: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs a < b of one table group but different components whose sizes and sketches allow the similarity.

    sets: key, n_shingles, sketch. Large groups are compared block by block, in different tasks.
    """
    placed = met.select("bucket", "key").join(small_side(found.toDF("key", "component")), "key", "left")
    placed = placed.withColumn("component", F.coalesce("component", "key"))
    blocks = F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS).alias("blocks")
    divided = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), blocks)
    divided = placed.join(divided.filter("low != high").select("bucket", "blocks"), "bucket")
    divided = materialize(divided, "divided_groups").join(sets, "key")
    own, every = F.pmod(F.xxhash64("key"), "blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    columns = ["key", "component", "n_shingles", "sketch"]
    a = divided.select("bucket", own.alias("i"), every.alias("j"), *columns).alias("a")
    b = divided.select("bucket", every.alias("i"), own.alias("j"), *columns).alias("b")
    across = a.join(b, ["bucket", "i", "j"]).filter("a.key < b.key and a.component != b.component").filter(may_be_similar(percent))
    return across.select(F.col("a.key").alias("a"), F.col("b.key").alias("b")).distinct()


def confirmed(rows: DataFrame, pairs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The stored pairs (a, b) whose texts, among the (key, text) rows, are similar."""
    named = materialize(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), "candidate_keys")
    texts = materialize(rows.join(small_side(named), "key", "left_semi"), "candidate_texts")
    compared = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return materialize(compared.filter(similar("text_a", "text_b", shingle_words, percent)).select("a", "b"), "similar_pairs")


def group_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """For each row: key, n_shingles, component_id and kept.

    Texts are linked if they share at least percent of the union of their shingles; the
    component is the smallest key that links lead to, and the row of that key is kept.
    Null, empty and blank texts have no shingles, link with nothing and are kept. Rows that
    repeat a key count as one record with several texts. Other columns are ignored.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    signed = materialize(rows.select("key", signature("text", shingle_words).alias("s")).select("key", "s.*"), "signatures")
    same = ["n_shingles", "set_a", "set_b"]
    sets = materialize(signed.filter("n_shingles > 0").groupBy(same).agg(F.min("key").alias("first")), "shingle_sets")
    members = signed.join(small_side(sets), same, "left")
    firsts = members.filter("key = first")
    met = materialize(table_groups(firsts.select("key", "groups")), "table_groups")
    sketched = firsts.select("key", "n_shingles", "sketch")
    links = confirmed(rows, materialize(end_pairs(met, sketched, percent), "candidates"), shingle_words, percent)
    found = components(links)
    across = materialize(pairs_across(met, sketched, found, percent), "candidates")
    more = confirmed(rows, across, shingle_words, percent)
    if not more.isEmpty():
        found = components(links.union(more))
    found = found.withColumnRenamed("node", "first")
    component = F.coalesce("component", "first", "key")
    return members.join(small_side(found), "first", "left").select(
        F.col("key").alias(key), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("key")).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents that share four fifths of their word pairs."""
    return group_near_duplicates(read_columns(spark, tables_dir, "documents", "doc_id", "text"), shingle_words=2)
