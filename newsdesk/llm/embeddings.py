"""Near-duplicate embeddings by randomly rotated binary codes.

A vector is turned by random rotations and only the signs are kept: one bit per dimension.
Turned back, the signs point roughly along the vector; how closely is known when the code is
made and stored as a correction factor. Two codes from different rotations err
independently, so their inner product divided by both factors is an unbiased estimate of
the cosine, with a known spread. A pair whose estimate lies clearly below the threshold is
dropped; every other pair is computed again from the vectors in double precision.

Pairs to estimate come from hash tables keyed by a few bits of the code: enough bits that
random vectors rarely meet, and enough tables that a pair at the threshold meets with
probability RECALL. Only codes are shuffled to the tables. A large table entry is cut into
blocks that meet two at a time. Vectors that are equal are handled once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsdesk.llm.byte_arrays import mix
from newsdesk.llm.columns import read_columns, small_side, whole_groups
from newsdesk.llm.components import components
from newsdesk.session import materialize

CODE_BITS = 256  # at least, for each of the two codes of a vector
RECALL = 0.998
DEVIATIONS = 4.0  # how far below the threshold an estimate must lie to drop the pair
BLOCK_ROWS = 1024

CODED = T.StructType(
    [T.StructField("dim", T.IntegerType()), T.StructField("same_a", T.LongType()), T.StructField("same_b", T.LongType()),
     T.StructField("code", T.BinaryType()), T.StructField("closeness", T.ArrayType(T.FloatType())), T.StructField("entries", T.ArrayType(T.LongType()))]
)


@lru_cache(maxsize=8)
def rotations(dim: int) -> np.ndarray:
    """Random orthogonal matrices: the first half for one code, the second half for the other."""
    rng = np.random.default_rng(dim)
    number = 2 * max(1, -(-CODE_BITS // dim))
    return np.stack([np.linalg.qr(rng.standard_normal((dim, dim)))[0] for _ in range(number)]).astype(np.float32)


def tables_for(rows: int, threshold: float) -> tuple[int, int]:
    """Bits per table key, and how many tables find a pair at the threshold with probability RECALL."""
    bits = min(40, max(6, math.ceil(math.log2(rows + 1))))
    met = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - RECALL) / math.log(1 - met))


def table_entries(code_bits: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """The key of each row of bits in every table, each table reading its own choice of bits."""
    rng = np.random.default_rng(bits * 1000 + tables)
    out = np.zeros((len(code_bits), tables), np.int64)
    for t in range(tables):
        chosen = rng.choice(code_bits.shape[1], min(bits, code_bits.shape[1]), replace=False)
        out[:, t] = code_bits[:, chosen].astype(np.int64) @ (np.int64(1) << np.arange(len(chosen), dtype=np.int64))
    return out


def _coded(column: pa.Array, bits: int, tables: int) -> list[dict | None]:
    out: list[dict | None] = [None] * len(column)
    lengths = np.array([len(v) if v.is_valid else 0 for v in column])
    for dim in np.unique(lengths[lengths > 0]).tolist():
        at = np.flatnonzero(lengths == dim)
        values = pa.concat_arrays([column[i].values for i in at.tolist()]).to_numpy(zero_copy_only=False)
        x = values.astype(np.float64).reshape(-1, dim)
        largest = np.abs(x).max(axis=1)
        usable = np.isfinite(x).all(axis=1) & (largest > 0)
        at, x = at[usable], x[usable] / largest[usable, None]
        if not len(at):
            continue
        x += 0.0  # one zero for both signs
        same = [(mix(mix(x.view(np.uint64), s) + mix(np.arange(dim, dtype=np.uint64), s + 2))).sum(axis=1, dtype=np.uint64).view(np.int64) for s in (1, 2)]
        x = (x / np.linalg.norm(x, axis=1)[:, None]).astype(np.float32)
        turned = np.einsum("nd,red->nre", x, rotations(dim), optimize=True)
        signs = turned >= 0
        close = (np.abs(turned).sum(axis=2) / math.sqrt(dim)).reshape(len(x), 2, -1).mean(axis=2)
        flat = signs.reshape(len(x), -1)
        code, entries = np.packbits(flat, axis=1), table_entries(flat, bits, tables)
        for i, row in enumerate(at.tolist()):
            out[row] = {
                "dim": dim, "same_a": int(same[0][i]), "same_b": int(same[1][i]), "code": code[i].tobytes(),
                "closeness": close[i].tolist(), "entries": entries[i].tolist(),
            }
    return out


def with_codes(vectors: DataFrame, vector: str, bits: int, tables: int) -> DataFrame:
    """Add coded: dimension, hash of the direction, code, closeness of both halves and table keys; null for unusable vectors."""
    as_arrow = pa.struct(
        [("dim", pa.int32()), ("same_a", pa.int64()), ("same_b", pa.int64()), ("code", pa.binary()), ("closeness", pa.list_(pa.float32())), ("entries", pa.list_(pa.int64()))]
    )
    code = F.arrow_udf(lambda column: pa.array(_coded(column, bits, tables), as_arrow), CODED)
    return vectors.withColumn("coded", code(vector))


def close_pairs(rows: pa.Table, threshold: float, bits: int, tables: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of pairs in the same entry whose estimated cosine does not rule out the threshold.

    A pair that meets in several tables is given in the first of them only.
    """
    dims = rows.column("dim").to_numpy()
    entry, table, side = (rows.column(c).to_numpy() for c in ("entry", "table", "side"))
    for dim in np.unique(dims).tolist():
        at = np.flatnonzero(dims == dim)
        turns = rotations(dim)
        half = len(turns) // 2
        packed = np.frombuffer(b"".join(rows.column("code").take(pa.array(at)).to_pylist()), np.uint8).reshape(len(at), -1)
        flat = np.unpackbits(packed, axis=1, count=2 * half * dim)
        signs = (flat.astype(np.float32) * 2 - 1).reshape(len(at), 2, half * dim) / (half * math.sqrt(dim))
        close = np.array(rows.column("closeness").take(pa.array(at)).to_pylist(), np.float32)
        # The direction each code stands for, scaled so that its inner products are unbiased.
        left = signs[:, 0] @ turns[:half].reshape(-1, dim) / close[:, :1]
        right = signs[:, 1] @ turns[half:].reshape(-1, dim) / close[:, 1:]
        noise = (1 / close.astype(np.float64) ** 2 - 1) / half
        own, i, step = entry[at], np.arange(len(at)), 1
        while True:
            i = i[i + step < len(at)]
            i = i[own[i] == own[i + step]]
            if not len(i):
                break
            j = i + step
            spread = ((noise[i, 0] + noise[j, 1]) * (1 - threshold**2) + noise[i, 0] * noise[j, 1]) / max(1, dim - 1)
            estimate = np.einsum("nd,nd->n", left[i], right[j])
            near = estimate >= threshold - DEVIATIONS * np.sqrt(spread)
            across = (side[at[i]] < 0) | (side[at[i]] != side[at[j]])
            a, b = i[near & across], j[near & across]
            if len(a):
                met = table_entries(flat[a], bits, tables) == table_entries(flat[b], bits, tables)
                first = met.argmax(axis=1) == table[at[a]]
                yield at[a[first]], at[b[first]]
            step += 1


def candidate_pairs(coded: DataFrame, threshold: float, bits: int, tables: int) -> DataFrame:
    """Pairs a < b of coded rows (key and the fields of CODED) whose codes do not rule out the threshold."""
    placed = coded.select("key", "dim", "code", "closeness", F.posexplode("entries").alias("table", "entry"))
    placed = placed.withColumn("entry", F.xxhash64("dim", "table", "entry"))
    crowded = placed.groupBy("entry").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > BLOCK_ROWS)
    crowded = materialize(crowded.select("entry", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks")), "crowded_entries")
    placed = placed.join(small_side(crowded), "entry", "left").withColumn("block", F.pmod(F.xxhash64("key"), F.coalesce("blocks", F.lit(1))).cast("int"))
    # Each block of a crowded entry meets every other one, and itself, in an entry of their own.
    others = F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)).alias("other")
    placed = placed.select("*", others).select(
        "key", "dim", "code", "closeness", "table",
        F.xxhash64("entry", F.least("block", "other"), F.greatest("block", "other")).alias("entry"),
        F.when(F.col("block") == F.col("other"), -1).otherwise(F.col("block")).alias("side"),
    )
    partitions = int(coded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = placed.repartition(partitions, "entry").sortWithinPartitions("entry", "dim")

    def run(batches):
        for rows in whole_groups(batches, "entry"):
            keys = rows.column("key").to_numpy()
            for a, b in close_pairs(rows, threshold, bits, tables):
                a, b = keys[a], keys[b]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    return placed.mapInArrow(run, "a long, b long").filter("a < b")


def cosine(a: str, b: str):
    """Cosine of two vectors of one length in double precision."""

    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        lengths = np.diff(left.offsets.to_numpy())
        starts = np.concatenate([[0], np.cumsum(lengths)])[:-1]
        x, y = (c.flatten().to_numpy(zero_copy_only=False).astype(np.float64) for c in (left, right))
        if not len(lengths):
            return pa.array(np.zeros(0))
        dot, xx, yy = (np.add.reduceat(v, starts) for v in (x * y, x * x, y * y))
        return pa.array(dot / (np.sqrt(xx) * np.sqrt(yy)))

    return F.arrow_udf(run, T.DoubleType())(a, b)


def group_near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """For each row: key, n_links, component_id and kept.

    Vectors of one length are linked if their cosine is at least the threshold. n_links
    counts the other rows a row is linked with, the component is the smallest key that links
    lead to, and that row is kept. Vectors that are null, empty or zero, or that hold null,
    infinite or undefined numbers, link with nothing and are kept. Keys should be unique; rows
    that repeat one share the links of all its vectors.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    bits, tables = tables_for(rows.count(), threshold)
    coded = materialize(with_codes(rows, "vector", bits, tables).select("key", "vector", "coded.*"), "vector_codes")
    same = ["dim", "same_a", "same_b"]
    groups = coded.filter("dim is not null").groupBy(same).agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("copies"))
    groups = materialize(groups, "equal_vectors")
    members = coded.join(small_side(groups, 48), same, "left")
    firsts = members.filter("key = first")
    pairs = materialize(candidate_pairs(firsts, threshold, bits, tables), "vector_pairs")
    width = 16 + 8 * (coded.agg(F.max("dim")).first()[0] or 0)
    a, b = (small_side(firsts.select(F.col("key").alias(k), F.col("vector").alias(f"vector_{k}")), width) for k in "ab")
    links = pairs.join(a, "a").join(b, "b").filter(cosine("vector_a", "vector_b") >= threshold)
    links = materialize(links.select("a", "b").distinct(), "vector_links")
    sizes = groups.groupBy(F.col("first").alias("b")).agg(F.sum("copies").alias("copies"))
    counted = links.union(links.select("b", "a")).join(sizes, "b").groupBy(F.col("a").alias("first")).agg(F.sum("copies").alias("linked"))
    found = components(links).withColumnRenamed("node", "first").join(counted, "first")
    component = F.coalesce("component", "first", "key")
    n_links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("linked", F.lit(0))
    return members.join(found, "first", "left").select(
        F.col("key").alias(key), n_links.alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("key")).alias("kept")
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link all embeddings whose cosine is at least 0.95, whatever their labels."""
    return group_near_vectors(read_columns(spark, tables_dir, "embeddings", "vec_id", "embedding"))
