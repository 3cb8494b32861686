"""Near-duplicate texts by MinHash locality-sensitive hashing, with exact verification.

1. Every word of a text is hashed, and each run of 5 words becomes a 64-bit shingle hash. This
   is done text by text, a batch at a time, so a task never holds the words of all its texts.
2. The same pass gives an order-independent fingerprint of the text's set and its
   num_bands * rows_per_band min-hashes, cut into bands. Identical sets are
   collapsed by fingerprint, so copies of one text are compared once.
3. Texts sharing any band hash become candidate pairs through an equi-join on
   (band, band hash). A pair of Jaccard similarity s is a candidate with probability
   1 - (1 - s^r)^b, over 0.9998 at s = 0.9 for r = 5, b = 10.
4. Every candidate's similarity is computed exactly from the two shingle sets.

No cross join is used; the work grows with text length and the number of candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdesk.functions.text import WORD_PATTERN
from newsdesk.session import materialize

WORDS_AT_ONCE = 1 << 20  # of whole texts; a longer text is taken alone


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, each to another one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(words: np.ndarray, ends: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text's k-word shingles, and how many each text has.

    words: hashes of the words of all texts in a row; ends: where each text ends in it.
    """
    starts = np.concatenate([[0], ends[:-1]])
    counts = np.maximum(ends - starts - k + 1, 0)
    text = np.repeat(np.arange(len(ends)), counts)
    at = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[text]
    h = np.zeros(len(at), np.uint64)
    for i in range(k):
        h = _mixed(h * np.uint64(0x9E3779B97F4A7C15) + words[at + i])
    order = np.lexsort((h, text))
    h, text = h[order], text[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (text[1:] != text[:-1])
    return h[new], np.bincount(text[new], minlength=len(ends))


def _sets(docs: DataFrame, id_col: str, text_col: str, k: int, columns: str, derive) -> DataFrame:
    """(id, columns) of every text with at least k words; derive gets the sets of some texts and their sizes."""
    found = F.regexp_extract_all(F.col(text_col), F.lit(WORD_PATTERN), 0)
    # Lower-cased only now: some letters become a letter and a mark, which would split a word.
    words = docs.select(F.col(id_col).alias("id"), F.transform(found, lambda w: F.xxhash64(F.lower(w))).alias("words")).filter(F.size("words") >= k)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            column = part.column("words")
            ends = column.offsets.to_numpy().astype(np.int64)
            first = 0
            while first < part.num_rows:
                last = max(first + 1, int(np.searchsorted(ends, ends[first] + WORDS_AT_ONCE, "right")) - 1)
                hashes = column.values.slice(ends[first], ends[last] - ends[first]).to_numpy().view(np.uint64)
                derived = derive(*shingle_sets(hashes, ends[first + 1 : last + 1] - ends[first], k))
                yield pa.RecordBatch.from_arrays([part.column("id").slice(first, last - first), *derived.values()], names=["id", *derived])
                first = last

    return words.mapInArrow(batches, f"id {words.schema['id'].dataType.simpleString()}, {columns}")


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values.view(np.int64)))


def near_duplicates(
    docs: DataFrame, id_col: str, text_col: str, threshold: float = 0.9, k: int = 5, num_bands: int = 10,
    rows_per_band: int = 5,
) -> DataFrame:
    """Pairs (id_a < id_b) of documents whose shingle-set Jaccard similarity is >= threshold."""

    def signatures(shingles: np.ndarray, sizes: np.ndarray) -> dict[str, pa.Array]:
        starts = np.cumsum(sizes) - sizes
        seeds = _mixed(np.arange(1, num_bands * rows_per_band + 3, dtype=np.uint64))
        sums = [np.add.reduceat(_mixed(shingles ^ s), starts).view(np.int64) for s in seeds[:2]]
        bands = np.zeros((len(sizes), num_bands), np.uint64)
        for i, seed in enumerate(seeds[2:]):
            band = bands[:, i // rows_per_band]
            band[:] = _mixed(band * np.uint64(0x9E3779B97F4A7C15) + np.minimum.reduceat(_mixed(shingles ^ seed), starts))
        return {"f1": pa.array(sums[0]), "f2": pa.array(sums[1]), "n": pa.array(sizes.astype(np.int64)), "bands": _lists(bands.ravel(), np.full(len(sizes), num_bands))}

    per_text = _sets(docs, id_col, text_col, k, "f1 bigint, f2 bigint, n bigint, bands array<bigint>", signatures)
    per_text = per_text.withColumn("fp", F.concat_ws(":", "f1", "f2", "n")).drop("f1", "f2")
    # Signatures are read three times below; storing them computes them once and cuts the
    # lineage back to the texts.
    per_text = materialize(per_text, "minhash_signatures")
    members = per_text.select("id", "fp")
    # One representative text per distinct set; copies share its signature.
    reps = per_text.groupBy("fp").agg(F.min("id").alias("rep"), F.first("n").alias("n"), F.first("bands").alias("bands"))
    buckets = reps.select("fp", F.posexplode("bands").alias("band", "bh"))
    a, b = buckets.alias("a"), buckets.alias("b")
    cand = (
        a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bh") == F.col("b.bh")) & (F.col("a.fp") < F.col("b.fp")))
        .select(F.col("a.fp").alias("fa"), F.col("b.fp").alias("fb"))
        .distinct()
    )
    # Candidate pairs of distinct sets are stored once: they are read twice below, and
    # when there are none the exact verification is skipped.
    cand = materialize(cand, "minhash_candidates")
    ma = members.select(F.col("fp").alias("fa"), F.col("id").alias("x"))
    mb = members.select(F.col("fp").alias("fb"), F.col("id").alias("y"))
    pairs = None
    if cand.limit(1).count() > 0:
        # Exact similarity of each candidate: common shingles of the two representatives'
        # sets over the size of their union. Only the candidates' texts are shingled again.
        cand_fps = cand.select(F.col("fa").alias("fp")).union(cand.select(F.col("fb").alias("fp"))).distinct()
        cand_reps = reps.join(cand_fps, "fp").select(F.col("rep").alias("id"), "fp")
        cand_docs = docs.join(cand_reps.select(F.col("id").alias(id_col)), id_col, "left_semi")
        sets = _sets(cand_docs, id_col, text_col, k, "shingles array<bigint>", lambda h, sizes: {"shingles": _lists(h, sizes)})
        sets = materialize(sets.join(cand_reps, "id").select("fp", "shingles"), "shingle_sets")
        both = cand.join(sets.select(F.col("fp").alias("fa"), F.col("shingles").alias("sa")), "fa").join(
            sets.select(F.col("fp").alias("fb"), F.col("shingles").alias("sb")), "fb"
        )
        common = F.size(F.array_intersect("sa", "sb"))
        similar = both.select("fa", "fb", (common / (F.size("sa") + F.size("sb") - common)).alias("similarity")).filter(
            F.col("similarity") >= threshold
        )
        # Similar distinct sets: every member of one with every member of the other.
        pairs = similar.join(ma, "fa").join(mb, "fb").select("x", "y", "similarity")
    # Copies of one set are identical: similarity 1.
    same = ma.join(mb.withColumnRenamed("fb", "fa"), "fa").filter(F.col("x") < F.col("y")).select(
        "x", "y", F.lit(1.0).alias("similarity")
    )
    pairs = same if pairs is None else pairs.unionByName(same)
    return pairs.select(
        F.least("x", "y").alias(f"{id_col}_a"), F.greatest("x", "y").alias(f"{id_col}_b"), "similarity"
    )
