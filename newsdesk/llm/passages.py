"""Remove passages that stand elsewhere already: every byte in a string of MIN_BYTES bytes with an earlier place.

A suffix array of a whole corpus fits in no machine, so the corpus is first cut into
stretches that can be compared side by side without missing a match:

1. In every window of MIN_BYTES bytes the GRAM_BYTES-gram with the smallest hash is its
   anchor. Neighbouring windows mostly share an anchor and form a stretch, on average one
   for every 43 bytes. Equal windows have equal anchors, so a string with two places has
   them in stretches of the same anchor. Only hashes and places are shuffled, by anchor.
2. Equal stretches are told by their hash: all but the first are repeated as a whole. This
   settles the inside of copied texts, and map tasks do it for their own rows first.
3. What is left are anchors with different stretches: the edges of passages. Their bytes
   are fetched and brought together by anchor. A suffix array of each block gives all
   maximal repeats with all their places, and all but the first place are repeated.
4. An anchor with over ANCHOR_ROWS different stretches is not brought into one task: its
   windows are told by hash and grouped one by one.

Places are ordered by key, then by position; matches never cross texts. All strings are
judged on the input, not on what other removals leave.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsdesk.llm.byte_arrays import Texts, small_batches
from newsdesk.llm.columns import read_columns, small_side, utf8, whole_groups
from newsdesk.llm.repeats import maximal_repeats
from newsdesk.session import materialize

MIN_BYTES = 100
GRAM_BYTES = 20
ANCHOR_ROWS = 50_000
TASK_ROWS = 250_000  # stretches a map task holds at a time

STRETCH = ("anchor", "content", "doc", "start", "length")
SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("length", T.IntegerType())]))


def stretches(texts: Texts, min_bytes: int, gram: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, text number, start in the text and length of each stretch."""
    data, bounds = texts.data, texts.bounds
    windows = np.maximum(np.diff(bounds) - min_bytes + 1, 0)
    if not windows.any():
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    at = np.arange(len(data) - gram + 1)
    grams = texts.hashes(at, at + gram)
    # The smallest hash in each window and, in its low bits, the leftmost place that has it.
    place_bits = np.uint64(int(len(data)).bit_length())
    low = (grams >> place_bits << place_bits) | at.astype(np.uint64)
    wanted, width = min_bytes - gram + 1, 1
    while 2 * width <= wanted:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    if width < wanted:
        low = np.minimum(low[: len(low) - (wanted - width)], low[wanted - width :])
    text = np.repeat(np.arange(len(texts)), windows)
    first = bounds[text] + np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    anchor = (low[first] & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]))
    last = np.append(new[1:], len(anchor)) - 1
    start, end = first[new], first[last] + min_bytes
    return grams[anchor[new]], texts.hashes(start, end), text[new], start - bounds[text[new]], end - start


def merged(doc: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join spans of a document that touch or overlap."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], (start + length)[order]
    if not len(doc):
        return doc, start, end
    other = np.concatenate([[True], doc[1:] != doc[:-1]])
    # Running end within a document: documents are set apart by a step larger than any position.
    step = int(end.max()) + 1
    number = np.cumsum(other) - 1
    reach = np.maximum.accumulate(end + number * step) - number * step
    new = np.flatnonzero(other | np.concatenate([[True], start[1:] > reach[:-1]]))
    return doc[new], start[new], reach[np.append(new[1:], len(doc)) - 1] - start[new]


def _rows(*columns: np.ndarray, names: tuple[str, ...] = STRETCH) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64, copy=False)) for c in columns], list(names))


def _task_stretches(parts: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """First of each group of equal stretches; the others, joined, with length below 0 as already repeated."""
    anchor, content, doc, start, length = (np.concatenate(c) for c in zip(*parts))
    anchor, content = anchor.view(np.int64), content.view(np.int64)
    order = np.lexsort((start, doc, content, anchor))
    anchor, content, doc, start, length = (c[order] for c in (anchor, content, doc, start, length))
    same = np.concatenate([[False], (anchor[1:] == anchor[:-1]) & (content[1:] == content[:-1])])
    yield _rows(*(c[~same] for c in (anchor, content, doc, start, length)))
    again = same & np.concatenate([[False], (doc[1:] != doc[:-1]) | (start[1:] != start[:-1])])
    doc, start, length = merged(doc[again], start[again], length[again])
    yield _rows(doc * 0x9E3779B97F4A7 ^ start, start, doc, start, -length)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read stretches in order; give repeated ones with anchor null, and the firsts of anchors with several.

    Only the row before is remembered, so an anchor may have any number of rows.
    """
    names = ["anchor", "doc", "start", "length"]
    held: np.ndarray | None = None  # the last first stretch, and whether the one before had its anchor
    before = None
    met = False

    def out(rows: np.ndarray, settled: bool) -> pa.RecordBatch:
        arrays = [pa.array(c) for c in (rows[0], *rows[2:])]
        return pa.RecordBatch.from_arrays([pa.nulls(rows.shape[1], pa.int64()) if settled else arrays[0], *arrays[1:]], names)

    for batch in batches:
        rows = np.stack([batch.column(c).to_numpy() for c in STRETCH])
        done = rows[:, rows[4] < 0]
        done[4] *= -1
        yield out(done, True)
        rows = rows[:, rows[4] > 0]
        if not rows.shape[1]:
            continue
        previous = np.concatenate([np.full((5, 1), -1) if before is None else before, rows[:, :-1]], axis=1)
        same = (rows[:2] == previous[:2]).all(axis=0)
        same[0] &= before is not None
        yield out(rows[:, same & (rows[2:4] != previous[2:4]).any(axis=0)], True)
        before = rows[:, -1:]
        firsts = rows[:, ~same]
        if held is not None:
            firsts = np.concatenate([held, firsts], axis=1)
        if not firsts.shape[1]:
            continue
        next_same = firsts[0, 1:] == firsts[0, :-1]
        several = np.concatenate([[met], next_same]) | np.concatenate([next_same, [False]])
        yield out(firsts[:, :-1][:, several[:-1]], False)
        held, met = firsts[:, -1:], bool(several[-1])
    if held is not None and met:
        yield out(held, False)


def _later_places(rows: pa.Table, min_bytes: int) -> pa.RecordBatch:
    """Spans of the rows' bytes that repeat an earlier place among the rows."""
    texts = Texts(rows.column("bytes").combine_chunks())
    doc, start = (rows.column(c).to_numpy() for c in ("doc", "start"))
    found = maximal_repeats(texts, min_bytes)
    at = np.concatenate([places for _, places in found]) if found else np.zeros(0, np.int64)
    sizes = [len(places) for _, places in found]
    repeat = np.repeat(np.arange(len(found)), sizes)
    length = np.repeat(np.array([n for n, _ in found], np.int64), sizes)
    row = texts.text_of(at)
    doc, start = doc[row], start[row] + at - texts.bounds[row]
    order = np.lexsort((start, doc, repeat))
    later = order[1:][repeat[order[1:]] == repeat[order[:-1]]]
    return _rows(*merged(doc[later], start[later], length[later]), names=("doc", "start", "length"))


def _bytes_of(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Bytes of each place (anchor, doc, start, length)."""
    listed = places.groupBy("doc").agg(F.collect_list(F.struct("anchor", "start", "length")).alias("places"))

    def run(batches):
        for batch in batches:
            for part in small_batches(iter([batch]), "text", 2 << 20):
                texts, lists = Texts(part.column("text")), part.column("places")
                inner = lists.flatten()
                owner = np.repeat(np.arange(len(part)), np.diff(lists.offsets.to_numpy()))
                anchor, start, length = (inner.field(i).to_numpy() for i in range(3))
                begin = texts.bounds[owner] + start
                data = texts.data.tobytes()
                cut = [data[a:b] for a, b in zip(begin.tolist(), (begin + length).tolist())]
                arrays = [pa.array(anchor), pa.array(part.column("doc").to_numpy()[owner]), pa.array(start), pa.array(cut, pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, ["anchor", "doc", "start", "bytes"])

    return docs.join(listed, "doc").select("doc", "text", "places").mapInArrow(run, "anchor long, doc long, start long, bytes binary")


def _by_window(places: DataFrame, min_bytes: int) -> DataFrame:
    """Repeated spans of places with bytes, found by grouping the hash of every window."""

    def run(batches):
        for batch in batches:
            texts = Texts(batch.column("bytes"))
            n = np.maximum(np.diff(texts.bounds) - min_bytes + 1, 0)
            row = np.repeat(np.arange(len(batch)), n)
            offset = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            at = texts.bounds[row] + offset
            doc, start = (batch.column(c).to_numpy()[row] for c in ("doc", "start"))
            yield _rows(texts.hashes(at, at + min_bytes).view(np.int64), doc, start + offset, names=("window", "doc", "start"))

    windows = materialize(places.mapInArrow(run, "window long, doc long, start long"), "crowded_windows")
    first = windows.groupBy("window").agg(F.min(F.struct("doc", "start")).alias("first"))
    later = windows.join(first, "window").filter(F.struct("doc", "start") > F.col("first"))
    return later.select("doc", "start", F.lit(min_bytes).cast("long").alias("length"))


def repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES, gram: int = GRAM_BYTES) -> DataFrame:
    """(doc, spans) of the (doc, text) rows that repeat earlier strings: where to cut, in bytes, in order, never touching."""
    known = docs.filter("doc is not null and text is not null")

    def run(batches):
        parts, held = [], 0
        for batch in small_batches(batches, "text"):
            anchor, content, text, start, length = stretches(Texts(batch.column("text")), min_bytes, gram)
            parts.append((anchor, content, batch.column("doc").to_numpy()[text], start, length))
            held += len(anchor)
            if held > TASK_ROWS:
                yield from _task_stretches(parts)
                parts, held = [], 0
        if parts:
            yield from _task_stretches(parts)

    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = known.mapInArrow(run, ", ".join(f"{c} long" for c in STRETCH))
    ordered = cut.repartition(partitions, "anchor").sortWithinPartitions("anchor", "content", "doc", "start")
    told = materialize(ordered.mapInArrow(_compare, "anchor long, doc long, start long, length long"), "stretches")

    unsettled = told.filter("anchor is not null")
    crowded = unsettled.groupBy("anchor").count().filter(F.col("count") > ANCHOR_ROWS).select("anchor")
    crowded = materialize(crowded, "crowded_anchors")
    edges = _bytes_of(known, unsettled.join(small_side(crowded), "anchor", "left_anti"))
    edges = edges.repartition(partitions, "anchor").sortWithinPartitions("anchor")

    def search(batches):
        for rows in whole_groups(batches, "anchor"):
            yield _later_places(rows, min_bytes)

    repeated = told.filter("anchor is null").drop("anchor").unionByName(edges.mapInArrow(search, "doc long, start long, length long"))
    if not crowded.isEmpty():
        many = unsettled.join(small_side(crowded), "anchor", "left_semi")
        repeated = repeated.unionByName(_by_window(_bytes_of(known, many), min_bytes))

    as_arrow = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))

    def join(lists: pa.Array) -> pa.Array:
        inner = lists.flatten()
        owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        owner, start, length = merged(owner, *(inner.field(i).to_numpy().astype(np.int64) for i in (0, 1)))
        offsets = np.searchsorted(owner, np.arange(len(lists) + 1)).astype(np.int32)
        pairs = pa.StructArray.from_arrays([pa.array(start.astype(np.int32)), pa.array(length.astype(np.int32))], names=["start", "length"])
        return pa.ListArray.from_arrays(pa.array(offsets), pairs).cast(as_arrow)

    spans = repeated.groupBy("doc").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    return materialize(spans.select("doc", F.arrow_udf(join, SPANS)("spans").alias("spans")), "repeated_spans")


def without_repeats(
    docs: DataFrame, key: str = "doc_id", text: str = "text", min_bytes: int = MIN_BYTES, whole_characters: bool = False
) -> DataFrame:
    """Add removed_spans (array of start and length in bytes, or null) and kept_bytes to each row.

    With whole_characters, a character that a span covers in part is kept, so that the kept
    bytes are again a text.
    Keys must be unique; rows that repeat a key with the same text count as one. Rows with a
    null key are neither searched nor cut, and a null text has no bytes. Columns of these
    two names are replaced.
    """
    spans = repeated_spans(docs.select(F.col(key).alias("doc"), F.col(text).alias("text")), min_bytes)
    total = spans.agg(F.count(F.lit(1)), F.sum(F.size("spans"))).first()
    found = spans.select(F.col("doc").alias("_doc"), F.col("spans").alias("removed_spans"))
    found = small_side(found, 48 + 16 * (total[1] or 0) // max(1, total[0]))

    def cut(column: pa.Array, lists: pa.Array) -> pa.Array:
        out = []
        for data, spans_ in zip(column, lists):
            data = data.as_buffer().to_pybytes()
            if spans_.is_valid:
                at, parts = 0, []
                for span in spans_.as_py():
                    start, end = span["start"], span["start"] + span["length"]
                    while whole_characters and start < end and data[start] & 0xC0 == 0x80:
                        start += 1
                    while whole_characters and start < end < len(data) and data[end] & 0xC0 == 0x80:
                        end -= 1
                    parts.append(data[at:start])
                    at = end
                data = b"".join([*parts, data[at:]])
            out.append(data)
        return pa.array(out, pa.binary())

    rows = docs.drop("removed_spans", "kept_bytes")
    joined = rows.join(found, rows[key] == F.col("_doc"), "left").drop("_doc")
    return joined.withColumn("kept_bytes", F.arrow_udf(cut, T.BinaryType())(utf8(text), "removed_spans"))


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in an earlier place, and the digest of what remains."""
    rows = without_repeats(read_columns(spark, tables_dir, "documents", "doc_id", "text"))
    removed = F.aggregate("removed_spans", F.lit(0).cast("long"), lambda n, s: n + s["length"])
    return rows.select(
        "doc_id",
        F.octet_length(utf8("text")).cast("long").alias("n_bytes"),
        F.coalesce(removed, F.lit(0)).alias("n_removed"),
        F.coalesce(F.size("removed_spans"), F.lit(0)).cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
