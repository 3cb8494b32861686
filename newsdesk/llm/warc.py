"""Web archives (WARC 1.1): write pages as records, read archives back and put segments together.

Writing: every page becomes a response record whose block is an HTTP response with chunked
transfer framing. Blocks above SEGMENT_BYTES are cut into a first record and continuation
records. With small records, a limit on records per file also bounds the size of a file, so
a reader task never holds more than that, and no shuffle is needed to even files out. Pages
with the same payload are stored once; the others become revisit records that refer to it.

Reading: files are parsed by each record's Content-Length. Segments may lie in any file and
order: they are grouped by the record they continue, ordered by number, checked against the
total length, and joined before the transfer framing is taken off. Only segmented records
are shuffled.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.llm.columns import read_columns, small_side, utf8
from newsdesk.session import job_dir, materialize

SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 8 << 10
RECORDS_PER_FILE = 4096
REVISIT_BYTES = 1000
END = b"\r\n\r\n"


def mark_revisits(pages: DataFrame, key: str, payload: str, min_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Add refers_to: of pages with equal payloads of at least min_bytes, all but the largest key refer to that one."""
    same, long_enough = F.sha2(payload, 256), F.octet_length(payload) >= min_bytes
    groups = pages.filter(long_enough).groupBy(same.alias("_same")).agg(F.max(key).alias("_original"), F.count(F.lit(1)).alias("_n"))
    groups = materialize(groups.filter("_n > 1").drop("_n"), "equal_payloads")
    marked = pages.withColumn("_same", F.when(long_enough, same)).join(small_side(groups, 96), "_same", "left")
    refers = F.when(F.col("_original") != F.col(key), F.col("_original"))
    return marked.withColumn("refers_to", refers).select(*pages.columns, "refers_to")


def _record(kind: str, record_id: str, block: bytes, **headers: str | None) -> bytes:
    named = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>"} | {k.replace("_", "-"): v for k, v in headers.items() if v is not None}
    named |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    # Line breaks and other controls may not stand in a header.
    lines = [f"{k}: " + re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", v) for k, v in named.items()]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + END + block


def page_records(record_id: str, url: str | None, date: str, payload: bytes, digest: str, refers_to: str | None = None) -> Iterator[bytes]:
    """The archive records of one page, without the blank lines that end each record."""
    about = {"WARC_Date": date, "WARC_Target_URI": url, "WARC_Payload_Digest": f"sha1:{digest}"}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        block = head + f"Content-Length: {len(payload)}".encode() + END
        yield _record("revisit", record_id, block, **about, WARC_Profile=profile, WARC_Refers_To=f"<{refers_to}>")
        return
    chunks = [payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    framed = b"".join(b"%x\r\n%s\r\n" % (len(c), c) for c in [*chunks, b""])
    block = head + b"Transfer-Encoding: chunked" + END + framed
    parts = [block[i : i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    yield _record("response", record_id, parts[0], **about, WARC_Segment_Number="1" if len(parts) > 1 else None)
    for number, part in enumerate(parts[1:], 2):
        total = str(len(block)) if number == len(parts) else None
        yield _record(
            "continuation", f"{record_id}:segment:{number}", part, WARC_Date=date, WARC_Target_URI=url,
            WARC_Segment_Origin_ID=f"<{record_id}>", WARC_Segment_Number=str(number), WARC_Segment_Total_Length=total,
        )


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write record_id, url, payload and refers_to rows as gzip-compressed archives in a new folder.

    refers_to names the record that holds the same payload, or is null. The text writer puts
    the rows' bytes into files on any file system, each followed by the end of a record.
    """

    def run(batches):
        for batch in batches:
            made: list[bytes] = []
            for r in batch.to_pylist():
                made += page_records(r["record_id"], r["url"], date, r["payload"] or b"", r["digest"], r["refers_to"])
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["record"])

    rows = pages.select("record_id", "url", "payload", "refers_to", F.sha1(F.coalesce("payload", F.lit(b""))).alias("digest"))
    records = rows.mapInArrow(run, "record binary").select(F.col("record").cast("string"))
    options = {"lineSep": END.decode(), "compression": "gzip", "maxRecordsPerFile": RECORDS_PER_FILE}
    records.write.options(**options).text(path)


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, by lower-case name, and block of each record of an uncompressed archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            if line.strip():
                raise ValueError("a record should begin here")
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def decode_response(block: bytes) -> tuple[bytes | None, int | None]:
    """Body of an HTTP response without transfer framing, and the length its headers give.

    The body is null if its chunks are cut off or malformed.
    """
    head, _, body = block.partition(END)
    headers = dict(re.findall(rb"(?m)^([^:\r\n]+):[ \t]*([^\r\n]*)", head.lower()))
    length = int(headers[b"content-length"]) if headers.get(b"content-length", b"").isdigit() else None
    if b"chunked" not in headers.get(b"transfer-encoding", b""):
        return body, length
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        size = re.match(rb"[0-9a-f]+", body[at:end].lower()) if end >= 0 else None
        if not size:
            return None, length
        n, at = int(size[0], 16), end + 2
        if n == 0:
            return b"".join(parts), length
        if body[at + n : at + n + 2] != b"\r\n":
            return None, length
        parts.append(body[at : at + n])
        at += n + 2


RECORD_FIELDS = {
    "record_id": "warc-record-id", "record_type": "warc-type", "url": "warc-target-uri", "refers_to": "warc-refers-to",
    "digest": "warc-payload-digest", "origin": "warc-segment-origin-id", "number": "warc-segment-number",
    "total": "warc-segment-total-length",
}


def read_records(spark: SparkSession, path: str, segmented: bool) -> DataFrame:
    """Records of the archives in a folder: those that are segments, or all others."""

    def run(batches):
        for batch in batches:
            for content in batch.column("content"):
                data = pa.py_buffer(content.as_buffer())
                stream = io.BufferedReader(pa.BufferReader(data))
                if stream.peek(2)[:2] == b"\x1f\x8b":
                    stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
                rows, size = [], 0
                for headers, block in parse_records(stream):
                    if ("warc-segment-number" in headers) == segmented:
                        rows.append({k: headers.get(h, None) for k, h in RECORD_FIELDS.items()} | {"block": block})
                        size += len(block)
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([(f, pa.string()) for f in RECORD_FIELDS] + [("block", pa.binary())])
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(run, ", ".join(f"{f} string" for f in RECORD_FIELDS) + ", block binary")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Responses and revisits of the archives in a folder, with whole payloads.

    Returns record_id, record_type, url, refers_to, digest (the stored SHA-1), payload (null
    for revisits) and payload_bytes. A response whose segments are missing, do not add up to
    the total length or break the transfer framing has null payload and payload_bytes. A
    segment that was archived twice counts once.
    """
    kept = ["record_id", "record_type", "url", "refers_to", "digest"]
    whole = read_records(spark, path, False).select(*kept, F.array("block").alias("blocks"))
    parts = read_records(spark, path, True).withColumn("number", F.col("number").cast("int"))
    first = F.col("number") == 1
    joined = parts.groupBy(F.coalesce("origin", "record_id").alias("record_id")).agg(
        *[F.max(F.when(first, F.col(c))).alias(c) for c in kept[1:]],
        F.sort_array(F.collect_list(F.struct("number", "block"))).alias("segments"),
        F.max(F.col("total").cast("long")).alias("total"),
    )
    last = F.transform("segments", lambda s: s["number"])
    once = F.filter("segments", lambda s, i: (i == 0) | (F.get("segments", i - 1)["number"] != s["number"]))
    joined = joined.withColumn("complete", F.size(F.array_distinct(last)) == F.array_max(last)).withColumn("segments", once)
    length = F.aggregate("segments", F.lit(0).cast("long"), lambda n, s: n + F.octet_length(s["block"]))
    blocks = F.when(F.col("complete") & (length == F.col("total")), F.transform("segments", lambda s: s["block"]))
    records = whole.unionByName(joined.select(*kept, blocks.alias("blocks")))

    def run(batches):
        for batch in batches:
            payloads, lengths = [], []
            for kind, blocks in zip(batch.column("record_type").to_pylist(), batch.column("blocks")):
                body, length = decode_response(b"".join(blocks.as_py())) if blocks.is_valid else (None, None)
                payloads.append(None if kind == "revisit" else body)
                lengths.append(length if kind == "revisit" else None if body is None else len(body))
            arrays = [*(batch.column(c) for c in kept), pa.array(payloads, pa.binary()), pa.array(lengths, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, [*kept, "payload", "payload_bytes"])

    types = ", ".join(f"{c} string" for c in kept)
    return records.filter("record_type in ('response', 'revisit')").mapInArrow(run, f"{types}, payload binary, payload_bytes long")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and tell what each record holds.

    A record is named by its page id and its row, so every row has a record of its own. Of
    rows that repeat a page id and a long payload, one is the response and the others revisit
    it. A null page id ranks below all others.
    """
    pages = read_columns(spark, tables_dir, "pages", "page_id", "url", "html").withColumn("payload", utf8("html")).drop("html")
    # Numbered right at the scan: a row that is read again gets the same number.
    pages = pages.withColumn("record", F.struct("page_id", F.monotonically_increasing_id().alias("row"))).drop("page_id")

    def name(record: str) -> Column:
        page = F.coalesce(F.col(f"{record}.page_id").cast("string"), F.lit("none"))
        return F.when(F.col(record).isNotNull(), F.concat(F.lit("urn:page:"), page, F.lit(":"), F.col(f"{record}.row")))

    marked = mark_revisits(pages, "record", "payload")
    path = job_dir(spark, "archive")
    write_archive(marked.select(name("record").alias("record_id"), "url", "payload", name("refers_to").alias("refers_to")), path)
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+|none):\d+>$", 1).try_cast("long")
    digest = F.coalesce(F.sha1("payload"), F.regexp_replace("digest", "^sha1:", ""))
    return read_archive(spark, path).select(
        number("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type", number("refers_to").alias("refers_to")
    )
