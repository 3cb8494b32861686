import hashlib
import io
from collections import defaultdict

from pyspark.sql import functions as F

from newsdesk.llm import warc

# Payloads made up for the test, some of which look like parts of an archive themselves.
HTML = [
    None, "", "short", "short", "é🙂" * 20_000, "x" * 1000, "x" * 1000, "x" * 999, "x" * 999, "WARC/1.1\r\n\r\n\r\nWARC/1.1\r\n" * 900,
    "\r\n0\r\n\r\n" * 4000, "é🙂" * 20_000, "tail\r\n\r\n",
]


def pages(spark, folder):
    rows = [(i, f"http://a.example/{i}" if i % 3 else None, h) for i, h in enumerate(HTML)] + [(99, "http://a.example/\r\nWARC-Type: x", "y")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return rows


def test_round_trip(spark, scratch):
    rows = pages(spark, scratch)
    equal = defaultdict(list)
    for i, _, html in rows:
        equal[html or ""].append(i)
    got = {r.page_id: r for r in warc.archived_pages(spark, scratch).collect()}
    assert len(got) == len(rows)
    for i, _, html in rows:
        data, original = (html or "").encode(), max(equal[html or ""])
        revisit = len(data) >= 1000 and i != original
        assert tuple(got[i]) == (i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", original if revisit else None)


def test_segments_in_any_order_and_missing_ones(spark, scratch):
    records = {k: list(warc.page_records(f"urn:{k}", "u", "d", k.encode() * 50_000, "0")) for k in "abcd"}
    assert all(len(r) > 3 for r in records.values())
    del records["b"][2]  # one in the middle
    del records["c"][-1]  # the last, which has the total length
    records["d"].append(records["d"][1])  # archived twice
    flat = [r for own in records.values() for r in own][::-1]
    rows = spark.createDataFrame([(bytearray(r),) for r in flat], "record binary").repartition(3)
    rows.select(F.col("record").cast("string")).write.option("lineSep", "\r\n\r\n").text(f"{scratch}/out")
    got = {r.record_id: r.payload for r in warc.read_archive(spark, f"{scratch}/out").collect()}
    assert got == {"<urn:a>": b"a" * 50_000, "<urn:b>": None, "<urn:c>": None, "<urn:d>": b"d" * 50_000}


def test_files_are_plain_archives(spark, scratch):
    pages(spark, scratch)
    frame = spark.createDataFrame([("urn:1", None, bytearray(b"abc"), None)], "record_id string, url string, payload binary, refers_to string")
    warc.write_archive(frame, f"{scratch}/out")
    data = spark.read.text(f"{scratch}/out", wholetext=True).first()[0].encode()
    [(headers, block)] = warc.parse_records(io.BytesIO(data))
    assert headers["warc-type"] == "response" and warc.decode_response(block) == (b"abc", None)


def test_cut_off_framing():
    head = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    assert warc.decode_response(head + b"5\r\nab") == (None, None)
    assert warc.decode_response(head + b"2;x=1\r\nab\r\n0\r\n\r\n") == (b"ab", None)
    assert warc.decode_response(b"HTTP/1.1 200 OK\r\nContent-Length: 2\r\n\r\nab") == (b"ab", 2)


def test_empty_table(spark, scratch):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    assert warc.archived_pages(spark, scratch).collect() == []


def test_null_and_repeated_keys(spark, scratch):
    long = "x" * 40_000  # several segments
    rows = [(None, "short"), (None, long), (None, "n" * 2000), (None, "n" * 2000), (1, long), (1, "y" * 40_000), (2, long), (2, long), (3, "short"), (3, "short")]
    spark.createDataFrame(rows, "page_id long, html string").selectExpr("page_id", "null as url", "html").write.parquet(f"{scratch}/pages.parquet")
    found = [(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.archived_pages(spark, scratch).collect()]
    expected = [
        (None, 5, "response", None), (None, 40_000, "revisit", 2), (None, 2000, "response", None), (None, 2000, "revisit", None),
        (1, 40_000, "revisit", 2), (1, 40_000, "response", None), (2, 40_000, "response", None), (2, 40_000, "revisit", 2),
        (3, 5, "response", None), (3, 5, "response", None),
    ]
    assert sorted(found, key=str) == sorted(expected, key=str)
