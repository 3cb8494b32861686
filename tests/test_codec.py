"""Message codec: decoding, validation and encoding of article payloads."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newsdesk.functions import messages as M
from newsdesk.operators import log as LOG

FIELDS = list(M.MESSAGE_FIELDS)


def _log(spark, payloads):
    rows = [(i, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "msg_offset long, value binary")


def test_decode_and_validate_boundary_payloads(spark):
    # Payloads, including the malformed and invalid-UTF-8 ones, are made up for the test.
    full = json.dumps({"title": "t", "content": None, "url": "u", "published_at": None, "category": "c", "extra": 1})
    payloads = [
        full.encode(),
        b'{"title":"a"}',
        b'{"Title":"a"}',
        b"{}",
        b'{"title":12,"content":{"a":1}}',
        b"{bad",
        b"null",
        b'[{"title":"a"}]',
        b"",
        None,
        b"\xff",
    ]
    log = _log(spark, payloads)
    dec = {r.msg_offset: tuple(r[f] for f in FIELDS) for r in LOG.decode(log).collect()}
    val = {r.msg_offset: r.reject_reason for r in LOG.validate(log).collect()}
    assert dec[0] == ("t", None, "u", None, "c") and val[0] is None
    assert dec[1] == ("a", None, None, None, None) and val[1] == "missing_keys"
    assert dec[2] == (None,) * 5 and val[2] == "missing_keys"
    assert dec[3] == (None,) * 5 and val[3] == "missing_keys"
    assert dec[4] == ("12", '{"a":1}', None, None, None) and val[4] == "missing_keys"
    for i in (5, 6, 7):
        assert dec[i] == (None,) * 5 and val[i] == "not_json_object"
    assert val[8] == "not_json_object" and val[9] == "not_json_object"
    assert dec[10] == (None,) * 5 and val[10] == "invalid_utf8"


def test_anything_beside_one_object_is_rejected(spark):
    # Payloads made up for the test.
    good = '{"title":"x","content":null,"url":null,"published_at":null,"category":null}'
    bad = [good + x for x in ("]", "] junk", "]}", " junk", "," + good, "," + good + "]", "}")] + [good.replace('"x"', "NaN"), "[" + good, f'"{good}"']
    log = _log(spark, [good.encode(), f" \n{good} ".encode(), *(x.encode() for x in bad)])
    valid = {r.msg_offset for r in LOG.validate(log).collect() if r.valid}
    titled = {r.msg_offset for r in LOG.decode(log, ("url", "title")).collect() if r.title == "x"}
    assert valid == titled == {0, 1}


def test_a_payload_is_parsed_once_for_all_fields(spark):
    plan = LOG.decode(_log(spark, [b"{}"]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


text = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(text, text, text, text, text), min_size=1, max_size=8))
def test_decoding_undoes_encoding(spark, rows):
    df = spark.createDataFrame(rows, ", ".join(f"{f} string" for f in FIELDS))
    enc = df.select(*FIELDS, M.encode().alias("value")).withColumn("msg_offset", F.lit(0))
    back = enc.select(*[F.col(f).alias("o_" + f) for f in FIELDS], *M.decoded_fields(F.col("value")))
    for r in back.collect():
        assert tuple(r["o_" + f] for f in FIELDS) == tuple(r[f] for f in FIELDS)


def test_encoding_keeps_null_fields(spark):
    df = spark.createDataFrame([(None, None, None, None, None)], ", ".join(f"{f} string" for f in FIELDS))
    v = df.select(M.encode().alias("v")).first().v
    assert json.loads(bytes(v).decode()) == {f: None for f in FIELDS}


def test_article_id_uses_url_then_payload(spark):
    log = _log(spark, [b'{"url":"https://a.example/x"}', b'{"title":"no url"}', None])
    ids = {r.msg_offset: r.article_id for r in LOG.identity(log).collect()}
    import hashlib

    assert ids[0] == hashlib.sha256(b"https://a.example/x").hexdigest()
    assert ids[1] == hashlib.sha256(b'{"title":"no url"}').hexdigest()
    assert ids[2] is None


def test_only_one_whole_json_object_is_a_message(spark):
    # Payloads corrupted on purpose for this test.
    good = '{"title": "t", "content": null, "url": "u", "published_at": "p", "category": "c"}'
    bad = [good + " trailing", good + good, good + "," + good, good.replace('"', "'"), good.replace('"t"', '"t\x01"'), good[:-1], "[" + good + "]"]
    rows = spark.createDataFrame([(i, bytearray(v.encode())) for i, v in enumerate([good, *bad])], "i int, value binary")
    got = rows.select("i", M.reject_reason(F.col("value")).alias("reason"), *M.decoded_fields(F.col("value"))).orderBy("i").collect()
    assert tuple(got[0]) == (0, None, "t", None, "u", "p", "c")
    assert [tuple(r)[1:] for r in got[1:]] == [("not_json_object", *[None] * 5)] * len(bad)
