import os
import random

import numpy as np
import pytest
import tiktoken

from newsdesk.llm import tokens

TEXTS = [
    None, "", " ", "  ", "a", " a", "foo  bar", "foo   bar", "foo \n \n bar  ", "x\n \ny", "tail   ", "\t lead",
    "it's we'll I'd", "naïve 漢字 🙂🙂 é", "1234 5678", "<|endoftext|>", "a" * 5000, "é " * 3000, "\x1c \x1d x", "no break 　 wide",
]


@pytest.fixture(scope="module")
def reference():
    ranks = {b: i for i, b in enumerate(tokens.token_bytes(tokens.default_ranks())) if b}
    return tiktoken.Encoding("own", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def unpack(packed):
    return np.frombuffer(packed, "<u4").tolist()


def test_ids_equal_the_reference_encoder_and_decode_to_the_text(spark, reference):
    rng = random.Random(5)
    alphabet = "ab cd'sll 12\n\t\r é漢🙂.,!  "
    texts = TEXTS + ["".join(rng.choice(alphabet) for _ in range(80)) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "id long, text string, token_ids string")
    rows = tokens.decode(tokens.encode(docs)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.id] or ""
        assert r.text == texts[r.id]
        assert unpack(r.token_ids) == reference.encode_ordinary(text)
        assert r.decoded == text.encode()


def test_starts_give_the_character_of_each_token(spark, reference):
    docs = spark.createDataFrame([(0, "ab 🙂🙂 c"), (1, "x y")], "id long, text string")
    for r in tokens.encode(docs).collect():
        ids, starts = unpack(r.token_ids), unpack(r.token_starts)
        at, want = 0, []
        for i in ids:
            done = r.text.encode()[: at + 1].decode(errors="ignore")
            whole = len(r.text.encode()[:at].decode(errors="ignore"))
            want.append(whole)
            assert len(done) >= whole
            at += len(reference.decode_single_token_bytes(i))
        assert starts == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], "id long, text string")
    assert tokens.decode(tokens.encode(docs)).collect() == []


def test_digests_cover_every_document(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = tokens.token_digests(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(r.n_tokens >= 0 and len(r.ids_sha256) == 64 for r in rows)
