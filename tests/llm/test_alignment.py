import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from newsdesk.llm import alignment
from newsdesk.llm.tokens import byte_characters

FOLDER = os.environ["TOKENIZER_DIR"]
MODELS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
# Texts made up for the test.
TEXTS = [
    None, "", " ", "a", "  two  spaces  ", "it's  the\n\n end. ", "日本語のテキスト 🙂🙂 naïve café", "<s> <|endoftext|> <0x0A> </s>",
    "marks ▁ are spaces", "x" * 3000, " \t tab\x00nul\x1cfs  nbsp　wide \u0085 next", "    " * 50 + "far", "a\r\nb \n c", "the same", "the same",
]


def plain_alignment(texts):
    """The same from whole texts, token by token."""
    a_model, b_model = Tokenizer.from_file(MODELS[0]), SentencePieceProcessor(model_file=MODELS[1])
    a_model.encode_special_tokens = True
    byte_of = {c: i for i, c in enumerate(byte_characters())}
    aligned = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_model.encode(text or "")
        a_bytes = [bytes(byte_of[c] for c in a_model.id_to_token(i)) for i in a]
        pieces = [b_model.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            aligned.append([])
            continue
        a_ends, b_ends = np.cumsum([len(x) for x in a_bytes]), np.cumsum([len(x) for x in b_bytes])
        groups, i, j = [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            x, y = list(a_ends).index(end) + 1, list(b_ends).index(end) + 1
            groups.append((a[i:x], b[j:y]))
            i, j = x, y
        aligned.append(groups)
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for groups in aligned]
    documents = Counter(pair for own in links for pair in own)
    most = Counter()
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    out = []
    for groups, own in zip(aligned, links):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        out.append((
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(own.values()),
            sum(n for pair, n in own.items() if documents[pair] == most[pair[0]]), sum(n * documents[pair] for pair, n in own.items()),
            hashlib.sha256(written.encode()).hexdigest() if groups else "",
        ))
    return out


def test_documents_align_as_whole_texts_do(spark, scratch, monkeypatch):
    monkeypatch.setattr(alignment.Aligner, "PIECES_AT_ONCE", 7)
    rng = random.Random(4)
    parts = ["tion", "Über", " ", " ", "  ", "\n", "123", "'ll", "...", "é", "’s", "安", " an", "the"]
    texts = TEXTS + ["".join(rng.choices(parts, k=rng.randrange(1, 60))) for _ in range(150)]
    rows = [(i, t, 5) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, n_a int").write.parquet(f"{scratch}/documents.parquet")
    found = alignment.aligned_documents(spark, scratch).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
    got = {r[0]: tuple(r)[1:] for r in found.collect()}
    for i, want in enumerate(plain_alignment(texts)):
        assert got[i] == want, texts[i]
    assert len(got) == len(texts) and got[0] == (0, 0, 0, 0, 0, 0, "")


def test_clashing_names_and_empty_tables(spark):
    docs = spark.createDataFrame([("one two", 1, "x"), (None, 2, "y")], "text string, links int, other string")
    aligned = alignment.align(docs, *MODELS)
    assert aligned.columns == ["other", "n_a", "n_b", "n_groups", "n_links", "groups", "links"]
    assert {(r.other, r.n_a > 0) for r in aligned.collect()} == {("x", True), ("y", False)}
    assert alignment.rate_links(aligned.filter("false")).collect() == []


@pytest.mark.parametrize("seed", range(5))
def test_coalesced_intervals_are_those_that_touch(seed):
    rng = np.random.default_rng(seed)
    starts = rng.integers(0, 60, 20)
    ends = starts + rng.integers(1, 8, 20)
    covered = {x for s, e in zip(starts, ends) for x in range(s, e - 1)}  # byte x and x + 1 share an interval
    names = [sum(x not in covered for x in range(s)) for s in starts]
    groups = alignment.coalesce(starts, ends)
    assert all((groups[i] == groups[j]) == (names[i] == names[j]) for i in range(20) for j in range(20))
