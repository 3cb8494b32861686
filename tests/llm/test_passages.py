import hashlib
import random

import pyarrow as pa
import pytest

from newsdesk.llm import passages
from newsdesk.llm.byte_arrays import Texts
from newsdesk.llm.repeats import maximal_repeats


def by_hand(texts, size):
    """Mark every byte in a string of `size` bytes that also starts earlier."""
    seen, out = set(), {}
    for key in sorted(texts):
        data = (texts[key] or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - size + 1):
            window = data[i : i + size]
            if window in seen:
                gone[i : i + size] = b"\x01" * size
            seen.add(window)
        runs = len([r for r in bytes(gone).split(b"\x00") if r])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[key] = (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


def made_up_texts(rng):
    """Texts made up for the test: shared passages, copies, periods and odd rows."""
    def words(n):
        return " ".join(rng.choice(["été", "le", "chat", "dort", "1", "mur"]) + rng.choice("abcdefghij") for _ in range(n))

    shared = [words(n) for n in (10, 20, 40, 150)]
    texts = {0: None, 1: "", 2: "x" * 99, 3: "x" * 100, 4: "x" * 700, 5: "ab " * 200, 6: "ab " * 60 + "z", 7: "\x00" * 300}
    for i in range(10, 90):
        texts[i] = " ".join(rng.choice([words(rng.randrange(1, 40)), rng.choice(shared), shared[2][rng.randrange(50) :]]) for _ in range(rng.randrange(1, 6)))
    for i in range(90, 100):
        texts[i] = texts[rng.randrange(10, 90)]
    return texts


@pytest.mark.parametrize("crowded", [50_000, 2])
def test_cuts_equal_those_of_all_windows(spark, scratch, monkeypatch, crowded):
    monkeypatch.setattr(passages, "ANCHOR_ROWS", crowded)
    texts = made_up_texts(random.Random(crowded))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in passages.deduplicated_passages(spark, scratch).collect()}
    assert got == by_hand(texts, 100)


def test_odd_keys_and_empty_table(spark):
    long = "a passage that is long enough to be found again, and again, wherever it may stand in another text, word by word"
    docs = spark.createDataFrame([(None, long), (5, long), (5, long), (7, long)], "doc_id long, text string")
    rows = passages.without_repeats(docs).collect()
    assert sorted((r.doc_id or 0, len(r.kept_bytes)) for r in rows) == [(0, len(long)), (5, len(long)), (5, len(long)), (7, 0)]
    assert passages.without_repeats(docs.limit(0)).collect() == []


def test_maximal_repeats_have_all_places():
    rng = random.Random(1)
    for case in range(150):
        texts = ["".join(rng.choice("ab" if case % 2 else "abcdef") for _ in range(rng.randrange(60))) for _ in range(5)]
        size = rng.choice([3, 5, 9])
        column = Texts(pa.array(texts))
        covered = set()
        for length, places in maximal_repeats(column, size):
            string = column.data[places[0] : places[0] + length].tobytes().decode()
            everywhere = [column.bounds[i] + p for i, t in enumerate(texts) for p in range(len(t)) if t.startswith(string, p)]
            assert sorted(places) == everywhere
            covered |= {(p + i) for p in everywhere[1:] for i in range(length)}
        seen, wanted = set(), set()
        for i, t in enumerate(texts):
            for p in range(len(t) - size + 1):
                if t[p : p + size] in seen:
                    wanted |= {column.bounds[i] + p + k for k in range(size)}
                seen.add(t[p : p + size])
        assert covered == wanted
