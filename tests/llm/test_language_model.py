import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from newsdesk.llm import language_model
from newsdesk.llm.byte_arrays import Texts
from newsdesk.llm.lattice import Lattices, Pieces

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def segmentations(word, pieces):
    """Every way to write a word as pieces, each as a list of their numbers."""
    if not word:
        return [[]]
    return [[i, *rest] for i, p in enumerate(pieces) if word.startswith(p) for rest in segmentations(word[len(p):], pieces)]


def test_lattices_equal_all_segmentations():
    pieces = [b" ", b"a", b"b", b"c", b" a", b"ab", b"bc", b"abc", b"ca", b"aa"]
    logs = np.log(np.random.default_rng(1).dirichlet(np.ones(len(pieces))))
    rng = random.Random(2)
    words = [" " + "".join(rng.choices("abc", k=n)) for n in [1, 1, 2, 3, 5, 7, 9, 9]]
    found = Lattices(Pieces(pieces), Texts(pa.array([w.encode() for w in words], pa.binary())), logs)
    expected = np.zeros(len(pieces))
    for word, got in zip(words, found.log_probabilities()):
        ways = segmentations(word.encode(), pieces)
        shares = np.exp([logs[way].sum() for way in ways])
        assert got == pytest.approx(math.log(shares.sum()))
        for way, share in zip(ways, shares / shares.sum()):
            np.add.at(expected, way, share)
    assert found.expected_counts() == pytest.approx(expected)


def test_a_long_word_does_not_vanish():
    pieces = Pieces([b" ", b"x", b"xx"])
    found = Lattices(pieces, Texts(pa.array([b" " + b"x" * 50_000, b" x"], pa.binary())), np.log([0.5, 0.1, 0.1]))
    growth = (0.1 + math.sqrt(0.1**2 + 4 * 0.1)) / 2  # of the summed ways with every further x
    assert found.log_probabilities() == pytest.approx([50_000 * math.log(growth), math.log(0.05)], rel=1e-3)


def made_up_documents(n):
    rng = random.Random(7)
    parts = ["er", "tion", "ou", "sh", "and", "é", "le", "ing"]
    usual = ["".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(60)]
    odd = {0: None, 1: "", 2: " \n", 3: "The THE the É é", 4: "a　b nul\x00 " + "z" * 5000}
    return [(i, odd.get(i, " ".join(rng.choice(usual) if rng.random() < 0.9 else "".join(rng.choices(parts, k=4)) for _ in range(40)))) for i in range(n)]


@pytest.mark.parametrize("held_words", [0, 20, 10_000])
def test_counts_and_base_equal_a_plain_version(spark, scratch, monkeypatch, held_words):
    rows = made_up_documents(120)
    spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, score string").write.parquet(f"{scratch}/documents.parquet")
    monkeypatch.setattr(language_model.score_texts, "__defaults__", ("text", held_words))
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(FOLD)) + ["<end>"] for i, t in rows}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in words}
    learned = Counter(w for i, own in words.items() if not held_out[i] for w in own)
    total = sum(learned.values())
    got = {r.doc_id: r for r in language_model.scored_documents(spark, scratch).collect()}
    assert len(got) == len(rows)
    for i, own in words.items():
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[i], len(own), sum(w in learned for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((learned[w] + 1) / (total + len(learned) + 1)) for w in own))
        assert r.score < 0


def test_usual_parts_are_likelier_than_noise_in_new_words(spark):
    # Words made up for the test; neither of the last two is in the training texts.
    rows = made_up_documents(150)[5:] + [(1000, "tionershand"), (1001, "qzxvkwqjpfx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.score for r in language_model.score_texts(docs, docs["doc_id"] < 1000, VOCABULARY).collect()}
    assert got[1000] > got[1001] + 3


def test_probabilities_of_words_and_end_add_up_to_at_most_one(spark):
    docs = spark.createDataFrame([(1, "a b a ab", True)] + [(i + 2, w, False) for i, w in enumerate(["a", "b", "ab", "ba", "c", "é", "aa"])], "i int, text string, t boolean")
    got = language_model.score_texts(docs, docs["t"], VOCABULARY).collect()
    end = math.log10(2 / 7)
    assert 0.5 < sum(10 ** (r.score - end) for r in got if r.i > 1) + 10**end < 1


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.score_texts(docs, docs["doc_id"] > 5, VOCABULARY).collect()}
    assert got[2].score == math.log10(0.5) and got[1].score < got[2].score and got[1].n_known == got[1].train_tokens == 0
    assert language_model.score_texts(docs.limit(0), docs["doc_id"] > 5, VOCABULARY).collect() == []
