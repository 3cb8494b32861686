"""Align the tokens of two tokenizers by the bytes they cover, and count which ids stand for the same bytes.

Two tokenizers cut a text at different places. Where tokens of both end at the same byte,
the text falls into groups; inside a group the tokens of one side stand for those of the
other. Groups come from interval coalescing: all tokens of both sides are sorted by start,
the running maximum of their ends is kept, and a group breaks where a start reaches it.

Both tokenizers always end a token before a single space that stands between two other
characters. Texts are cut there, and each distinct piece is tokenized and aligned once.
Over a corpus, the ids that are linked in many documents are the likeliest translations of
each other, which is what moves embeddings or distilled scores from one vocabulary to another.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.llm.byte_arrays import small_batches
from newsdesk.llm.columns import ddl, read_columns, small_side
from newsdesk.llm.tokens import byte_characters
from newsdesk.session import materialize

ADDED = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, links array<struct<a:int,b:int,n:int>>"
ID_BITS = 22  # of a token id, when a text's number and two ids share 64 bits


def coalesce(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number of the group of each interval: a group ends where the next start reaches all ends so far."""
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    new = np.concatenate([[0], starts[order[1:]] >= reached[:-1]]) if len(order) else order
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(new)
    return groups


class ByteLevelModel:
    """Ids of a byte-level tokenizers file; special tokens in a text are plain text."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks are the parallelism
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.model.encode_special_tokens = True
        byte_of = {c: i for i, c in enumerate(byte_characters())}
        vocabulary = self.model.get_vocab(with_added_tokens=False)
        self.token_bytes = [b""] * (1 + max(vocabulary.values()))
        for token, i in vocabulary.items():
            self.token_bytes[i] = bytes(byte_of[c] for c in token if c in byte_of)

    def __call__(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and how many each piece has."""
        found = self.model.encode(pieces, is_pretokenized=True, add_special_tokens=False)
        return np.array(found.ids, np.int64), np.bincount(np.array(found.word_ids, np.int64), minlength=len(pieces))


class SentencePieceModel:
    """Ids of a sentencepiece file for pieces that start with the space that the model adds itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.token_bytes = []
        for i in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(i)
            byte = self.model.is_byte(i)
            self.token_bytes.append(bytes([int(piece[3:-1], 16)]) if byte else piece.replace("▁", " ").encode())

    def __call__(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and how many each piece has."""
        found = self.model.encode([p[1:] for p in pieces], num_threads=1)
        return np.array(list(chain.from_iterable(found)), np.int64), np.array(list(map(len, found)))


class Aligner:
    """Alignments of texts, made from those of their distinct pieces.

    The pieces seen so far are kept for the next texts, up to PIECES_KEPT of them.
    """

    PIECES_KEPT = 250_000
    PIECES_AT_ONCE = 2_000
    _cut = re.compile(r"(?<=[^ ]) (?=\S)")

    def __init__(self, a_path: str, b_path: str):
        self.a, self.b = ByteLevelModel(a_path), SentencePieceModel(b_path)
        self.lengths = [np.array([len(t) for t in m.token_bytes], np.int64) for m in (self.a, self.b)]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str | None] = []  # None where the tokens' bytes are not the piece's
        self.counts = np.zeros((0, 4), np.int64)  # tokens of a, of b, groups, links
        self.first = np.zeros(1, np.int64)  # where a piece's links start
        self.links, self.times = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self, pieces: list[str]) -> None:
        """Tokenize and align pieces, each of which starts with a space."""
        found, good = [self.a(pieces), self.b(pieces)], np.ones(len(pieces), bool)
        for model, (ids, n) in zip((self.a, self.b), found):
            table = model.token_bytes
            if b"".join([table[i] for i in ids.tolist()]) != "".join(pieces).encode():
                cuts = np.concatenate([[0], np.cumsum(n)]).tolist()
                good &= [b"".join([table[i] for i in ids[x:y]]) == p.encode() for p, x, y in zip(pieces, cuts, cuts[1:])]
        ids, owners, ends = [], [], []
        for (side, n), lengths in zip(found, self.lengths):
            owner = np.repeat(np.arange(len(pieces)), n)
            owners.append(owner[good[owner]])
            ids.append(side[good[owner]])
            ends.append(np.cumsum(lengths[ids[-1]]))  # the good pieces, laid end to end
        starts = [end - lengths[i] for end, lengths, i in zip(ends, self.lengths, ids)]
        group = coalesce(np.concatenate(starts), np.concatenate(ends))
        group_a, group_b = np.split(group, [len(ids[0])])
        n_groups = int(group.max()) + 1 if len(group) else 0
        owner = np.zeros(n_groups, np.int64)
        owner[group_a] = owners[0]

        # Pairs of distinct ids of a group, with the number of places they stand for.
        each = [np.unique(g << ID_BITS | i, return_counts=True) for g, i in ((group_a, ids[0]), (group_b, ids[1]))]
        (a, times_a), (b, times_b) = each
        n_b = np.bincount(b >> ID_BITS, minlength=n_groups)
        partners = n_b[a >> ID_BITS]
        left = np.repeat(np.arange(len(a)), partners)
        right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners)
        right += (np.cumsum(n_b) - n_b)[a[left] >> ID_BITS]
        mask = (1 << ID_BITS) - 1
        links, times = (a[left] & mask) << ID_BITS | b[right] & mask, times_a[left] * times_b[right]
        linked = owner[a[left] >> ID_BITS]

        sides = []
        for g, i in ((group_a, ids[0]), (group_b, ids[1])):
            names, cuts = list(map(str, i.tolist())), np.searchsorted(g, np.arange(n_groups + 1)).tolist()
            sides.append([",".join(names[x:y]) for x, y in zip(cuts, cuts[1:])])
        texts = [f"{x}|{y}" for x, y in zip(*sides)]
        cuts = np.searchsorted(owner, np.arange(len(pieces) + 1)).tolist()
        self.groups += [";".join(texts[x:y]) if ok else None for x, y, ok in zip(cuts, cuts[1:], good)]
        counts = [np.bincount(x, minlength=len(pieces)) for x in (*owners, owner)]
        counts.append(np.bincount(linked, times, len(pieces)).astype(np.int64))
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.counts = np.concatenate([self.counts, np.stack(counts, 1)])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(np.bincount(linked, minlength=len(pieces)))])
        self.links, self.times = np.concatenate([self.links, links]), np.concatenate([self.times, times])

    def __call__(self, texts: list[str]) -> list[pa.Array]:
        """The ADDED columns of texts; one that is empty or whose bytes the tokens do not give back has zeros."""
        cut = [self._cut.split(" " + t) if t else [] for t in texts]
        for pieces in cut:
            pieces[1:] = [" " + p for p in pieces[1:]]
        if len(self.known) > self.PIECES_KEPT:
            self.forget()
        new = list(set().union(*cut).difference(self.known))
        for i in range(0, len(new), self.PIECES_AT_ONCE):
            self.learn(new[i : i + self.PIECES_AT_ONCE])
        places = [[self.known[p] for p in pieces] for pieces in cut]
        groups = [[self.groups[i] for i in own] for own in places]
        bad = {t for t, own in enumerate(groups) if None in own}
        groups = ["" if t in bad else ";".join(own) for t, own in enumerate(groups)]
        places = [[] if t in bad else own for t, own in enumerate(places)]

        at = np.array([i for own in places for i in own], np.int64)
        text = np.repeat(np.arange(len(texts)), [len(own) for own in places])
        sums = np.zeros((len(texts), 4), np.int64)
        np.add.at(sums, text, self.counts[at])
        n = (self.first[1:] - self.first[:-1])[at]
        every = np.arange(n.sum()) + np.repeat(self.first[at] - (np.cumsum(n) - n), n)
        # One row per text and pair of ids.
        order = np.lexsort((self.links[every], np.repeat(text, n)))
        link, text, times = self.links[every][order], np.repeat(text, n)[order], self.times[every][order]
        new = np.flatnonzero(np.concatenate([[True], (link[1:] != link[:-1]) | (text[1:] != text[:-1])])[: len(link)])
        times = np.add.reduceat(times, new) if len(new) else times
        fields = [pa.array(x.astype(np.int32)) for x in (link[new] >> ID_BITS, link[new] & ((1 << ID_BITS) - 1), times)]
        cuts = pa.array(np.searchsorted(text[new], np.arange(len(texts) + 1)).astype(np.int32))
        links = pa.ListArray.from_arrays(cuts, pa.StructArray.from_arrays(fields, names=["a", "b", "n"]))
        return [*(pa.array(x) for x in sums.T), pa.array(groups, pa.string()), links]


@lru_cache(maxsize=1)
def aligner(a_path: str, b_path: str) -> Aligner:
    """The process's aligner, shared by the tasks that run in it one after the other."""
    return Aligner(a_path, b_path)


def align(docs: DataFrame, a_path: str, b_path: str, text: str = "text") -> DataFrame:
    """Replace each text by the alignment of its tokens.

    a_path: a byte-level tokenizers file, given the text after a space; b_path: a
    sentencepiece file, which adds that space itself. Added columns: the numbers of tokens,
    groups and links (pairs of an A and a B token of one group); groups, the ids in order as
    `a1,a2|b1;a3|b2,b3`; links, the distinct id pairs with the number n of links of each.
    A null or empty text has no tokens, nor has one that either model does not give back
    byte by byte, as where it holds U+2581. Columns of the added names are replaced.
    """
    added = [f.split()[0] for f in ADDED.split(", ")]
    kept = docs.drop(*[c for c in added if c != text])

    def run(batches):
        for batch in small_batches(batches, text):
            columns = aligner(a_path, b_path)(pc.fill_null(batch.column(text), "").to_pylist())
            others = batch.drop_columns([text])
            yield pa.RecordBatch.from_arrays([*others.columns, *columns], [*others.schema.names, *added])

    return kept.mapInArrow(run, ddl(kept.drop(text), ADDED))


def count_links(aligned: DataFrame) -> DataFrame:
    """(a, b, documents, best) per pair of ids that some document links: best where no other b is linked to a in more documents."""
    pairs = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("documents"))
    pairs = materialize(pairs, "linked_ids")
    most = pairs.groupBy("a").agg(F.max("documents").alias("most"))
    return materialize(pairs.join(most, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("best")), "linked_ids")


def rate_links(aligned: DataFrame) -> DataFrame:
    """Replace the links of each aligned text by what the whole table says of them.

    n_best: its links to a B id that no other exceeds in documents for that A id; count_sum:
    the documents of its links' id pairs, summed.
    """
    rows = materialize(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    links = rows.select("_row", F.inline("links")).join(small_side(count_links(rows)), ["a", "b"])
    rated = links.groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("documents")).alias("count_sum")
    )
    joined = rows.drop("links", "n_best", "count_sum").join(rated, "_row", "left").drop("_row")
    return joined.fillna(0, ["n_best", "count_sum"])


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the tokens of two vocabularies in every document and rate the links over all of them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    models = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    aligned = align(read_columns(spark, tables_dir, "documents", "doc_id", "text"), *models)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return rate_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
