"""Byte-level BPE: texts to token ids and back, with the offsets of every token.

The vocabulary is a rank file: one token per line, base64 bytes and rank. Byte-level BPE
works on characters that stand for bytes, so each of the 256 bytes is given a printable
character; the tokenizers library then applies the merges, lowest rank first, inside each
match of the split pattern. Decoding turns tokens back into bytes, not characters: a
character that was split between tokens is whole again once their bytes are joined.

Ids are stored packed, as little-endian unsigned 32-bit integers: the form in which
training jobs map token files into memory, and a quarter of the size of array rows.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsdesk.llm.byte_arrays import Texts, small_batches
from newsdesk.llm.columns import ddl, read_columns

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_ranks() -> str:
    """The rank file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def byte_characters() -> list[str]:
    """A printable character for each byte: itself where it prints, else the next from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


@lru_cache(maxsize=2)
def token_bytes(ranks_path: str) -> list[bytes]:
    """The bytes of every token, by rank."""
    with open(ranks_path, "rb") as f:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, f)}
    return [ranked.get(i, b"") for i in range(max(ranked) + 1)]


@lru_cache(maxsize=2)
def tokenizer(ranks_path: str):
    """A tokenizers BPE model that merges like the ranks: any two tokens whose joined bytes are a token."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks are the parallelism
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    chars = byte_characters()
    vocab = {"".join(chars[b] for b in t): i for i, t in enumerate(token_bytes(ranks_path)) if t}
    merges = []
    for token in vocab:  # in order of rank
        parts = [(token[:i], token[i:]) for i in range(1, len(token))]
        merges += sorted((p for p in parts if p[0] in vocab and p[1] in vocab), key=lambda p: (vocab[p[0]], vocab[p[1]]))
    model = Tokenizer(models.BPE(vocab=vocab, merges=merges, ignore_merges=True))
    split = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
    model.pre_tokenizer = pre_tokenizers.Sequence([split, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return model


class PieceEncoder:
    """Packed ids of texts, encoding each distinct piece once.

    Texts are cut before every space that a non-space character follows. No match of the
    split pattern crosses such a place, so the pieces' ids joined are the text's ids. The
    pieces seen so far are kept for the next texts, up to PIECES_KEPT of them.
    """

    PIECES_KEPT = 150_000
    PIECES_AT_ONCE = 2_000  # the model's own results take far more memory than the ids
    _cut = re.compile(r" (?=\S)")

    def __init__(self, ranks_path: str):
        self.model = tokenizer(ranks_path)
        self.known: dict[str, bytes] = {}

    def _encoded(self, pieces: list[str]) -> list[bytes]:
        out = []
        for i in range(0, len(pieces), self.PIECES_AT_ONCE):
            some = pieces[i : i + self.PIECES_AT_ONCE]
            found = self.model.encode(some, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found.ids, "<u4").tobytes()
            cuts = np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(some) + 1)) * 4
            out += [ids[a:b] for a, b in zip(cuts.tolist(), cuts[1:].tolist())]
        return out

    def __call__(self, texts: list[str]) -> list[bytes]:
        cut = [self._cut.split(t) for t in texts]
        heads = self._encoded([pieces.pop(0) for pieces in cut])
        if len(self.known) > self.PIECES_KEPT:
            self.known.clear()
        new = list(set().union(*cut).difference(self.known))
        self.known.update(zip(new, self._encoded([" " + piece for piece in new])))
        return [head + b"".join([self.known[p] for p in pieces]) for head, pieces in zip(heads, cut)]


@lru_cache(maxsize=2)
def encoder(ranks_path: str) -> PieceEncoder:
    """The process's encoder for a rank file, shared by the tasks that run in it one after the other."""
    return PieceEncoder(ranks_path)


def encode(
    docs: DataFrame, text: str = "text", ids: str = "token_ids", starts: str = "token_starts", ranks_path: str | None = None
) -> DataFrame:
    """Add the packed token ids of each text and the packed character position where each token starts.

    A token that starts inside a character has that character's position, so a split
    character shows as a repeated position. A null or empty text has no tokens. Columns of
    these two names are replaced; all others are kept.
    """
    path = ranks_path or default_ranks()
    kept = docs.drop(ids, starts)

    def run(batches):
        lengths = np.array([len(t) for t in token_bytes(path)])
        for batch in small_batches(batches, text):
            column = batch.column(text)
            packed = encoder(path)(pc.fill_null(column, "").to_pylist())
            flat = np.frombuffer(b"".join(packed), "<u4")
            counts = np.array([len(x) // 4 for x in packed], np.int64)
            texts = Texts(column)
            # Number of the character that holds each byte, within the whole batch.
            characters = np.cumsum((texts.data & 0xC0) != 0x80)
            first = characters[np.cumsum(lengths[flat]) - lengths[flat]] if len(flat) else characters
            before = np.concatenate([[0], characters])[texts.bounds[:-1]]
            at = (first - 1 - np.repeat(before, counts)).astype("<u4").tobytes()
            cuts = np.concatenate([[0], np.cumsum(counts)]).tolist()
            positions = [at[4 * a : 4 * b] for a, b in zip(cuts, cuts[1:])]
            new = [pa.array(packed, pa.binary()), pa.array(positions, pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, ids, starts])

    return kept.mapInArrow(run, ddl(kept, f"`{ids}` binary", f"`{starts}` binary"))


def decode(tokens: DataFrame, ids: str = "token_ids", decoded: str = "decoded", ranks_path: str | None = None) -> DataFrame:
    """Add the bytes that packed token ids stand for; null ids give no bytes.

    Cast the bytes to a string to get the text. An id outside the vocabulary fails the job.
    """
    path = ranks_path or default_ranks()

    def joined(column: pa.Array) -> pa.Array:
        table = token_bytes(path)
        packed = (x.as_buffer() if x.is_valid else b"" for x in column)
        return pa.array([b"".join([table[i] for i in np.frombuffer(x, "<u4").tolist()]) for x in packed], pa.binary())

    return tokens.withColumn(decoded, F.arrow_udf(joined, T.BinaryType())(ids))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; a row per document holds the digests of its ids and decoded bytes."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    coded = decode(encode(docs).drop("text"))
    return coded.select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
