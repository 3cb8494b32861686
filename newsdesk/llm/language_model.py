"""Score texts by a language model over words that falls back on the pieces words are made of.

The model learns from a marked part of the documents. A word's probability sums over a
lattice of segmentations: the whole word is one arc, if the training texts have it, and the
pieces of an existing subword vocabulary are the others, down to single bytes. So no word
is impossible, and a new word made of usual parts is likelier than noise. All probabilities
of words and of a text's end add up to 1.

1. All distinct words are counted, in the training texts and in all.
2. Expected piece counts over the distinct training words give the pieces' probabilities,
   from the order of the vocabulary as a start.
3. Each distinct word goes through the forward recursion once, however often it occurs.
4. Texts add up the scores of their words. Each task holds the most frequent words, at most
   FREQUENT_WORDS of them; the others meet their scores in a shuffled join.

Words meet by 64-bit hashes, which tell them apart but for about n * n / 2**65 pairs among n
distinct words.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.llm.byte_arrays import Texts, small_batches
from newsdesk.llm.columns import ddl, read_columns
from newsdesk.llm.lattice import Lattices, Pieces
from newsdesk.session import materialize

FREQUENT_WORDS = 500_000
ROUNDS = 2  # of estimating the pieces' probabilities
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
SCORED = "n_tokens bigint, n_known bigint, base_score double, score double"


def vocabulary_pieces(path: str) -> list[bytes]:
    """The distinct pieces of a sentencepiece file that can stand in ` word`, most useful first, and all single bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    usable = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    ordered = sorted(usable, key=model.get_score, reverse=True)
    pieces = [model.id_to_piece(i).replace("▁", " ").encode() for i in ordered]
    return list(dict.fromkeys([*(p for p in pieces if p and b" " not in p[1:]), *(bytes([b]) for b in range(256))]))


def _written(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte ranges as binary values, A-Z lower-cased, each after a space."""
    bounds = np.concatenate([[0], np.cumsum(ends - starts + 1)])
    data = np.full(bounds[-1], 32, np.uint8)
    lengths = ends - starts
    inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    data[np.repeat(bounds[:-1] + 1, lengths) + inside] = _LOWER[texts.data[np.repeat(starts, lengths) + inside]]
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])


def count_words(docs: DataFrame, training: str, text: str) -> DataFrame:
    """(word, times, learned) per distinct word: its occurrences in all texts, and in those where training is true."""

    def run(batches):
        for batch in small_batches(batches, text):
            texts = Texts(batch.column(text))
            starts, ends, owner = texts.words()
            learn = batch.column(training).to_numpy(zero_copy_only=False).astype(bool)[owner]
            _, first, word = np.unique(texts.hashes(starts, ends, fold_case=True), return_index=True, return_inverse=True)
            counts = [pa.array(np.bincount(x, minlength=len(first))) for x in (word, word[learn])]
            yield pa.RecordBatch.from_arrays([_written(texts, starts[first], ends[first]), *counts], ["word", "times", "learned"])

    counted = docs.select(training, text).mapInArrow(run, "word binary, times bigint, learned bigint")
    return counted.groupBy("word").agg(F.sum("times").alias("times"), F.sum("learned").alias("learned"))


class PieceScores:
    """Log-probabilities of pieces, of those that open a word and of those that go on or stop it."""

    def __init__(self, pieces: list[bytes], counts: np.ndarray, words: float):
        opens = np.array([p[:1] == b" " for p in pieces])
        counts = counts + 0.1
        going_on = counts[~opens].sum() + words
        self.logs = np.log(counts / np.where(opens, counts[opens].sum(), going_on))
        self.stop = math.log(words / going_on)


def learn_pieces(words: DataFrame, pieces: list[bytes], rounds: int = ROUNDS) -> PieceScores:
    """Fit the pieces' probabilities to the distinct words that training texts have.

    What reaches the driver is one number per piece of the vocabulary.
    """
    n_words = words.filter("learned > 0").count()
    start = 1 / np.arange(10.0, 10 + len(pieces))
    scores = PieceScores(pieces, start / start.sum() * 3 * (n_words + 1), n_words + 1)
    for _ in range(rounds if n_words else 0):
        logs = scores.logs

        def run(batches):
            found, total = Pieces(pieces), np.zeros(len(pieces))
            for batch in small_batches(batches, "word"):
                total += Lattices(found, Texts(batch.column("word")), logs).expected_counts()
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "times"])

        expected = words.filter("learned > 0").select("word").mapInArrow(run, "piece bigint, times double")
        rows = expected.groupBy("piece").agg(F.sum("times").alias("times")).toArrow()
        counts = np.zeros(len(pieces))
        counts[rows.column("piece").to_numpy()] = rows.column("times").to_numpy()
        scores = PieceScores(pieces, counts, n_words + 1)
    return scores


def score_words(words: DataFrame, pieces: list[bytes], documents: int) -> tuple[DataFrame, dict[str, float]]:
    """(word hash, times, known, base, score) for each counted word, and the same for the end of a text.

    base: log10 of the add-one estimate; score: log10 of the model's probability.
    documents: the number of training texts, each of which ends once.
    """
    seen = F.col("learned") > 0
    total, types, once, twice = words.agg(
        F.coalesce(F.sum("learned"), F.lit(0)), F.count_if(seen), F.count_if(F.col("learned") == 1), F.count_if(F.col("learned") == 2)
    ).first()
    tokens = total + documents
    discount = once / (once + 2 * twice) if once and twice else 0.5
    floor = math.log10(tokens + types + (documents > 0) + 1)
    fitted = learn_pieces(words, pieces)
    logs, stop, kept_back = fitted.logs, fitted.stop, math.log(discount * types + 1)

    def run(batches):
        found = Pieces(pieces)
        for batch in small_batches(batches, "word"):
            texts = Texts(batch.column("word"))
            spelled = Lattices(found, texts, logs).log_probabilities() + stop + kept_back
            learned = batch.column("learned").to_numpy()
            with np.errstate(divide="ignore"):
                whole = np.log(np.maximum(learned - discount, 0.0))
            score = (np.logaddexp(whole, spelled) - math.log(tokens + 2)) / math.log(10)
            columns = [texts.hashes(texts.bounds[:-1] + 1, texts.bounds[1:]).view(np.int64), learned > 0, np.log10(learned + 1.0) - floor, score]
            yield pa.RecordBatch.from_arrays(
                [batch.column("times"), *map(pa.array, columns)], ["times", "word", "known", "base", "score"]
            )

    scored = words.mapInArrow(run, "times bigint, word bigint, known boolean, base double, score double")
    end = {
        "n_known": int(documents > 0), "base_score": math.log10(documents + 1) - floor,
        "score": math.log10((documents + 1) / (tokens + 2)), "train_tokens": tokens,
    }
    return materialize(scored, "word_scores"), end


def frequent(words: DataFrame, most: int) -> DataFrame:
    """Words from a power of two of occurrences on, the smallest that leaves at most `most` of them."""
    power = F.floor(F.log2("times")).cast("int")
    classes = dict(words.groupBy(power.alias("power")).count().collect())
    low, n = 64, 0
    while low and n + classes.get(low - 1, 0) <= most:
        low -= 1
        n += classes.get(low, 0)
    return words.filter(power >= low)


def score_texts(
    docs: DataFrame, training: Column, vocabulary_path: str, text: str = "text", frequent_words: int = FREQUENT_WORDS
) -> DataFrame:
    """Replace each text by its scores under a model learned from the rows where training is true.

    Tokens are words, which anything but the space and the controls 9 to 13 makes, A-Z
    lower-cased, and one end. Added columns: n_tokens; n_known, tokens that the training
    texts have; base_score, by add-one counts; score, the model's log10 probability of the
    text; train_tokens. A null or empty text has an end only. A null mark counts as not
    training. Columns of the added names are replaced; rows that repeat are scored each.
    """
    spark = docs.sparkSession
    added = [f.split()[0] for f in SCORED.split(", ")]
    kept = docs.withColumn("_training", F.coalesce(training, F.lit(False))).drop(*[c for c in [*added, "train_tokens"] if c != text])
    words = materialize(count_words(kept, "_training", text), "word_counts")
    documents = kept.filter("_training").count()
    scored, end = score_words(words, vocabulary_pieces(vocabulary_path), documents)

    top = frequent(scored, frequent_words).select("word", "known", "base", "score").toArrow().sort_by("word")
    held = spark.sparkContext.broadcast([c.to_numpy() for c in top.columns])
    at_end = [end["n_known"], end["base_score"], end["score"]]

    def run(batches):
        known_words, *values = held.value
        for batch in small_batches(batches, text):
            texts = Texts(batch.column(text))
            starts, ends, owner = texts.words()
            word = texts.hashes(starts, ends, fold_case=True).view(np.int64)
            at = np.minimum(np.searchsorted(known_words, word), max(0, len(known_words) - 1))
            held_here = known_words[at] == word if len(known_words) else np.zeros(len(word), bool)
            at = at[held_here]
            sums = [np.bincount(owner[held_here], v[at], len(texts)) + e for v, e in zip(values, at_end)]
            n_tokens = np.bincount(owner, minlength=len(texts)) + 1
            left = np.flatnonzero(~held_here)
            order = left[np.lexsort((word[left], owner[left]))]
            new = np.flatnonzero(np.concatenate([[True], (word[order[1:]] != word[order[:-1]]) | (owner[order[1:]] != owner[order[:-1]])])[: len(order)])
            times = np.diff(np.append(new, len(order)))
            cuts = np.searchsorted(owner[order[new]], np.arange(len(texts) + 1)).astype(np.int32)
            others = pa.StructArray.from_arrays([pa.array(word[order[new]]), pa.array(times)], names=["word", "n"])
            columns = [pa.array(n_tokens), pa.array(sums[0].astype(np.int64)), *map(pa.array, sums[1:]), pa.ListArray.from_arrays(pa.array(cuts), others)]
            rest = batch.drop_columns([text])
            yield pa.RecordBatch.from_arrays([*rest.columns, *columns], [*rest.schema.names, *added, "_others"])

    kept = kept.drop("_training")
    partly = kept.mapInArrow(run, ddl(kept.drop(text), SCORED, "_others array<struct<word:bigint,n:bigint>>"))
    partly = materialize(partly.withColumn("_row", F.monotonically_increasing_id()), "partly_scored")
    others = partly.select("_row", F.inline("_others")).join(scored, "word").groupBy("_row").agg(
        F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)).alias("more_known"),
        F.sum(F.col("n") * F.col("base")).alias("more_base"),
        F.sum(F.col("n") * F.col("score")).alias("more_score"),
    )
    joined = partly.drop("_others").join(others, "_row", "left")
    for name, more in (("n_known", "more_known"), ("base_score", "more_base"), ("score", "more_score")):
        joined = joined.withColumn(name, F.col(name) + F.coalesce(more, F.lit(0)))
    return joined.withColumn("train_tokens", F.lit(end["train_tokens"]).cast("long")).drop("_row", "more_known", "more_base", "more_score")


def scored_documents(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Score all documents by what six sevenths of them, told by a checksum of their ids, teach."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text").withColumn("held_out", held_out)
    return score_texts(docs, ~F.col("held_out"), path)
