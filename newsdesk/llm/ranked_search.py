"""Rank documents for many queries by their best terms, reading impact lists only as far as needed.

Every query term has a list of the documents that hold it, by falling impact: what the term
adds to a document's score. The Best Position Algorithm reads the lists of a query side by
side. A document met in one list is looked up in the others at once, and its places there
count as seen. A list's best position is the end of its unbroken run of seen places, often
further on than the last place read. No document not seen yet can score more than the
impacts at the best positions summed; once that sum is below the k-th best score found, the
rest of the lists stays unread.

Documents are dealt into shards with lists of their own, small enough for a task's memory,
and each shard's best documents meet in a final ranking. Terms meet by 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.llm.byte_arrays import Texts, small_batches
from newsdesk.llm.columns import partitions_for, read_columns, small_side
from newsdesk.operators.topk import top_k_per_group
from newsdesk.session import materialize

SHARD_POSTINGS = 1_000_000
ITEMS_AT_ONCE = 2_000  # queries that a shard's task answers
FIRST_STEP = 64  # places read in each list in the first round; doubles every round
_TERM = np.arange(256) > 127
_TERM[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
LENGTH = 0  # stands in place of a term hash in the row that gives a text's length


def text_terms(rows: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by n, its number of terms, and terms, the distinct ones with their occurrences.

    Terms are runs of letters and digits, and of all characters beyond ASCII, A-Z
    lower-cased. The first entry of `terms` is (LENGTH, n); a text without terms has none.
    """
    others = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != text]

    def run(batches):
        for batch in small_batches(batches, text):
            texts = Texts(batch.column(text))
            starts, ends, owner = texts.runs(_TERM[texts.data])
            term = texts.hashes(starts, ends, fold_case=True).view(np.int64)
            order = np.lexsort((term, owner))
            term, owner = term[order], owner[order]
            new = np.flatnonzero(np.concatenate([[True], (term[1:] != term[:-1]) | (owner[1:] != owner[:-1])])[: len(term)])
            n = np.bincount(owner, minlength=len(texts))
            full = np.flatnonzero(n)
            firsts = np.searchsorted(owner[new], full)
            columns = np.insert(term[new], firsts, LENGTH), np.insert(np.diff(np.append(new, len(term))), firsts, n[full])
            cuts = np.concatenate([[0], np.cumsum(np.bincount(owner[new], minlength=len(texts)) + (n > 0))]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(cuts), pa.StructArray.from_arrays([*map(pa.array, columns)], names=["term", "tf"]))
            rest = batch.drop_columns([text])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(n), lists], [*rest.schema.names, "n", "terms"])

    return rows.mapInArrow(run, ", ".join([*others, "n bigint", "terms array<struct<term:bigint,tf:bigint>>"]))


def with_impacts(postings: DataFrame) -> DataFrame:
    """(row, doc, term, impact) of the stored (row, doc, n, term, tf) rows; those that add nothing are left out."""
    documents, words = postings.filter(F.col("term") == LENGTH).agg(F.count(F.lit(1)), F.coalesce(F.sum("tf"), F.lit(0))).first()
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2 * F.count(F.lit(1)) + 1))).cast("long").alias("weight")
    terms = postings.filter(F.col("term") != LENGTH)
    weighed = terms.join(small_side(materialize(terms.groupBy("term").agg(weight), "term_weights")), "term")
    # A decimal, as the product can pass 64 bits in a large corpus.
    length = F.expr(f"10 + ((cast(90 * n as decimal(38, 0)) * {documents}) div {max(words, 1)})")
    share = F.expr("(1000000000 * tf) div (1000 * tf + 8 * m)")
    scored = weighed.withColumn("m", length.cast("long")).select("row", "doc", "term", (F.col("weight") * share).alias("impact"))
    return scored.filter("impact > 0")


class ImpactLists:
    """The impact lists of one shard; documents and terms are numbered from 0."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, n_terms: int, n_docs: int):
        order = np.lexsort((doc, -impact, term))
        self.term, self.doc, self.impact = term[order], doc[order], impact[order]
        self.starts = np.searchsorted(self.term, np.arange(n_terms + 1))
        self.places = np.argsort(self.doc, kind="stable")  # of each document, in all lists
        self.doc_starts = np.searchsorted(self.doc[self.places], np.arange(n_docs + 1))
        self.unseen = np.ones(len(order) + 1, bool)
        self.n_terms, self.n_docs = n_terms, n_docs

    def best(self, terms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the k highest sums of impacts over the terms; on equal scores the lower numbers."""
        asked = np.zeros(self.n_terms, bool)
        asked[terms] = True
        met = np.zeros(self.n_docs, bool)
        ends = self.starts[terms + 1]
        position = self.starts[terms].copy()  # the first unseen place of each list
        docs, scores, touched, step = np.zeros(0, np.int64), np.zeros(0, np.int64), [], FIRST_STEP
        while (position < ends).any():
            read = [self.doc[a : min(a + step, b)] for a, b in zip(position, ends)]
            new = np.unique(np.concatenate(read))
            new = new[~met[new]]
            met[new] = True
            n = self.doc_starts[new + 1] - self.doc_starts[new]
            place = self.places[np.arange(n.sum()) + np.repeat(self.doc_starts[new] - (np.cumsum(n) - n), n)]
            counts = asked[self.term[place]]
            place, owner = place[counts], np.repeat(np.arange(len(new)), n)[counts]
            self.unseen[place] = False
            touched.append(place)
            found = np.zeros(len(new), np.int64)
            np.add.at(found, owner, self.impact[place])
            docs, scores = np.concatenate([docs, new]), np.concatenate([scores, found])
            top = np.lexsort((docs, -scores))[:k]
            docs, scores = docs[top], scores[top]
            for i, (a, b) in enumerate(zip(position, ends)):
                rest = self.unseen[a:b]
                gap = int(rest.argmax()) if len(rest) else 0
                position[i] = a + gap if len(rest) and rest[gap] else b
            # At the best positions; a list that is seen to its end has nothing left to add.
            most_left = self.impact[position[position < ends] - 1].sum()
            if len(docs) == k and most_left < scores[-1]:
                break
            step *= 2
        for place in touched:
            self.unseen[place] = True
        return docs, scores


def _answers(k: int):
    """Function that answers a block of queries from the postings of a shard."""

    def run(postings: pa.Table, asked: pa.Table) -> pa.Table:
        postings = postings.sort_by([("doc", "ascending"), ("row", "ascending")])
        rows = postings.column("row").to_numpy()
        new = np.concatenate([[True], rows[1:] != rows[:-1]])[: len(rows)]
        doc, first = np.cumsum(new) - 1, np.flatnonzero(new)
        names, term = np.unique(postings.column("term").to_numpy(), return_inverse=True)
        lists = ImpactLists(term, doc, postings.column("impact").to_numpy(), len(names), len(first))
        asked = asked.filter(pc.is_in(asked.column("term"), pa.array(names)))
        items = asked.column("item").combine_chunks().dictionary_encode("encode")
        item, wanted = items.indices.to_numpy(), np.searchsorted(names, asked.column("term").to_numpy())
        found = [lists.best(wanted[item == i], k) for i in range(len(items.dictionary))]
        docs, scores = [np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 2
        of_item = items.dictionary.take(pa.array(np.repeat(np.arange(len(found)), [len(d) for d, _ in found])))
        best = postings.take(pa.array(first[docs]))
        return pa.table({"item": of_item, "row": best.column("row"), "doc": best.column("doc"), "score": pa.array(scores)})

    return run


def search(
    docs: DataFrame, items: DataFrame, doc: str = "doc_id", item: str = "item_id", text: str = "text", k: int = 10
) -> DataFrame:
    """(item, rank, doc, score) of the k best documents of each item, equal scores by ascending doc.

    An item's terms count once each; rows that repeat an item are one item with the terms of
    all. Documents that score 0 are left out, and so are items without any other document.
    A null or empty text has no terms. Rows that repeat a document's id are ranked each.
    Of either table only the id and the text are read.
    """
    wanted = text_terms(items.select(F.col(item).alias("item"), F.col(text).alias("text")))
    wanted = wanted.select("item", F.inline("terms")).filter(F.col("term") != LENGTH).select("item", "term").distinct()
    wanted = materialize(wanted, "item_terms")
    terms = materialize(wanted.select("term").union(docs.sparkSession.range(1).select(F.lit(LENGTH).cast("long"))).distinct(), "terms")
    worded = text_terms(docs.select(F.col(doc).alias("doc"), F.col(text).alias("text")))
    worded = worded.withColumn("row", F.monotonically_increasing_id())
    postings = worded.select("row", "doc", "n", F.inline("terms")).join(small_side(terms), "term")
    impacts = materialize(with_impacts(materialize(postings, "postings")), "impacts")

    shards = partitions_for(impacts.count(), SHARD_POSTINGS)
    blocks = partitions_for(wanted.select("item").distinct().count(), ITEMS_AT_ONCE)

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    dealt = impacts.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")).withColumn("block", every(blocks))
    asked = wanted.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("int")).withColumn("shard", every(shards))
    of, to = dict(impacts.dtypes)["doc"], dict(wanted.dtypes)["item"]
    best = dealt.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(
        _answers(k), f"item {to}, row bigint, doc {of}, score bigint"
    )
    order = [F.desc("score"), F.asc_nulls_last("doc"), F.asc("row")]
    ranked = top_k_per_group(best, ["item"], order, k, salt_on="row")
    return ranked.select(F.col("item").alias(item), "rank", F.col("doc").alias(doc), "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents nearest to each benchmark item by its terms, to see what a corpus gives away."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    return search(docs, read_columns(spark, tables_dir, "benchmark", "item_id", "text"))
