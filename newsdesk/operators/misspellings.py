"""Misspelled names of watchlist entities in article text.

A term (name or alias) is compared with every run of as many words in a text, up to two
edits for long terms and one for shorter ones. Comparing all runs with all terms would be a
cross join. Instead a term that allows d edits is cut into d + 1 pieces: each edit spoils one
piece at most, so a run within d edits still holds one piece whole, at most d places from
where the term has it. Terms and distinct runs are joined by such pieces, and only the pairs
found that way have their edit distance computed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdesk.functions.text import WORD_PATTERN
from newsdesk.session import materialize

# The shortest terms, in code points, that may differ by one and by two edits.
ONE_EDIT_CHARS, TWO_EDITS_CHARS = 5, 9


def words(text: Column) -> Column:
    """Lower-cased words of a text in order; none for null."""
    found = F.regexp_extract_all(text, F.lit(f"({WORD_PATTERN})"), F.lit(1))
    # Words are cut out before lower-casing, which can turn one letter into a letter and a mark.
    return F.when(F.size(found) > 0, F.split(F.lower(F.array_join(found, " ")), " ")).otherwise(F.array().cast("array<string>"))


def edits_allowed(length: Column) -> Column:
    return F.when(length >= TWO_EDITS_CHARS, 2).when(length >= ONE_EDIT_CHARS, 1).otherwise(0)


def terms(watchlist: DataFrame) -> DataFrame:
    """(entity_id, term, n_words, length, edits) of active entities; terms without a word are left out."""
    names = F.concat(F.array("entity_name"), F.coalesce("aliases", F.array().cast("array<string>")))
    found = watchlist.filter("active").select("entity_id", F.explode(names).alias("name")).select("entity_id", words(F.col("name")).alias("words"))
    found = found.filter(F.size("words") > 0).select("entity_id", F.array_join("words", " ").alias("term"), F.size("words").alias("n_words")).distinct()
    return found.withColumn("length", F.char_length("term")).withColumn("edits", edits_allowed(F.col("length")))


def _pieces(sized: DataFrame) -> DataFrame:
    """Add piece, its number, and where it begins and how long it is, for rows with length and edits."""
    cut = sized.withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("edits"))))
    return cut.selectExpr(
        "*", "piece * length div (edits + 1) as begin", "(piece + 1) * length div (edits + 1) - piece * length div (edits + 1) as size"
    )


def _runs(texts: DataFrame, text_cols, sizes: dict[int, tuple[int, int]], *keep: str) -> DataFrame:
    """(keep, n_words, run) of every run of words whose number and length a term can match."""

    def runs(c: str, n: int) -> Column:
        begins = F.sequence(F.lit(1), F.size(c) - (n - 1))
        joined = F.col(c) if n == 1 else F.transform(begins, lambda i: F.array_join(F.slice(c, i, n), " "))
        return F.when(F.size(c) >= n, joined).otherwise(F.array().cast("array<string>"))

    # Words are stored as columns of their own first, so each text is cut once.
    cut = texts.select(*keep, *[words(F.col(c)).alias(c) for c in text_cols])
    by_size = [F.struct(F.lit(n).alias("n_words"), F.array_distinct(F.concat(*[runs(c, n) for c in text_cols])).alias("runs")) for n in sizes]
    found = cut.select(*keep, F.inline(F.array(*by_size))).select(*keep, "n_words", F.explode("runs").alias("run"))
    fits = F.lit(False)
    for n, (shortest, longest) in sizes.items():
        fits = fits | ((F.col("n_words") == n) & F.char_length("run").between(shortest, longest))
    return found.filter(fits)


def similar_runs(runs: DataFrame, known: DataFrame) -> DataFrame:
    """(n_words, run, entity_id, distance) of distinct runs within the edits that a term allows."""
    index = _pieces(known).selectExpr("n_words", "length", "piece", "substring(term, begin + 1, size) as part", "entity_id", "term", "edits")
    # Where a run of some length may hold a piece: one row per length, piece and shift, whatever the number of terms.
    places = _pieces(known.select("n_words", "length", "edits").distinct())
    places = places.withColumn("run_length", F.explode(F.sequence(F.col("length") - F.col("edits"), F.col("length") + F.col("edits"))))
    places = places.withColumn("at", F.explode(F.sequence(F.col("begin") - F.col("edits"), F.col("begin") + F.col("edits"))))
    places = places.filter("at >= 0 and at + size <= run_length").select("n_words", "length", "piece", "run_length", "at", "size")
    probes = runs.withColumn("run_length", F.char_length("run")).join(places, ["n_words", "run_length"])
    probes = probes.selectExpr("n_words", "length", "piece", "substring(run, at + 1, size) as part", "run")
    pairs = probes.join(index, ["n_words", "length", "piece", "part"])
    near = pairs.withColumn("distance", F.levenshtein("run", "term")).filter("distance <= edits")
    return near.groupBy("n_words", "run", "entity_id").agg(F.min("distance").alias("distance"))


def misspelled_mentions(texts: DataFrame, watchlist: DataFrame, id_col: str = "msg_offset", text_cols=("title", "content")) -> DataFrame:
    """(id, entity_id, distance, found): texts that name an entity only with one or two edits, and the closest run of words.

    Texts that also hold one of the entity's terms unchanged are left out.
    """
    known = materialize(terms(watchlist), "watchlist_terms")
    # One row per number of words that a term has.
    reach = known.groupBy("n_words").agg(F.min(F.col("length") - F.col("edits")), F.max(F.col("length") + F.col("edits")))
    sizes = {n: (shortest, longest) for n, shortest, longest in reach.collect()}
    if not sizes:
        return texts.select(id_col).limit(0).selectExpr(id_col, "cast(null as bigint) as entity_id", "0 as distance", "'' as found")
    # Most runs occur in many texts; each is compared once.
    near = materialize(similar_runs(_runs(texts, text_cols, sizes).distinct(), known), "similar_runs")
    best = _runs(texts, text_cols, sizes, id_col).join(near, ["n_words", "run"]).groupBy(id_col, "entity_id").agg(F.min(F.struct("distance", "run")).alias("best"))
    return best.select(id_col, "entity_id", F.col("best.distance").alias("distance"), F.col("best.run").alias("found")).filter("distance > 0")
