"""Mentions of watchlist entities in article text.

A term (entity name or alias) matches a text when, both lower-cased, it occurs with no
letter or digit right before or after it. Such an occurrence always contains the term's
first word (its first run of letters and digits) as a whole word of the text, so
candidates come from an equi-join of text words with term first words; each candidate is
then confirmed with a boundary-anchored regex on its own text. A term without any letter or
digit (such as "$$") joins by its first character instead, which the text must hold as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdesk.functions.text import WORD_PATTERN, strip_ws


def _quote(term: Column) -> Column:
    """Regex literal of a term: \\Q...\\E with any \\E inside escaped."""
    return F.concat(F.lit("\\Q"), F.replace(term, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))


def terms(watchlist: DataFrame) -> DataFrame:
    """(entity_id, entity_name, term_pos, term, part) for active entities: name first, then aliases.

    part is what a text must contain to mention the term: its first word, or its first
    character when it has no word.
    """
    names = F.concat(F.array(F.col("entity_name")), F.coalesce(F.col("aliases"), F.array().cast("array<string>")))
    t = watchlist.filter(F.col("active")).select("entity_id", "entity_name", F.posexplode(names).alias("term_pos", "raw"))
    t = t.select("entity_id", "entity_name", "term_pos", strip_ws(F.col("raw")).alias("term")).filter(
        F.col("term").isNotNull() & (F.col("term") != "")
    )
    word = F.regexp_extract(F.lower("term"), WORD_PATTERN, 0)
    return t.withColumn("part", F.when(word != "", word).otherwise(F.substring(F.lower("term"), 1, 1)))


def _parts(text: Column) -> Column:
    """Lower-cased words of a text, and every character that is neither letter, digit nor white space."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN + r"|[^\p{L}\p{N}\s]"), 0)


def mentions(texts: DataFrame, watchlist: DataFrame, id_col: str = "msg_offset", text_cols=("title", "content")) -> DataFrame:
    """One row per (text id, entity) with a match, and the first matching term in term order."""
    nothing = F.array().cast("array<string>")
    parts = F.array_distinct(F.flatten(F.array(*[F.coalesce(_parts(F.col(c)), nothing) for c in text_cols])))
    cand = texts.select(id_col, F.explode(parts).alias("part")).join(terms(watchlist), "part").select(id_col, "entity_id", "entity_name", "term_pos", "term")
    pattern = F.concat(F.lit("(?<![\\p{L}\\p{N}])"), _quote(F.lower("term")), F.lit("(?![\\p{L}\\p{N}])"))
    hit = None
    for c in text_cols:
        h = F.coalesce(F.regexp_like(F.lower(F.col(c)), pattern), F.lit(False))
        hit = h if hit is None else hit | h
    confirmed = cand.join(texts.select(id_col, *text_cols), id_col).filter(hit)
    return (
        confirmed.groupBy(id_col, "entity_id")
        .agg(F.min(F.struct("term_pos", "term", "entity_name")).alias("m"))
        .select(id_col, "entity_id", F.col("m.entity_name").alias("entity_name"), F.col("m.term").alias("matched_term"))
    )
