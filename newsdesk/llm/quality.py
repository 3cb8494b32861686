"""Quality rules: text statistics of whole documents and a decision list learned from labelled ones.

Statistics are computed once per text inside Arrow batches. A decision list is an ordered
list of conjunctions of thresholds on them, such as "symbols_per_word >= 0.31 and
upper_share >= 0.4". Sequential covering learns it: grow a conjunction on two thirds of the
labelled rows until it covers no good text, prune its last conditions on the other third,
keep it if it is precise there, take away the rows it covers, and go on with the rest. The
list becomes one conditional expression, which runs in generated code on any number of
rows and can be read, reviewed and edited by people.

The labelled sample is the only thing that is brought together in one place, and
sample_rows bounds it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsdesk.llm.byte_arrays import Texts, mix, small_arrays, windows
from newsdesk.llm.columns import read_columns

SAMPLE_ROWS = 20_000
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_echo_words", "n_upper", "n_marks")

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), range(65, 91))
_MARK = np.isin(np.arange(256), list(b"!?;:=~^_+@\\/{}[]"))


def _again(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the values equal to an earlier one, and of all values that occur more than once."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    return order[1:][same], np.unique(np.concatenate([order[1:][same], order[:-1][same]]))


def _count(texts: Texts) -> list[np.ndarray]:
    """The COUNTS of each text."""
    n = len(texts)

    def per_text(marked: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(marked)])
        return np.diff(total[texts.bounds])

    starts, ends, text = texts.words()
    in_word = np.zeros(len(texts.data) + 1, np.int8)
    in_word[starts] += 1
    in_word[ends] -= 1
    letters = (np.cumsum(in_word[:-1], dtype=np.int8) > 0) & ((texts.data & 0xC0) != 0x80)

    line_starts, line_ends, line_text = texts.lines()
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_text = line_starts[has_word], line_ends[has_word], line_text[has_word]
    lines = mix(texts.hashes(line_starts, line_ends) ^ mix(line_text.astype(np.uint64), 1))
    repeated_lines, _ = _again(lines)

    words = texts.hashes(starts, ends)
    echo = 1 + np.flatnonzero((words[1:] == words[:-1]) & (text[1:] == text[:-1]))
    fives, first = windows(words, text, 5)
    _, repeated = _again(mix(fives ^ mix(text[first].astype(np.uint64), 1)))
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, first[repeated], 1)
    np.add.at(change, first[repeated] + 5, -1)
    covered = np.cumsum(change)[:-1] > 0

    return [
        np.bincount(text, minlength=n),
        per_text(letters),
        per_text(_SYMBOL[texts.data]),
        np.bincount(line_text[repeated_lines], minlength=n),
        np.bincount(text[covered], minlength=n),
        np.bincount(text[echo], minlength=n),
        per_text(_UPPER[texts.data]),
        per_text(_MARK[texts.data]),
    ]


def _statistics(column: pa.Array) -> pa.Array:
    parts = [_count(Texts(part)) for part in small_arrays(column)]
    found = [np.concatenate(x).astype(np.int64) for x in zip(*parts)] if parts else [np.zeros(0, np.int64)] * len(COUNTS)
    return pa.StructArray.from_arrays([pa.array(x) for x in found], names=list(COUNTS))


def with_statistics(docs: DataFrame, text: str = "text", into: str = "stats") -> DataFrame:
    """Add a struct of counts over the whole text; all are 0 for a null or empty text.

    n_words: runs of characters other than space and the controls 9 to 13; word_chars: code
    points in them; n_symbols: characters of #*$%&|<>; n_dup_lines: lines with a word that
    equal an earlier line; n_repeat_words: words inside a run of five words that the text
    has twice or more, first places included; n_echo_words: words equal to the word before; n_upper: letters A-Z; n_marks: other ASCII
    marks that prose rarely needs.
    """
    counts = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS])
    return docs.withColumn(into, F.arrow_udf(_statistics, counts)(F.col(text)))


def base_failed(stats: Column) -> Column:
    """True for texts of under ten words, or with over a fifth of their words in repeated runs."""
    n = stats["n_words"]
    return (n < 10) | (100 * stats["n_repeat_words"] > 20 * n)


def features(stats: Column) -> dict[str, Column]:
    """What the rules set thresholds on; none depends on the length of the text alone."""
    words, chars = F.greatest(stats["n_words"], F.lit(1)), F.greatest(stats["word_chars"], F.lit(1))
    return {
        "chars_per_word": stats["word_chars"] / words,
        "symbols_per_word": stats["n_symbols"] / words,
        "marks_per_word": stats["n_marks"] / words,
        "upper_share": stats["n_upper"] / chars,
        "repeated_share": stats["n_repeat_words"] / words,
        "echo_share": stats["n_echo_words"] / words,
        "dup_lines_per_word": stats["n_dup_lines"] / words,
    }


class Condition(NamedTuple):
    feature: str
    at_least: bool
    threshold: float

    def holds(self, columns: dict):
        """The condition on Spark columns or numpy arrays, by feature name."""
        value = columns[self.feature]
        return value >= self.threshold if self.at_least else value <= self.threshold


def _covered(rule: list[Condition], columns: dict[str, np.ndarray], n: int) -> np.ndarray:
    rows = np.ones(n, bool)
    for condition in rule:
        rows &= condition.holds(columns)
    return rows


def _grow(columns: dict[str, np.ndarray], bad: np.ndarray, max_conditions: int) -> list[Condition]:
    """Add the condition that gains most information about bad rows until no good row is covered."""
    rule: list[Condition] = []
    inside = np.ones(len(bad), bool)
    while len(rule) < max_conditions and (~bad & inside).any() and (bad & inside).any():
        before = np.log2((bad & inside).sum() / inside.sum())
        best, choice = 0.0, None
        for name, values in columns.items():
            for cut in np.unique(np.quantile(values[inside], np.linspace(0, 1, 101))):
                for at_least in (True, False):
                    condition = Condition(name, at_least, float(cut))
                    rows = inside & condition.holds(columns)
                    hits = (bad & rows).sum()
                    gain = hits * (np.log2(hits / rows.sum()) - before) if hits else 0.0
                    if gain > best + 1e-9:
                        best, choice = gain, condition
        if choice is None:
            break
        rule.append(choice)
        inside &= choice.holds(columns)
    return rule


def learn_rules(
    columns: dict[str, np.ndarray], bad: np.ndarray, max_rules: int = 12, max_conditions: int = 4, precision: float = 0.97,
    min_covered: int = 3, seed: int = 1,
) -> list[list[Condition]]:
    """Learn an ordered list of rules that each tell bad rows from good ones.

    A rule is kept if, on the rows it was not grown on, it covers at least min_covered bad
    rows and at least `precision` of all it covers are bad. Without both kinds of rows the
    list is empty.
    """
    rules: list[list[Condition]] = []
    order = np.random.default_rng(seed).permutation(len(bad))
    left = np.ones(len(bad), bool)
    grow_part = np.zeros(len(bad), bool)
    grow_part[order[: 2 * len(bad) // 3]] = True

    def worth(rule: list[Condition]) -> tuple[float, int]:
        rows = left & ~grow_part & _covered(rule, columns, len(bad))
        hits = int((bad & rows).sum())
        return (hits / max(1, rows.sum()), hits) if rule else (0.0, 0)

    while len(rules) < max_rules:
        part = left & grow_part
        rule = _grow({k: v[part] for k, v in columns.items()}, bad[part], max_conditions)
        if not rule:
            break
        cuts = [rule[:i] for i in range(1, len(rule) + 1)]
        good = [r for r in cuts if worth(r)[0] >= precision and worth(r)[1] >= min_covered]
        if not good:
            break
        rule = max(good, key=lambda r: (worth(r)[1], -len(r)))
        rules.append(rule)
        left &= ~_covered(rule, columns, len(bad))
    return rules


def rule_expression(rules: list[list[Condition]], stats: Column) -> Column:
    """The number of the first rule, from 1, that a text meets; null if it meets none."""
    named = features(stats)
    chain = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        met = F.lit(True)
        for condition in rule:
            met = met & condition.holds(named)
        chain = F.when(met, F.lit(number)).otherwise(chain)
    return chain


def rules_from_labels(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
    sample_rows: int = SAMPLE_ROWS, **options,
) -> list[list[Condition]]:
    """Learn rules from the documents that have a label: 0 is bad, anything else good.

    Uses all labelled documents up to sample_rows of them, and beyond that those whose keys
    hash lowest. A document with several labels counts as bad if one of them is 0. Null keys
    and labels are left out.
    """
    known = labels.filter(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(F.min(label).alias("_label"))
    sample = known.orderBy(F.xxhash64(key), key).limit(sample_rows)
    measured = with_statistics(docs.select(key, text).join(F.broadcast(sample), key), text)
    usable = measured.filter(~base_failed(F.col("stats")))
    rows = usable.select("_label", *[c.alias(n) for n, c in features(F.col("stats")).items()]).toPandas()
    rows = rows.sort_values(list(rows.columns), ignore_index=True)  # the same rules whatever order the rows come in
    return learn_rules({n: rows[n].to_numpy(float) for n in rows.columns[1:]}, rows["_label"].to_numpy() == 0, **options)


def judge(docs: DataFrame, rules: list[list[Condition]], text: str = "text") -> DataFrame:
    """Add the statistics, base_failed, the number of the rule that rejects the text, and kept."""
    judged = with_statistics(docs, text).withColumn("base_failed", base_failed(F.col("stats")))
    judged = judged.withColumn("rule", F.when(~F.col("base_failed"), rule_expression(rules, F.col("stats"))))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def passing(docs: DataFrame, rules: list[list[Condition]], text: str = "text") -> DataFrame:
    """The rows that judge() would keep, with their own columns only; each text is held once."""
    measured = with_statistics(docs, text, into="_statistics")
    stats = F.col("_statistics")
    return measured.filter(~base_failed(stats) & rule_expression(rules, stats).isNull()).drop("_statistics")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by rules learned from the labelled ones."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    rules = rules_from_labels(docs, read_columns(spark, tables_dir, "labels", "doc_id", "quality"))
    return judge(docs, rules).select("doc_id", "stats.*", "base_failed", "rule", "kept")
