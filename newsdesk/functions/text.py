"""Text helpers shared by enrichment, triage and reporting.

All helpers return Column expressions so they stay inside whole-stage codegen.
Spark strings are counted and cut by Unicode code point, which is what the model
input limits are defined in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped around content, replies and titles: the characters Python's
# str.strip() removes, i.e. U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680,
# U+2000-200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Content with fewer code points than this after stripping is not sent to the model.
GATE_MIN_CHARS = 50
# The model sees at most this many code points of the unstripped content.
MODEL_INPUT_CHARS = 3000

# A word: a maximal run of Unicode letters and digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"


def strip_ws(c: Column) -> Column:
    """Strip the WHITESPACE characters from both ends."""
    return F.btrim(c, F.lit(WHITESPACE))


def passes_gate(content: Column) -> Column:
    """True when content is non-null and keeps GATE_MIN_CHARS code points after stripping."""
    return F.coalesce(F.char_length(strip_ws(content)) >= GATE_MIN_CHARS, F.lit(False))


def model_input(content: Column) -> Column:
    """The first MODEL_INPUT_CHARS code points of the unstripped content."""
    return F.substring(content, 1, MODEL_INPUT_CHARS)


def sha256_hex(c: Column) -> Column:
    """Lowercase hex SHA-256 of the UTF-8 bytes of a string (null stays null)."""
    return F.sha2(c.cast("binary"), 256)


def url_host(url: Column) -> Column:
    """Lower-cased host of a URL: the text after the first '://' up to '/', '?', '#' or the end.

    Null when the URL is null or has no '://'.
    """
    return F.when(
        F.instr(url, "://") > 0, F.lower(F.regexp_extract(url, r"://([^/?#]*)", 1))
    )
