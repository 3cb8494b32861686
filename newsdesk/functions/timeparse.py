"""Parsing of the free-text publication times carried by feed articles and messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instants as the news search service writes them: date, 'T', time, an optional
# fraction of 1 to 6 digits and a zone of 'Z' or +HH:MM / -HH:MM.
ISO_INSTANT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})\z"
)

_MICROS_PER_MINUTE = 60_000_000


def parse_instant(text: Column) -> Column:
    """UTC timestamp of an ISO instant string; null for any other text or impossible dates.

    The shape is checked with a regex first, so looser forms that a cast would accept
    (dates alone, local times, RFC 1123) stay null; try_cast then rejects impossible
    calendar values such as month 13 or hour 24. The offset is subtracted afterwards, since
    a cast takes offsets up to 18 hours only.
    """
    clock = F.regexp_replace(text, r"(Z|[+-][0-9]{2}:[0-9]{2})\z", "Z").try_cast("timestamp")
    zone = F.when(text.endswith("Z"), "+00:00").otherwise(F.right(text, F.lit(6)))
    minutes = F.substring(zone, 2, 2).try_cast("long") * 60 + F.substring(zone, 5, 2).try_cast("long")
    ahead = F.when(zone.startswith("-"), -minutes).otherwise(minutes)
    return F.when(text.rlike(ISO_INSTANT), F.timestamp_micros(F.unix_micros(clock) - ahead * _MICROS_PER_MINUTE))


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
