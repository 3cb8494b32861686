"""Time-zone independent calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros, day = F.unix_micros(ts), F.lit(_MICROS_PER_DAY)
    # Whole numbers throughout: a double would round the last microseconds of a far day up.
    return F.date_from_unix_date(F.call_function("div", micros - F.pmod(micros, day), day).cast("int"))
