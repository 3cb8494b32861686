"""Column helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.session import table_path

# What every executor may hold of a broadcast table.
BROADCAST_BYTES = 48 << 20


def read_columns(spark: SparkSession, tables_dir: str, table: str, *columns: str) -> DataFrame:
    """The named columns of a stored table; the scan reads no others."""
    return spark.read.parquet(table_path(tables_dir, table)).select(*columns)


def ddl(df: DataFrame, *more: str) -> str:
    """Schema text of the frame's columns followed by further `name type` fields."""
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema), *more])


def small_side(stored: DataFrame, row_bytes: int = 32) -> DataFrame:
    """Mark a stored table for broadcast if its counted rows, of row_bytes each, are few; else leave the join to shuffle."""
    return F.broadcast(stored) if stored.count() * row_bytes <= BROADCAST_BYTES else stored


def utf8(text: str | Column) -> Column:
    """The UTF-8 bytes of a text; null gives no bytes."""
    return F.coalesce(F.encode(text, "UTF-8"), F.lit(b""))


def partitions_for(rows: int, per_partition: int) -> int:
    """How many groups of about per_partition rows hold all rows, at least one."""
    return max(1, -(-rows // per_partition))


def whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by an integer column so that equal values always stand in the same table."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if rest is None else pa.concat_tables([rest, rows])
        if len(rows):
            values = rows.column(column).to_numpy()
            whole = int(np.searchsorted(values, values[-1]))
            if whole:
                yield rows.slice(0, whole)
            rest = rows.slice(whole)
    if rest is not None:
        yield rest
