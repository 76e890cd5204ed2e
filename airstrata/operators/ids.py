"""Surrogate ids: unique, above every stored id and increasing in a given order.

Rows are range-partitioned and sorted by the order columns; Spark's
``monotonically_increasing_id`` then grows with the partition index and the
position inside it, so ids follow the order across partitions. Gaps are
allowed, as with a database sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def max_id(table: DataFrame, column: str = "id") -> int:
    """Largest stored id, or 0 for an empty table (one scalar to the driver)."""
    row = table.agg(F.max(column).alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0


def assign_ids(rows: DataFrame, after: int, order: list, name: str = "id") -> DataFrame:
    """Add ``name`` = ``after`` + 1 + a position increasing in ``order``."""
    ordered = rows.orderBy(*order)
    return ordered.withColumn(name, F.lit(after + 1) + F.monotonically_increasing_id())
