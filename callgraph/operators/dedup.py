"""Keyed de-duplication: keep the first row per key under a total order.

``keep_first`` is the one ranking primitive of the library. It is written as
``row_number() == 1`` over a window so that Spark plans a *partial*
``WindowGroupLimit`` before the shuffle: every map task keeps at most one row
per key, so a key holding a third of all rows still sends only one row per
task across the network, and the final sort per key sees at most one row per
upstream task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = str | Column


def asc(c: ColumnLike) -> Column:
    """Ascending, nulls last (the order a SQL database uses by default)."""
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_last()


def desc(c: ColumnLike) -> Column:
    """Descending, nulls last."""
    return (F.col(c) if isinstance(c, str) else c).desc_nulls_last()


def keep_first(df: DataFrame, keys: Sequence[ColumnLike], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first under ``order``. Null keys group together.

    Ties that ``order`` leaves open are resolved arbitrarily, so callers pass
    orders that are total over the columns they keep.
    """
    rn = "__keep_first_rn"
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)


def number_within(df: DataFrame, keys: Sequence[ColumnLike], order: Sequence[Column],
                  name: str) -> DataFrame:
    """Add a 1-based position within each key under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("bigint"))
