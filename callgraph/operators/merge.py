"""Keyed writes as pure functions of a stored and an incoming DataFrame.

Plain Parquet tables have neither MERGE nor UNIQUE, so each write policy is a
join plus a union. The result is written to a *new* location by the caller;
overwriting the path a plan reads from would delete its own input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgraph.operators.dedup import keep_first


def insert_if_absent(stored: DataFrame, incoming: DataFrame, keys: Sequence[str],
                     incoming_order: Sequence[Column] | None = None) -> DataFrame:
    """First write wins: stored rows never change; incoming rows whose key is
    not stored are appended (the first per key under ``incoming_order``)."""
    fresh = incoming
    if incoming_order is not None:
        fresh = keep_first(incoming, keys, incoming_order)
    fresh = fresh.join(stored.select(*keys), list(keys), "left_anti")
    return stored.unionByName(fresh.select(*stored.columns))


def upsert(stored: DataFrame, incoming: DataFrame, keys: Sequence[str],
           columns: Sequence[str]) -> DataFrame:
    """Last write wins for the listed columns, nulls included (a null clears a
    stored value); keys only in ``stored`` keep their values.

    ``incoming`` must hold one row per key.
    """
    marker = "__incoming"
    inc = incoming.select(*keys, *columns).withColumn(marker, F.lit(True))
    joined = stored.select(*keys, *columns).alias("s").join(inc.alias("i"), list(keys), "full_outer")
    present = F.col(f"i.{marker}").isNotNull()
    return joined.select(
        *keys,
        *[F.when(present, F.col(f"i.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in columns])


def merge_set(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Key-only rows (nodes without properties, edges): add the absent ones."""
    return stored.unionByName(incoming.select(*stored.columns)).distinct()


def strict_create_conflicts(stored: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incoming rows whose key already exists: any such row fails a strict create."""
    return incoming.join(stored.select(*keys).distinct(), list(keys), "left_semi")


def strict_create(stored: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """First-load mode: append without a merge, refusing any existing key.

    Raises ``ValueError`` when a key exists; the check is one bounded action
    (it stops at the first conflicting row).
    """
    if strict_create_conflicts(stored, incoming, keys).limit(1).count() > 0:
        raise ValueError("strict create refused: incoming keys already exist")
    return stored.unionByName(incoming.select(*stored.columns))
