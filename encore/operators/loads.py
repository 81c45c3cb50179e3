"""Keyed loads on plain Parquet: insert-if-absent and upsert, written to new locations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from encore.operators.keys import first_per_key, last_per_key


def new_rows_ignoring_existing(target: DataFrame, batch: DataFrame, keys: list[str],
                               order: list[str]) -> DataFrame:
    """Rows to append for an insert-if-absent load: the first batch row per key not stored.

    Applying the same batch again yields no rows, so the load is safe to retry.
    """
    columns = target.columns
    incoming = first_per_key(batch, keys, order, columns)
    return incoming.join(target.select(*keys), keys, "left_anti").select(*columns)


def insert_ignore(target: DataFrame, batch: DataFrame, keys: list[str],
                  order: list[str]) -> DataFrame:
    """Stored rows unchanged plus the first incoming row of every key not yet stored."""
    return target.unionByName(new_rows_ignoring_existing(target, batch, keys, order))


def upsert_last_wins(target: DataFrame, batch: DataFrame, keys: list[str],
                     order: list[str]) -> DataFrame:
    """Stored rows whose key the batch does not touch, plus the last batch row per key."""
    columns = target.columns
    incoming = last_per_key(batch, keys, order, columns).select(*columns)
    kept = target.join(incoming.select(*keys), keys, "left_anti")
    return kept.unionByName(incoming)
