"""Sorted listings, previews and top-k reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of a column ascending: null first, then binary string order."""
    return df.select(col).distinct().orderBy(F.col(col).asc_nulls_first())


def sort_user_timeline(df: DataFrame, user_id: str, order: tuple[str, ...] = (
        "ts", "log_file", "line_no")) -> DataFrame:
    """One listener's rows in time order (ties by file and line)."""
    return df.where(F.col("userId") == F.lit(user_id)).orderBy(*order)


def limit_rows(df: DataFrame, n: int = 20, order: list[str] | None = None) -> DataFrame:
    """Any n rows, or the first n in an order when one is given."""
    return (df.orderBy(*order) if order else df).limit(n)


def top_artists(log: DataFrame, k: int = 1) -> DataFrame:
    """The k most played artists (rows naming them); ties settled by binary name order."""
    counts = (log.where(F.col("artist").isNotNull()).groupBy("artist")
              .agg(F.count(F.lit(1)).alias("plays")))
    return counts.orderBy(F.col("plays").desc(), F.col("artist").asc()).limit(k)


def top_artist_locations(artists: DataFrame, k: int = 20) -> DataFrame:
    """Most frequent non-null artist locations; '' is a location of its own."""
    return (artists.where(F.col("location").isNotNull()).groupBy("location")
            .agg(F.count(F.lit(1)).alias("artists"))
            .orderBy(F.col("artists").desc(), F.col("location").asc()).limit(k))
