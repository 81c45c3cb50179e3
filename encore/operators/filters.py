"""Projections and row filters over the activity log and the CSV records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.schemas import COMPACT_PLAY_FIELDS

PLAY_PAGE = "NextSong"
HOME_PAGE = "Home"
DOWNGRADE_PAGE = "Submit Downgrade"


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select columns under new names: {source column: output name}, in mapping order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def filter_page(log: DataFrame, page: str = PLAY_PAGE) -> DataFrame:
    """Keep one event type; NextSong events are plays."""
    return log.where(F.col("page") == F.lit(page))


def filter_user_activity(log: DataFrame, user_id: str,
                         columns: tuple[str, ...] = ("userId", "firstName", "page", "song")
                         ) -> DataFrame:
    """One listener's events, compared exactly on the userId text."""
    return log.where(F.col("userId") == F.lit(user_id)).select(*columns)


def filter_any_page(log: DataFrame, pages: list[str]) -> DataFrame:
    """Events whose page is one of pages."""
    return log.where(F.col("page").isin(pages))


def filter_not_null(df: DataFrame, key: str, condition: Column | None = None) -> DataFrame:
    """Rows whose key is not null, optionally also satisfying condition."""
    predicate = F.col(key).isNotNull()
    if condition is not None:
        predicate = predicate & condition
    return df.where(predicate)


def drop_missing(df: DataFrame, subset: list[str]) -> DataFrame:
    """Drop rows with a null in any subset column; empty strings are not missing."""
    return df.dropna(how="any", subset=subset)


def filter_non_empty(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose column is the empty string; the comparison also drops nulls."""
    return df.where(F.col(col) != F.lit(""))


def compact_play_events(records: DataFrame, keep: list[str] = COMPACT_PLAY_FIELDS,
                        carry: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Play records of the CSV export (artist not empty), reduced to the compact columns."""
    return records.where(F.col("artist") != F.lit("")).select(*carry, *keep)
