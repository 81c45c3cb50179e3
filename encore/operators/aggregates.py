"""Counts, grouped counts and profiles of the activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.time import hour_of_day_utc


def count_rows(df: DataFrame, name: str = "rows") -> DataFrame:
    """Global row count as a one-row DataFrame."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_song_plays(log: DataFrame, title: str, column: str = "song") -> DataFrame:
    """How many rows carry exactly this title (case, spaces and Unicode form count)."""
    return log.agg(F.count_if(F.col(column) == F.lit(title)).alias("plays")).select(
        F.lit(title).cast("string").alias("title"), "plays")


def distinct_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Duplicates removed over all selected columns (nulls compare equal)."""
    return df.select(*cols).distinct()


def count_distinct_users(log: DataFrame, gender: str = "F", name: str = "female_users") -> DataFrame:
    """Exact number of distinct non-null userId values among rows with this gender."""
    return log.where(F.col("gender") == F.lit(gender)).agg(
        F.count_distinct("userId").alias(name))


def plays_per_artist(log: DataFrame) -> DataFrame:
    """Per artist value, the number of rows naming it; the null group counts 0."""
    return log.groupBy("artist").agg(F.count("artist").alias("plays"))


def plays_per_hour(plays: DataFrame, ts: str = "ts") -> DataFrame:
    """Plays per UTC hour of day, hours in ascending numeric order; empty hours absent."""
    return (plays.groupBy(hour_of_day_utc(ts).alias("hour"))
            .agg(F.count(F.lit(1)).alias("plays")).orderBy("hour"))


def plays_per_period(periods: DataFrame, group: str = "userId", period: str = "period",
                     page: str = "NextSong") -> DataFrame:
    """Per (group, period), the number of rows with this page; periods without any absent."""
    return (periods.groupBy(group, period)
            .agg(F.count_if(F.col("page") == F.lit(page)).alias("plays"))
            .where(F.col("plays") > 0))


def avg_of_counts(counts: DataFrame, value: str = "plays") -> DataFrame:
    """Mean of a count column, and the mean rounded half away from zero."""
    return counts.agg(F.avg(value).alias("avg_plays")).select(
        "avg_plays", F.round("avg_plays", 0).cast("long").alias("avg_plays_rounded"))


def describe_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per column, as typed values.

    All statistics come from one aggregation pass; the wide row is then turned into one
    row per column with ``stack``.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__sd"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    args = ", ".join(f"'{c}', `{c}__n`, `{c}__mean`, `{c}__sd`, `{c}__min`, `{c}__max`"
                     for c in cols)
    return wide.selectExpr(
        f"stack({len(cols)}, {args}) as (column_name, n, mean, stddev, min, max)")


def describe_text_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Number of values, smallest and largest value of text columns, in the order of their bytes."""
    aggs = [f(c).alias(f"{c}__{name}") for c in cols
            for name, f in (("n", F.count), ("min", F.min), ("max", F.max))]
    args = ", ".join(f"'{c}', `{c}__n`, `{c}__min`, `{c}__max`" for c in cols)
    return df.agg(*aggs).selectExpr(f"stack({len(cols)}, {args}) as (column_name, n, min, max)")


def avg_plays_between_visits(log: DataFrame, marker: str = "Home",
                             group: str = "userId") -> DataFrame:
    """Mean number of plays per period between marker visits, over all groups' periods.

    Periods are numbered by the markers at or after each row (equal timestamps share a
    period); periods without plays are not counted; open first and last periods are.
    """
    from encore.operators.windows import window_phase_range
    rows = log.where(F.col("page").isin("NextSong", marker)).select(group, "ts", "page")
    periods = window_phase_range(rows, marker_page=marker, group=group, out="period")
    return avg_of_counts(plays_per_period(periods, group))
