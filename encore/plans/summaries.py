"""Stored daily summaries of the log that answer later questions without reading it again.

Each day keeps one small sketch per artist (its listeners) or column (its values). Sketches of several
days can be merged, so any range of days is answered from their summaries alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.time import epoch_ms_to_timestamp
from encore.plans.common import plays
from encore.session import scratch_path
from encore.sinks.files import sink_parquet_partitioned
from encore.sources.tables import event_log

# A sketch keeps up to 2^14 listeners as they are; beyond that it errs by about 1%.
AUDIENCE_LOG_SIZE = 14
COMPARED_ARTISTS = 10
FIRST_DAY, LAST_DAY = dt.date(2018, 11, 8), dt.date(2018, 11, 21)
# Ranks in a sketch of this size err by about 0.2%.
QUANTILE_SIZE = 1600
PROFILED = ["length", "itemInSession", "registration", "sessionId", "status", "ts"]
QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def utc_day() -> F.Column:
    return F.to_date(epoch_ms_to_timestamp("ts"))


def store_artist_audiences(log: DataFrame, path: str) -> None:
    """Write plays and a sketch of the listeners per day and artist; folders are days."""
    known = plays(log).where("artist IS NOT NULL AND userId <> ''")
    daily = known.groupBy(utc_day().alias("day"), "artist").agg(
        F.count(F.lit(1)).alias("plays"), F.theta_sketch_agg("userId", AUDIENCE_LOG_SIZE).alias("audience"))
    sink_parquet_partitioned(daily, path, ["day"], spread=["artist"])


def compare_audiences(audiences: DataFrame, first: dt.date, last: dt.date, artists: int = COMPARED_ARTISTS) -> DataFrame:
    """Estimated shared and separate listeners of the most played artists in a range of days.

    Listeners of both artists are those of each less those of one alone, so the three numbers of a
    pair always fit together.
    """
    top = (audiences.where(F.col("day").between(first, last)).groupBy("artist")
           .agg(F.sum("plays").alias("plays"), F.theta_union_agg("audience", AUDIENCE_LOG_SIZE).alias("audience"))
           .orderBy(F.col("plays").desc(), "artist").limit(artists))
    one = top.select("artist", "audience", F.theta_sketch_estimate("audience").alias("listeners"))
    other = top.select(F.col("artist").alias("other_artist"), F.col("audience").alias("_other"))
    only = F.least("listeners", F.theta_sketch_estimate(F.theta_difference("audience", "_other")))
    return (one.join(other, F.col("artist") != F.col("other_artist")).withColumn("only_listeners", only)
            .select("artist", "other_artist", "listeners",
                    (F.col("listeners") - F.col("only_listeners")).alias("both_listeners"), "only_listeners"))


def store_column_summaries(log: DataFrame, path: str, columns: list[str]) -> None:
    """Write the number of values and a quantile sketch per day and numeric column; folders are days."""
    values = log.select(utc_day().alias("day"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])).alias("_v"))
    daily = values.select("day", "_v.*").where("value IS NOT NULL AND NOT isnan(value)").groupBy("day", "column_name").agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("value", QUANTILE_SIZE).alias("summary"))
    sink_parquet_partitioned(daily, path, ["day"], spread=["column_name"])


def merged_summaries(summaries: DataFrame) -> DataFrame:
    """One summary per column for all days in summaries; day is null."""
    return summaries.groupBy("column_name").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("summary", QUANTILE_SIZE).alias("summary")).select(
        F.lit(None).cast("date").alias("day"), "column_name", "n", "summary")


def quantiles_of(summaries: DataFrame) -> DataFrame:
    """Estimated quantiles per row of summaries, each a value that occurs."""
    return summaries.select("day", "column_name", "n", *[
        F.kll_sketch_get_quantile_double("summary", F.lit(q).cast("double")).alias(name) for name, q in QUANTILES.items()])


# ---------------------------------------------------------------------------------------
# Jobs.


def artist_audience_overlap(spark: SparkSession, root: str, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> DataFrame:
    """How many listeners of each top artist also play another one, from stored daily summaries."""
    path = scratch_path(spark, "artist-audiences")
    store_artist_audiences(event_log(spark, root), path)
    return compare_audiences(spark.read.parquet(path), first, last)


def daily_column_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Medians and percentiles of the log's numeric columns, per day and for all days together."""
    path = scratch_path(spark, "column-summaries")
    store_column_summaries(event_log(spark, root), path, PROFILED)
    daily = spark.read.parquet(path).select("day", "column_name", "n", "summary")
    return quantiles_of(daily.union(merged_summaries(daily)))
