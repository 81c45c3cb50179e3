"""The three raw tables of the service, stored as Parquet under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EVENT_LOG = "event_log"
SONG_RECORDS = "song_records"
EVENT_CSV_LINES = "event_csv_lines"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def event_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per line of an activity-log file, identified by (log_file, line_no)."""
    return read_table(spark, root, EVENT_LOG)


def song_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per song catalog file, identified by song_file."""
    return read_table(spark, root, SONG_RECORDS)


def event_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw text lines of the daily event CSV exports, identified by (file_name, line_no)."""
    return read_table(spark, root, EVENT_CSV_LINES)
