"""Derived inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.text import strict_int
from encore.functions.time import epoch_ms_to_second, epoch_ms_to_timestamp, file_date
from encore.operators.filters import PLAY_PAGE

# Arrival order of log rows: file date, then file, then line.
ARRIVAL_ORDER = ["_file_date", "log_file", "line_no"]


def with_arrival(log: DataFrame) -> DataFrame:
    return log.withColumn("_file_date", file_date("log_file"))


def plays(log: DataFrame) -> DataFrame:
    return log.where(F.col("page") == F.lit(PLAY_PAGE))


def with_start_time_ms(df: DataFrame, out: str = "start_time") -> DataFrame:
    return df.withColumn(out, epoch_ms_to_timestamp("ts"))


def with_start_time_second(df: DataFrame, out: str = "start_time") -> DataFrame:
    return df.withColumn(out, epoch_ms_to_second("ts"))


def with_int_user(df: DataFrame, out: str = "user_id") -> DataFrame:
    return df.withColumn(out, strict_int("userId"))
