"""Daily event CSV exports: parsing text lines and reading CSV folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.schemas import CSV_EVENT_FIELDS

# Quoted fields may hold commas; a doubled quote inside them stands for one quote.
CSV_OPTIONS = {"escape": '"', "quote": '"', "sep": ",", "mode": "PERMISSIVE"}


def parse_csv_lines(lines: DataFrame, fields: list[str] = CSV_EVENT_FIELDS,
                    file_col: str = "file_name", line_col: str = "line_no",
                    text_col: str = "line", suffix: str = ".csv") -> DataFrame:
    """Records of CSV text lines: files ending in suffix only, line 0 (the header) skipped.

    Every field stays text exactly as written; an empty field is the empty string.
    """
    schema = ", ".join(f"`{f}` string" for f in fields)
    parsed = (lines
              .where(F.col(file_col).endswith(suffix) & (F.col(line_col) > 0))
              .select(file_col, line_col,
                      F.from_csv(F.col(text_col), schema, CSV_OPTIONS).alias("_r")))
    return parsed.select(file_col, line_col,
                         *[F.coalesce(F.col(f"_r.`{f}`"), F.lit("")).alias(f) for f in fields])


def scan_csv_multi(spark: SparkSession, folder: str, suffix: str = "*.csv") -> DataFrame:
    """Concatenate every CSV file under a folder, each with a header, all fields as text.

    Identical records in different files are all kept; files not matching suffix are skipped. Empty
    fields are empty texts, also those that a short record lacks.
    """
    return (spark.read.option("header", "true").option("escape", '"')
            .option("recursiveFileLookup", "true").option("pathGlobFilter", suffix)
            .option("inferSchema", "false").csv(folder).fillna(""))
