"""Text files read line by line, each line with its source file and 0-based position.

Text and JSON-lines scans carry no row index, and a large file is split across tasks. The
position is rebuilt from what the scan knows: the file, the byte offset where the task's
split starts, and an id that increases by one per line inside a task. Lines are counted per
split (a small table), each split's offset is the number of lines in the file's earlier
splits, and the position is the offset plus the line's rank inside its split. No step puts a
whole file into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.sources.json import relative_path


def scan_lines_with_position(spark: SparkSession, root: str, suffix: str = "*") -> DataFrame:
    """Lines of every file matching suffix under root: (path, position, value).

    path is relative to root; position is unique per path and equals the line's index in
    its file, however the files are split for reading.
    """
    raw = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", suffix)
           .text(root))
    lines = raw.select("value", F.col("_metadata.file_path").alias("_path"),
                       F.col("_metadata.file_block_start").alias("_block"),
                       F.monotonically_increasing_id().alias("_mid"))
    splits = lines.groupBy("_path", "_block").agg(F.min("_mid").alias("_first"),
                                                   F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    positioned = lines.join(splits, ["_path", "_block"])
    return positioned.select(
        relative_path(F.col("_path"), root).alias("path"),
        (F.col("_mid") - F.col("_first") + F.col("_offset")).cast("long").alias("position"),
        "value")


def source_row_ordinal(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """JSON-lines records under root with log_file (relative path) and position in file."""
    lines = scan_lines_with_position(spark, root, "*.json")
    return lines.select(F.col("path").alias("log_file"), "position",
                        F.from_json("value", schema).alias("_r")).select(
        "log_file", "position", "_r.*")
