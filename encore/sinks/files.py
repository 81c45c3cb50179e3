"""File writers.

Writers never overwrite a path that the same plan reads. Plain writes use Spark's default
``errorifexists`` mode, so a second run into an existing location fails before writing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.operators.keys import dense_ids

ROWS_PER_FILE = 1_000_000
# On local disks, Hadoop keeps a checksum file beside each file and starts processes to set the rights of
# both, which takes longer than writing a small file. Parquet pages have checksums of their own.
NO_CHECKSUM_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def sink_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Unpartitioned Parquet."""
    df.write.mode(mode).parquet(path)


def rows_by_file(df: DataFrame, by: list[str], tasks: int, spread: list[str] | None = None,
                 rows_per_file: int = ROWS_PER_FILE, counted: DataFrame | None = None) -> DataFrame:
    """Rows dealt to tasks by their partition value, and large values to as many tasks as they fill files.

    Values with more rows than one file holds are few, at most one for every `rows_per_file` rows. So
    their list is broadcast, and the rows of a large value are not brought together to look it up.
    """
    large = ((df if counted is None else counted).groupBy(F.xxhash64(*by).alias("_value")).count().where(F.col("count") > rows_per_file)
             .select("_value", F.ceil(F.col("count") / rows_per_file).alias("_files")))
    rows = df.withColumn("_value", F.xxhash64(*by)).join(F.broadcast(large), "_value", "left")
    part = F.pmod(F.xxhash64(*(spread or df.columns)), F.coalesce("_files", F.lit(1)))
    return rows.repartition(tasks, *by, part).drop("_value", "_files")


def sink_parquet_partitioned(df: DataFrame, path: str, by: list[str], mode: str = "errorifexists",
                             tasks: int | None = None, spread: list[str] | None = None,
                             rows_per_file: int = ROWS_PER_FILE, counted: DataFrame | None = None) -> None:
    """Parquet with one directory level per partition column, and files of about `rows_per_file` rows.

    A partition value is written by one task, or by as many as its rows fill files. Those go to
    tasks by a hash of the `spread` columns, which must be columns that a repeated task computes
    alike, not generated ids: only then do rows keep their task when part of the job runs again. By
    default it is all columns. df is read more than once, first to count all rows and those of each value,
    unless `counted` is given: a table with the columns `by` that is cheaper to read and has about as many
    rows of each. Without `tasks`, there are two tasks for every `rows_per_file` rows, or as many as other
    shuffles have if that is more, so that no task gets more files as the table grows.
    """
    conf = df.sparkSession.conf
    n = tasks or max(int(conf.get("spark.sql.shuffle.partitions")),
                     -(-2 * (df if counted is None else counted).count() // rows_per_file))
    options = {} if conf.get("spark.hadoop.fs.file.impl", None) else NO_CHECKSUM_FILES
    (rows_by_file(df, by, n, spread, rows_per_file, counted).write.mode(mode).options(**options)
     .partitionBy(*by).parquet(path))


def sink_csv_header(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV with a header line, text written as is (no whitespace trimming).

    Reading it back gives every column as text; nulls and empty strings both read as null.
    """
    (df.write.mode(mode).option("header", "true").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").option("escape", '"').csv(path))


def sink_csv_quoted(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV with a header, every field quoted and inner quotes doubled; no whitespace trimming."""
    (df.write.mode(mode).option("header", "true").option("quoteAll", "true")
     .option("escape", '"').option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path))


def sink_sorted(df: DataFrame, path: str, sort_key: list[str], mode: str = "errorifexists",
                partitions: int | None = None) -> None:
    """Parquet files sorted by key with disjoint key ranges between files.

    Range partitioning gives each task one slice of the key space, and sorting within the
    slice makes Parquet min/max statistics selective for range filters on the key.
    """
    ranged = (df.repartitionByRange(partitions, *sort_key) if partitions
              else df.repartitionByRange(*sort_key))
    ranged.sortWithinPartitions(*sort_key).write.mode(mode).parquet(path)


def interleaved(first: Column, second: Column, bits: int = 16) -> Column:
    """A number whose bits are those of two numbers in turn (Z-order), so that it keeps both near."""
    return reduce(Column.bitwiseOR, [
        F.shiftleft(F.shiftright(number.cast("long"), bit).bitwiseAND(F.lit(1)), 2 * bit + place)
        for bit in range(bits) for place, number in enumerate((second, first))])


def sink_two_way(df: DataFrame, path: str, first: str, second: str, files: int = 32, mode: str = "errorifexists") -> None:
    """Parquet files that each hold a narrow range of two columns, so a filter on either skips most.

    Distinct values are numbered in order, and rows are split by the interleaved numbers. Values of
    both columns are placed by how many others come before them, so uneven gaps do no harm.
    """
    rows = df
    for name in (first, second):
        values = df.select(name).where(F.col(name).isNotNull()).distinct().withColumn(
            "_begin", F.substring(F.col(name).cast("string"), 1, 4))
        # Texts are numbered within groups of equal first characters, other values one by one.
        text = dict(df.dtypes)[name] == "string"
        placed = dense_ids(values, "_place", ["_begin"] if text else [name], [name]).drop("_begin")
        total = values.agg(F.greatest(F.count("*"), F.lit(1)).alias("_total"))
        placed = placed.crossJoin(F.broadcast(total)).select(  # one row
            name, F.expr("_place * 65536 div _total").alias(f"_{name}"))
        rows = rows.join(placed, name, "left")
    key = interleaved(*[F.coalesce(f"_{name}", F.lit(0)) for name in (first, second)])
    rows.withColumn("_key", key).repartitionByRange(files, "_key").select(*df.columns).write.mode(mode).parquet(path)
