"""Choosing one row per key, and generating surrogate keys without a single-task step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1_000_000


def _pick(df: DataFrame, keys: list[str], order: list[str], payload: list[str],
          agg) -> DataFrame:
    """Per key, the payload of the row that is first (min) or last (max) in order.

    Implemented as an aggregate over a struct whose leading fields are the order columns, so
    Spark reduces each key inside every map task before the shuffle: a key that holds a third
    of the rows still sends at most one row per task across the network.
    """
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    fields += [F.col(c).alias(c) for c in payload if c not in keys]
    picked = df.groupBy(*keys).agg(agg(F.struct(*fields)).alias("_w"))
    return picked.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in payload if c not in keys])


def first_per_key(df: DataFrame, keys: list[str], order: list[str],
                  payload: list[str]) -> DataFrame:
    """One row per key: the row that comes first in the order columns (ascending)."""
    return _pick(df, keys, order, payload, F.min)


def last_per_key(df: DataFrame, keys: list[str], order: list[str],
                 payload: list[str]) -> DataFrame:
    """One row per key: the row that comes last in the order columns (ascending)."""
    return _pick(df, keys, order, payload, F.max)


def dense_ids(df: DataFrame, id_col: str, bucket_cols: list[str],
              order_within: list[str | Column]) -> DataFrame:
    """Consecutive ids 0..n-1 following (bucket_cols ascending, order_within) order.

    A global row_number would move every row into one task. Instead rows are counted per
    bucket (a small table), each bucket gets the cumulative count of the buckets before it
    as its offset, and rows are numbered inside their bucket only. Callers choose buckets
    that are a prefix of the wanted order and small enough for one task (for example a file
    and a block of line numbers). Bucket columns must not be null.
    """
    counts = df.groupBy(*bucket_cols).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(*bucket_cols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*bucket_cols,
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*bucket_cols).orderBy(*order_within)
    return (df.join(offsets, bucket_cols)
            .withColumn(id_col, (F.col("_offset") + F.row_number().over(within) - 1)
                        .cast("long"))
            .drop("_offset"))


def hash_buckets(columns: list[str], buckets: int) -> Column:
    """A bucket number in [0, buckets) from a hash of whole rows, for order-free dense ids."""
    return F.pmod(F.xxhash64(*columns), F.lit(buckets))


def surrogate_identity(df: DataFrame, id_col: str = "songplay_id",
                       buckets: int | None = None) -> DataFrame:
    """Dense ids 0..n-1 over distinct rows, in no particular order (an identity column).

    Rows are spread by a hash of all their columns, so no key's skew affects balance; the
    order inside a bucket is over all columns, which makes the numbering deterministic. Unless
    given, the number of buckets follows the number of rows. df is read up to three times, so it
    should be a stored or checkpointed table.
    """
    cols = df.columns
    n = buckets or 1 + df.count() // ROWS_PER_BUCKET
    bucketed = df.withColumn("_bucket", hash_buckets(cols, n))
    return dense_ids(bucketed, id_col, ["_bucket"], cols).drop("_bucket")


def surrogate_monotonic(df: DataFrame, id_col: str = "songplay_id") -> DataFrame:
    """Unique, increasing, non-consecutive ids assigned without a shuffle."""
    return df.withColumn(id_col, F.monotonically_increasing_id())


def arrival_ordered_ids(df: DataFrame, id_col: str, date_col: str, file_col: str,
                        line_col: str, block_lines: int = 1_000_000) -> DataFrame:
    """Dense ids in (file date, file, line) order; each bucket is one block of one file."""
    bucketed = df.withColumn("_block", F.floor(F.col(line_col) / F.lit(block_lines)))
    return dense_ids(bucketed, id_col, [date_col, file_col, "_block"], [line_col]).drop("_block")
