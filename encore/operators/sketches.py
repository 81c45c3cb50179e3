"""Bounded-memory estimates: distinct counts (HLL) and heavy hitters (Misra-Gries)."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Functions of this module run in Python workers; they are shipped by value, so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def approx_distinct(df: DataFrame, group_cols: list, value: str, lg_k: int = 14,
                    name: str = "users") -> DataFrame:
    """Distinct count estimate per group from a mergeable HLL sketch.

    With lg_k = 14 the relative standard error is about 0.8%; small groups stay in the
    sketch's exact list mode, so counts in the tens come out exact.
    """
    return df.groupBy(*group_cols).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_k)).alias(name))


def _misra_gries_partition(counters: int, column: str):
    """Per task: keep at most `counters` (value, count) pairs, counts never over-estimated.

    Each Arrow batch is counted exactly and merged into the summary; when the summary holds
    more than `counters` values, the (counters + 1)-th largest count is subtracted from all
    and values left at zero or below are dropped (the mergeable Misra-Gries rule).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            values = batch.column(batch.schema.get_field_index(column)).drop_null()
            counted = pc.value_counts(values)
            batch_counts = pd.Series(counted.field("counts").to_numpy(zero_copy_only=False),
                                     index=counted.field("values").to_pylist(), dtype="int64")
            summary = summary.add(batch_counts, fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pa.RecordBatch.from_arrays(
            [pa.array(summary.index.tolist(), pa.string()),
             pa.array(summary.to_numpy(), pa.int64())], names=[column, "plays"])

    return run


def frequent_items(df: DataFrame, column: str, top: int = 10,
                   error: float = 0.001) -> DataFrame:
    """The most frequent values with under-estimated counts, in one bounded-memory pass.

    Each task keeps a Misra-Gries summary of k = ceil(1/error) counters over Arrow batches
    (so a value's count is under-estimated by at most error * rows of that task), the
    per-task summaries are summed per value by Spark, and the top values are returned. The
    summed estimate lies in [true count - error * N, true count].
    """
    counters = int(-(-1 // error))
    summaries = df.select(column).mapInArrow(
        _misra_gries_partition(counters, column), f"`{column}` string, plays long")
    merged = summaries.groupBy(column).agg(F.sum("plays").alias("plays"))
    return merged.orderBy(F.col("plays").desc(), F.col(column).asc()).limit(top)
