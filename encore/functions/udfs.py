"""Extension points for user code: scalar functions, SQL-registered functions and batch maps.

The jobs in this package use built-in expressions; these helpers exist so that a user can
plug a function of their own into the same plans. Python functions run through Arrow batches
(pandas UDFs, ``mapInPandas``) rather than row by row.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StructType

# Functions of this module run in Python workers; they are shipped by value, so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def udf_scalar(fn: Callable[[pd.Series], pd.Series], return_type: DataType | str):
    """Wrap a vectorised Python function (Series to Series) as a column function."""
    return F.pandas_udf(fn, return_type)


@F.pandas_udf(IntegerType())
def hour_of_day_udf(ms: pd.Series) -> pd.Series:
    """UTC hour (0-23) of epoch milliseconds, computed on Arrow batches."""
    return ((ms // 3_600_000) % 24).astype("Int32")


def udf_sql_registered(spark: SparkSession, name: str, fn, return_type: DataType | str | None = None):
    """Register a Python or pandas function under a name usable in SQL."""
    if return_type is None:
        return spark.udf.register(name, fn)
    return spark.udf.register(name, fn, return_type)


def register_sql_function(spark: SparkSession, name: str, params: str, returns: str,
                          body: str) -> None:
    """Register a SQL function; its body is inlined into the plan and stays in the JVM."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} "
              f"RETURN {body}")


def map_records(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
                schema: StructType | str) -> DataFrame:
    """Apply fn lazily to every Arrow batch of df; df itself is left unchanged."""

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(apply, schema)
