"""Set operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def except_pages(log: DataFrame, user_id: str = "") -> DataFrame:
    """Distinct pages minus the pages of rows with userId == user_id; null is a value."""
    all_pages = log.select("page")
    user_pages = log.where(F.col("userId") == F.lit(user_id)).select("page")
    return all_pages.subtract(user_pages)
