"""Text predicates and strict conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal integer text with an optional sign, and decimal number text.
INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(text: Column | str) -> Column:
    """int of decimal integer text; null for anything else (empty, spaces, '1.0', overflow)."""
    c = _col(text)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def strict_double(text: Column | str) -> Column:
    """double of plain decimal text; null for anything else."""
    c = _col(text)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def lowercase(text: Column | str) -> Column:
    """Unicode default lower-case mapping of a string column."""
    return F.lower(_col(text))


def flag_event(col: Column | str, value: str) -> Column:
    """1 when the column equals value, otherwise 0 (null included)."""
    return F.when(_col(col) == F.lit(value), 1).otherwise(0).cast("int")
