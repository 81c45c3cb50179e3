"""Time conversions that do not depend on the session time zone.

Event times arrive as epoch milliseconds (UTC). They become ``timestamp_ntz`` values holding
the UTC wall time by adding milliseconds to the epoch, so the result is the same whatever
``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """UTC wall time of epoch milliseconds as timestamp_ntz, milliseconds kept."""
    return F.timestamp_add("MILLISECOND", _col(ms).cast("long"), F.expr(EPOCH_NTZ))


def epoch_ms_to_second(ms: Column | str) -> Column:
    """UTC wall time truncated toward the past to the whole second."""
    c = _col(ms).cast("long")
    return F.timestamp_add("MILLISECOND", c - F.pmod(c, F.lit(1000)), F.expr(EPOCH_NTZ))


def timestamp_to_epoch_ms(ts: Column | str) -> Column:
    """Inverse of :func:`epoch_ms_to_timestamp` for timestamp_ntz values."""
    return F.timestamp_diff("MILLISECOND", F.expr(EPOCH_NTZ), _col(ts))


def hour_of_day_utc(ms: Column | str) -> Column:
    """UTC hour (0-23) of epoch milliseconds, by integer arithmetic."""
    return F.pmod(F.floor(_col(ms) / F.lit(3_600_000)), F.lit(24)).cast("int")


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Hour, day of month, ISO 8601 week, month and calendar year of a timestamp."""
    t = _col(ts)
    return {
        "hour": F.hour(t).cast("int"),
        "day": F.dayofmonth(t).cast("int"),
        "week": F.weekofyear(t).cast("int"),
        "month": F.month(t).cast("int"),
        "year": F.year(t).cast("int"),
    }


def weekday_label(ts: Column | str, style: str) -> Column:
    """Day of week in one of the three conventions the loads use.

    ``name``: English name ('Sunday'); ``sun0``: digit string, Sunday '0' to Saturday '6';
    ``sun1``: integer, Sunday 1 to Saturday 7.
    """
    t = _col(ts)
    if style == "name":
        return F.date_format(t, "EEEE")
    if style == "sun0":
        return (F.dayofweek(t) - 1).cast("string")
    if style == "sun1":
        return F.dayofweek(t).cast("int")
    raise ValueError(f"unknown weekday style {style!r}")


def timestamp_text_ms(ts: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS.mmm' text of a timestamp."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss.SSS")


def file_date(path: Column | str) -> Column:
    """The YYYY-MM-DD date in a daily file name such as ``.../2018-11-05-events.json``."""
    return F.to_date(F.regexp_extract(_col(path), r"(\d{4}-\d{2}-\d{2})[^/]*$", 1))
