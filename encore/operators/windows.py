"""Running counts of marker events per listener, without one task per listener.

Both functions answer "how many marker rows of my group lie at or after me?" A plain window
partitioned by listener would put a listener holding a large share of all events into a
single task. Here each group's timeline is cut into chunks of event time: a window inside
each (group, chunk) counts markers up to the row, and a small table of per-chunk marker
totals supplies the markers of all later chunks. Equal timestamps always share a chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def group_key(col: str) -> Column:
    """A non-null key that keeps null and '' (and every other value) apart."""
    return F.coalesce(F.concat(F.lit("="), F.col(col)), F.lit("null"))


def _later_chunk_totals(marked: DataFrame) -> DataFrame:
    totals = marked.groupBy("_g", "_chunk").agg(F.sum("_m").alias("_n"))
    later = Window.partitionBy("_g").orderBy(F.col("_chunk").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    return totals.select("_g", "_chunk",
                         F.coalesce(F.sum("_n").over(later), F.lit(0)).alias("_later"))


def _markers_at_or_after(df: DataFrame, group: str, ts: str, marker: Column, out: str,
                         order_desc: list[Column], frame: str, chunk_ms: int) -> DataFrame:
    marked = (df.withColumn("_g", group_key(group))
              .withColumn("_chunk", F.floor(F.col(ts) / F.lit(chunk_ms)))
              .withColumn("_m", marker.cast("long")))
    w = Window.partitionBy("_g", "_chunk").orderBy(*order_desc)
    w = (w.rangeBetween(Window.unboundedPreceding, 0) if frame == "range"
         else w.rowsBetween(Window.unboundedPreceding, 0))
    local = marked.withColumn("_local", F.sum("_m").over(w))
    return (local.join(_later_chunk_totals(marked), ["_g", "_chunk"])
            .withColumn(out, (F.col("_local") + F.col("_later")).cast("long"))
            .drop("_g", "_chunk", "_m", "_local", "_later"))


def window_phase_range(log: DataFrame, marker_page: str = "Submit Downgrade",
                       group: str = "userId", ts: str = "ts", out: str = "phase",
                       chunk_ms: int = HOUR_MS) -> DataFrame:
    """Per row, the number of marker rows in its group with ts >= its ts (RANGE frame).

    Rows after the group's last marker get 0, a marker belongs with the rows before it, and
    rows with equal ts share a value.
    """
    marker = F.when(F.col("page") == F.lit(marker_page), 1).otherwise(0)
    return _markers_at_or_after(log, group, ts, marker, out, [F.col(ts).desc()], "range",
                                chunk_ms)


def window_period_rows(log: DataFrame, marker_page: str = "Home", group: str = "userId",
                       ts: str = "ts", tie_breakers: tuple[str, ...] = ("log_file", "line_no"),
                       out: str = "period", chunk_ms: int = HOUR_MS) -> DataFrame:
    """The same count over a ROWS frame in (ts, tie-breakers) descending order.

    Rows with equal ts are ordered by the tie-breakers, so they can get different values.
    """
    marker = F.when(F.col("page") == F.lit(marker_page), 1).otherwise(0)
    order = [F.col(ts).desc()] + [F.col(c).desc() for c in tie_breakers]
    return _markers_at_or_after(log, group, ts, marker, out, order, "rows", chunk_ms)
