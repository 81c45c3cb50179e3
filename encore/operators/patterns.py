"""Patterns in the order of a listener's events, without one task per listener.

A listener's timeline is cut into chunks of event time. What a chunk passes on to the next ones (its
number of events and the last one that matters) fits in one row, so chunks are searched side by side
and joined by a window over these rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.windows import HOUR_MS, window_period_rows

EVENT_ORDER = ["ts", "sessionId", "itemInSession", "page"]


def listener_events(log: DataFrame) -> DataFrame:
    """Events of known listeners, each once however often it was delivered."""
    return log.where("userId <> ''").select("userId", *EVENT_ORDER).distinct()


def run_between(events: DataFrame, first: str, between: str, last: str, least: int,
                chunk_ms: int = HOUR_MS) -> DataFrame:
    """Every `first` event directly followed by `least` or more `between` and then a `last` event.

    Returns userId, first_ts, the number of events between as `n`, and ts, sessionId and
    itemInSession of the last event. Events of other pages are passed over; the three pages differ.
    """
    rows = events.where(F.col("page").isin(first, between, last)).withColumn(
        "_chunk", F.floor(F.col("ts") / F.lit(chunk_ms)))
    inside = Window.partitionBy("userId", "_chunk").orderBy(*EVENT_ORDER)
    # Each border (a first or last event) knows how many events between came before it in its chunk.
    passed = F.count_if(F.col("page") == between).over(inside.rowsBetween(Window.unboundedPreceding, 0))
    border = F.when(F.col("page") != between, F.struct("page", "ts", F.col("_passed").alias("passed")))
    rows = rows.withColumn("_passed", passed).withColumn("_border", border)
    before = F.last("_border", ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, -1))
    ends = rows.withColumn("_before", before).where(F.col("page") == last)

    chunks = rows.groupBy("userId", "_chunk").agg(
        F.max("_passed").alias("_n"),
        F.max(F.when(F.col("_border").isNotNull(), F.struct(*EVENT_ORDER, "_border"))).alias("_last"))
    earlier = Window.partitionBy("userId").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    carried = F.when(F.col("_last").isNotNull(), F.struct(
        F.col("_last._border.page").alias("page"), F.col("_last._border.ts").alias("ts"),
        (F.col("_last._border.passed") + F.col("_offset")).alias("passed")))
    chunks = chunks.select("userId", "_chunk", "_offset",
                           F.last(carried, ignorenulls=True).over(earlier).alias("_carried"))
    start = F.coalesce("_before", F.struct("_carried.page", "_carried.ts",
                                           (F.col("_carried.passed") - F.col("_offset")).alias("passed")))
    return (ends.join(chunks, ["userId", "_chunk"]).withColumn("_start", start)
            .withColumn("n", F.col("_passed") - F.col("_start.passed"))
            .where((F.col("_start.page") == first) & (F.col("n") >= least))
            .select("userId", F.col("_start.ts").alias("first_ts"), "n", "ts", "sessionId", "itemInSession"))


def page_visits(events: DataFrame, border: str = "Home") -> DataFrame:
    """(pages): what listeners looked at between two `border` events, a page in a row once."""
    numbered = window_period_rows(events, border, tie_breakers=tuple(EVENT_ORDER[1:])).where(
        F.col("page") != border)
    visit = Window.partitionBy("userId", "period").orderBy(*EVENT_ORDER)
    changes = numbered.withColumn("_same", F.lag("page").over(visit).eqNullSafe(F.col("page"))).where("NOT _same")
    return (changes.groupBy("userId", "period").agg(F.sort_array(F.collect_list(F.struct(*EVENT_ORDER))).alias("_v"))
            .select(F.col("_v.page").alias("pages")))
