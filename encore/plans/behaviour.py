"""Jobs about how listeners move through the app: event patterns, page paths, unusual hours."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.time import epoch_ms_to_timestamp
from encore.operators.filters import PLAY_PAGE
from encore.operators.patterns import listener_events, page_visits, run_between
from encore.operators.windows import HOUR_MS
from encore.plans.common import plays
from encore.session import ensure_checkpoint_dir
from encore.sources.tables import event_log

PLAYS_BEFORE_DOWNGRADE = 3
COMMON_PATH_PERCENT = 2
LONGEST_PATH = 1_000_000
UNUSUAL_SPREADS = 6


def common_paths(visits: DataFrame, percent: int = COMMON_PATH_PERCENT) -> DataFrame:
    """(pages, visits): the longest page sequences that at least `percent` of all visits contain.

    Other pages may lie between those of a sequence. A sequence that a longer common one contains is
    left out; as every part of a common sequence is common, it is enough to look for one with a
    single page more.
    """
    total = visits.count()
    if not total:
        return visits.select("pages", F.lit(0).cast("long").alias("visits"))
    # Whole numbers decide; the share given to the search is a little lower.
    least = -(-total * percent // 100)
    search = PrefixSpan(minSupport=(least - 0.5) / total, maxPatternLength=LONGEST_PATH)
    found = search.findFrequentSequentialPatterns(
        visits.select(F.transform("pages", lambda page: F.array(page)).alias("sequence")))
    paths = found.select(F.flatten("sequence").alias("pages"), F.col("freq").alias("visits")).checkpoint()
    places = F.sequence(F.lit(1), F.size("pages"))
    shorter = F.transform(places, lambda at: F.concat(
        F.slice("pages", F.lit(1), at - 1), F.slice("pages", at + 1, F.size("pages"))))
    return paths.join(paths.select(F.explode(shorter).alias("pages")).distinct(), "pages", "left_anti")


def hourly_deviations(log: DataFrame, spreads: float = UNUSUAL_SPREADS) -> DataFrame:
    """Plays of every hour from the first to the last one, with what is usual for the time of day.

    Medians keep single outages and rushes out of what counts as usual. Everything after the count
    works on one row per hour.
    """
    hour = F.floor(F.col("ts") / F.lit(HOUR_MS))
    counts = plays(log).groupBy(hour.alias("hour")).agg(
        F.count_distinct("sessionId", "itemInSession").alias("plays")).checkpoint()
    hours = (counts.agg(F.min("hour").alias("a"), F.max("hour").alias("b")).where("a IS NOT NULL")
             .select(F.explode(F.sequence("a", "b")).alias("hour")))
    rows = hours.join(counts, "hour", "left").fillna(0, ["plays"])
    same_time = Window.partitionBy(F.pmod("hour", F.lit(24)))
    rows = rows.withColumn("expected", F.median("plays").over(same_time))
    rows = rows.withColumn("spread", F.median(F.abs(F.col("plays") - F.col("expected"))).over(same_time))
    away = F.abs(F.col("plays") - F.col("expected"))
    return rows.select(epoch_ms_to_timestamp(F.col("hour") * HOUR_MS).alias("hour_start"), "plays", "expected", "spread",
                       (away > spreads * F.greatest("spread", F.lit(1.0))).alias("unusual"))


def concurrent_peaks(log: DataFrame) -> DataFrame:
    """(hour_start, peak, peak_ts): the busiest moment of every hour in which a play starts.

    Starts and ends are counted within each hour, on top of what still runs from the hours before; that
    number comes from one row per hour.
    """
    runs = plays(log).where("length >= 1 AND NOT isnan(length) AND length < double('infinity')").select(
        "sessionId", "itemInSession", "ts", "length").distinct()

    def moment(at: Column, more: int, starts: int) -> Column:
        return F.struct(at.alias("at"), F.lit(more).alias("more"), F.lit(starts).alias("starts"))

    # Every hour is looked at from its first moment on.
    marks = F.array(moment(F.col("ts"), 1, 1), moment(F.col("ts") + 1000 * F.floor("length"), -1, 0),
                    moment(F.col("ts") - F.pmod("ts", F.lit(HOUR_MS)), 0, 0))
    moments = (runs.select(F.explode(marks).alias("_m")).select("_m.*")
        .groupBy("at").agg(F.sum("more").alias("more"), F.sum("starts").alias("starts"))
        .withColumn("hour", F.floor(F.col("at") / F.lit(HOUR_MS))).checkpoint())
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy("hour").agg(F.sum("more").alias("_net"), F.sum("starts").alias("_starts")).select(
        "hour", "_starts", F.coalesce(F.sum("_net").over(before), F.lit(0)).alias("_running"))
    running = F.sum("more").over(Window.partitionBy("hour").orderBy("at"))
    busiest = (moments.withColumn("_now", running).join(hours.where("_starts > 0"), "hour")
               .groupBy("hour").agg(F.max(F.struct((F.col("_now") + F.col("_running")).alias("peak"), (-F.col("at")).alias("less"))).alias("_b")))
    return busiest.select(epoch_ms_to_timestamp(F.col("hour") * HOUR_MS).alias("hour_start"), "_b.peak",
                          (-F.col("_b.less")).alias("peak_ts"))


# ---------------------------------------------------------------------------------------
# Jobs.


def find_event_pattern(spark: SparkSession, root: str, least: int = PLAYS_BEFORE_DOWNGRADE) -> DataFrame:
    """Every time a listener went home, played some tracks and then opened the downgrade page."""
    found = run_between(listener_events(event_log(spark, root)), "Home", PLAY_PAGE, "Downgrade", least)
    return found.select("userId", F.col("first_ts").alias("home_ts"), F.col("n").alias("plays"),
                        F.col("ts").alias("downgrade_ts"), "sessionId", "itemInSession")


def frequent_page_paths(spark: SparkSession, root: str) -> DataFrame:
    """Page sequences that listeners commonly follow between home-page visits."""
    ensure_checkpoint_dir(spark)
    return common_paths(page_visits(listener_events(event_log(spark, root))).checkpoint())


def unusual_play_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours with far more or fewer plays than usual at their time of day."""
    ensure_checkpoint_dir(spark)
    return hourly_deviations(event_log(spark, root))


def peak_concurrent_plays(spark: SparkSession, root: str) -> DataFrame:
    """How many tracks play at once at each hour's busiest moment."""
    ensure_checkpoint_dir(spark)
    return concurrent_peaks(event_log(spark, root))


# ---------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB).

PEAK_CONCURRENT_PLAYS_SQL = """
WITH p AS (SELECT DISTINCT sessionId, itemInSession, ts, length FROM event_log
           WHERE page = 'NextSong' AND length >= 1 AND isfinite(length)),
h AS (SELECT DISTINCT ts // 3600000 AS h FROM p),
d AS (SELECT ts AS t, 1 AS d FROM p UNION ALL SELECT ts + 1000 * CAST(floor(length) AS BIGINT), -1 FROM p
      UNION ALL SELECT h * 3600000, 0 FROM h),
m AS (SELECT t, CAST(sum(sum(d)) OVER (ORDER BY t) AS BIGINT) AS n FROM d GROUP BY t)
SELECT epoch_ms(h * 3600000) AS hour_start, n AS peak, t AS peak_ts
FROM h JOIN m ON m.t // 3600000 = h
QUALIFY row_number() OVER (PARTITION BY h ORDER BY n DESC, t) = 1
"""

FIND_EVENT_PATTERN_SQL = """
WITH e AS (
  SELECT DISTINCT userId, ts, sessionId, itemInSession, page FROM event_log
  WHERE userId <> '' AND page IN ('Home', 'NextSong', 'Downgrade')),
n AS (
  SELECT *, row_number() OVER w AS i,
         max(CASE WHEN page <> 'NextSong' THEN struct_pack(ts, sessionId, itemInSession, page) END)
           OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS b,
         count(*) FILTER (WHERE page = 'NextSong') OVER w AS p
  FROM e WINDOW w AS (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, page))
SELECT d.userId, h.ts AS home_ts, d.p - h.p AS plays, d.ts AS downgrade_ts, d.sessionId, d.itemInSession
FROM n d JOIN n h ON h.userId = d.userId AND struct_pack(h.ts, h.sessionId, h.itemInSession, h.page) = d.b
WHERE d.page = 'Downgrade' AND h.page = 'Home' AND d.p - h.p >= 3
"""

UNUSUAL_PLAY_HOURS_SQL = """
WITH c AS (SELECT ts // 3600000 AS h, count(DISTINCT (sessionId, itemInSession)) AS n
           FROM event_log WHERE page = 'NextSong' GROUP BY 1),
h AS (SELECT unnest(generate_series((SELECT min(h) FROM c), (SELECT max(h) FROM c))) AS h),
a AS (SELECT h, coalesce(n, 0) AS n FROM h LEFT JOIN c USING (h)),
m AS (SELECT *, median(n) OVER (PARTITION BY h % 24) AS m FROM a),
s AS (SELECT *, median(abs(n - m)) OVER (PARTITION BY h % 24) AS s FROM m)
SELECT epoch_ms(h * 3600000) AS hour_start, n AS plays, m AS expected, s AS spread,
       abs(n - m) > 6 * greatest(s, 1) AS unusual FROM s
"""
