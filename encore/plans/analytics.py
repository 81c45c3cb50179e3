"""Behavioural questions over the activity log: when people listen, whom they play, what
logged-out visitors never see, and how listening splits between marker events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from encore.functions.text import flag_event, lowercase
from encore.functions.time import epoch_ms_to_second, epoch_ms_to_timestamp
from encore.functions.udfs import register_sql_function
from encore.operators import aggregates as agg
from encore.operators.filters import (HOME_PAGE, drop_missing, filter_any_page,
                                      filter_non_empty, filter_user_activity)
from encore.operators.joins import join_anti_unvisited, join_max_ties
from encore.operators.keys import first_per_key
from encore.operators.ordering import limit_rows, sort_distinct_values, top_artists
from encore.operators.sets import except_pages
from encore.operators.sketches import approx_distinct, frequent_items
from encore.operators.windows import window_period_rows, window_phase_range
from encore.plans.common import plays
from encore.sources.tables import event_log, song_records

DEFAULT_USER = "77"
DESCRIBED_COLUMNS = ["length", "itemInSession", "registration", "sessionId", "status", "ts"]


def play_start_times_ms(spark: SparkSession, root: str) -> DataFrame:
    """Each play's epoch-millisecond time as a UTC timestamp, milliseconds kept."""
    return plays(event_log(spark, root)).select(
        "log_file", "line_no", "ts", epoch_ms_to_timestamp("ts").alias("start_time"))


def play_start_times_second(spark: SparkSession, root: str) -> DataFrame:
    """Each play's time truncated to the whole second, as the lake load stores it."""
    return plays(event_log(spark, root)).select(
        "log_file", "line_no", "ts", epoch_ms_to_second("ts").alias("start_time"))


def calendar_parts_of_plays(spark: SparkSession, root: str) -> DataFrame:
    """Hour, day, ISO week, month and year of every distinct play time."""
    from encore.plans.star import INCREMENTAL, dim_time
    from encore.plans.common import with_start_time_ms
    t = dim_time(with_start_time_ms(plays(event_log(spark, root))), INCREMENTAL)
    return t.select("start_time", "hour", "day", "week", "month", "year")


def weekday_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct play time's weekday as a name, a Sunday-0 digit and a Sunday-1 number."""
    from encore.functions.time import weekday_label
    times = plays(event_log(spark, root)).select(
        epoch_ms_to_timestamp("ts").alias("start_time")).distinct()
    return times.select("start_time",
                        weekday_label("start_time", "name").alias("weekday_name"),
                        weekday_label("start_time", "sun0").alias("weekday_sun0"),
                        weekday_label("start_time", "sun1").alias("weekday_sun1"))


def lowercase_titles(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog title with its lower-cased form; the source table is not changed."""
    return song_records(spark, root).select("song_file", "title",
                                            lowercase("title").alias("title_lower"))


def preview_rows(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Any n rows of the activity log, all columns."""
    return limit_rows(event_log(spark, root), n)


def plays_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Plays per UTC hour of day, in hour order."""
    return agg.plays_per_hour(plays(event_log(spark, root)))


HOUR_FUNCTION = "encore_hour_of_day"


def hourly_counts_registered_function(spark: SparkSession, root: str) -> DataFrame:
    """Plays per hour through an hour function registered by name and called from SQL.

    The function is a SQL function, so Spark inlines its body and the count stays in
    generated JVM code.
    """
    register_sql_function(spark, HOUR_FUNCTION, "ms BIGINT", "INT",
                          "CAST(pmod(floor(ms / 3600000), 24) AS INT)")
    return spark.sql(
        f"SELECT {HOUR_FUNCTION}(ts) AS hour, count(*) AS plays FROM {{log}} "
        f"WHERE page = 'NextSong' GROUP BY {HOUR_FUNCTION}(ts) ORDER BY hour",
        log=event_log(spark, root))


def plays_per_artist(spark: SparkSession, root: str) -> DataFrame:
    """Rows naming each artist value, over all pages; the null group counts 0."""
    return agg.plays_per_artist(event_log(spark, root))


def top_artist(spark: SparkSession, root: str) -> DataFrame:
    """The most played artist (ties go to the smallest name) and its count."""
    return top_artists(event_log(spark, root), 1)


def top_artists_with_ties(spark: SparkSession, root: str) -> DataFrame:
    """Every artist whose count equals the highest count."""
    log = event_log(spark, root)
    counts = (log.where(F.col("artist").isNotNull()).groupBy("artist")
              .agg(F.count(F.lit(1)).alias("plays")))
    return join_max_ties(counts)


def count_title_plays(spark: SparkSession, root: str, title: str | None = None) -> DataFrame:
    """How often one exact title was played; by default the title of the first play."""
    log = event_log(spark, root)
    if title is None:
        first = first_per_key(plays(log).withColumn("_k", F.lit(0)), ["_k"],
                              ["log_file", "line_no"], ["song"]).first()
        title = first["song"] if first else None
    if title is None:
        return log.agg(F.lit(0).cast("long").alias("plays")).select(
            F.lit(None).cast("string").alias("title"), "plays")
    return agg.count_song_plays(log, title)


def distinct_female_users(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct listeners reported as female."""
    return agg.count_distinct_users(event_log(spark, root), "F", "female_users")


def pages_unvisited_anonymous_join(spark: SparkSession, root: str) -> DataFrame:
    """Pages that logged-out visitors never visited, by an anti-join of page lists."""
    return join_anti_unvisited(event_log(spark, root), "")


def pages_unvisited_anonymous_except(spark: SparkSession, root: str) -> DataFrame:
    """Pages that logged-out visitors never visited, as a set difference (null is a value)."""
    return except_pages(event_log(spark, root), "")


def describe_log_columns(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of the numeric log columns."""
    return agg.describe_columns(event_log(spark, root), DESCRIBED_COLUMNS)


TEXT_COLUMNS = ["artist", "auth", "firstName", "gender", "lastName", "level", "location", "method",
                "page", "song", "userAgent", "userId"]


def describe_text_columns(spark: SparkSession, root: str) -> DataFrame:
    """Number of values, smallest and largest value of the log's text columns."""
    return agg.describe_text_columns(event_log(spark, root), TEXT_COLUMNS)


def artist_retention(spark: SparkSession, root: str) -> DataFrame:
    """Artists by the number of listeners who came back to them in another week."""
    p = plays(event_log(spark, root)).where("artist is not null and userId <> ''")
    # Epoch day 4 was a Monday.
    week = F.floor((F.floor(F.col("ts") / 86_400_000) - 4) / 7)
    weeks = p.groupBy("artist", "userId").agg(F.min(week).alias("first"), F.max(week).alias("last"))
    counts = weeks.groupBy("artist").agg(F.count("*").alias("listeners"),
                                         F.count_if(F.col("first") < F.col("last")).alias("returning_listeners"))
    # Ranks come from the few distinct counts, so artists are not sorted in one task.
    sizes = counts.groupBy("returning_listeners").agg(F.count("*").alias("artists"))
    above = Window.orderBy(F.desc("returning_listeners")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = sizes.select("returning_listeners", (F.coalesce(F.sum("artists").over(above), F.lit(0)) + 1)
                         .cast("int").alias("rank"))
    return counts.join(ranks, "returning_listeners").select("artist", "listeners", "returning_listeners", "rank")


WEEK_MS = 7 * 86_400_000


def artist_payout_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each paying listener's monthly fee of 1, split over the artists they played.

    Plays are counted per listener and artist first, so a busy listener is one row per artist.
    """
    month = F.trunc(F.to_date(epoch_ms_to_timestamp("ts")), "month")
    own = (plays(event_log(spark, root)).where("level = 'paid' AND artist IS NOT NULL AND userId <> ''")
           .select(month.alias("month"), "userId", "artist", "sessionId", "itemInSession").distinct()
           .groupBy("month", "userId", "artist").agg(F.count(F.lit(1)).alias("plays")))
    fee = F.col("plays") / F.sum("plays").over(Window.partitionBy("month", "userId"))
    artists = own.withColumn("_fee", fee).groupBy("month", "artist").agg(
        F.sum("plays").alias("plays"), F.count(F.lit(1)).alias("listeners"), F.sum("_fee").alias("payout"))
    payers = own.groupBy("month").agg(F.count_distinct("userId").alias("_payers"))
    return artists.join(payers, "month").withColumn("payout_share", F.col("payout") / F.col("_payers")).drop("_payers")


def churn_after_downgrade(spark: SparkSession, root: str) -> DataFrame:
    """Plays of a listener in the week before and the week after each submitted downgrade."""
    log = event_log(spark, root)
    known = log.where("userId <> ''")
    downgrades = known.where(F.col("page") == "Submit Downgrade").select(
        "userId", F.col("ts").alias("downgrade_ts")).distinct()
    played = plays(known).groupBy("userId", "sessionId", "itemInSession").agg(F.min("ts").alias("ts"))
    near = (F.col("ts") > F.col("downgrade_ts") - WEEK_MS) & (F.col("ts") <= F.col("downgrade_ts") + WEEK_MS)
    before = F.col("ts") <= F.col("downgrade_ts")
    counts = downgrades.join(played, "userId").where(near).groupBy("userId", "downgrade_ts").agg(
        F.count_if(before).alias("plays_before"), F.count_if(~before).alias("plays_after"))
    span = log.agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    return (downgrades.join(counts, ["userId", "downgrade_ts"], "left").crossJoin(F.broadcast(span))  # one row
            .select("userId", "downgrade_ts", F.coalesce("plays_before", F.lit(0)).alias("plays_before"),
                    F.coalesce("plays_after", F.lit(0)).alias("plays_after"),
                    ((F.col("first") <= F.col("downgrade_ts") - WEEK_MS)
                     & (F.col("last") >= F.col("downgrade_ts") + WEEK_MS)).alias("full_weeks")))


def users_with_level_changes(spark: SparkSession, root: str) -> DataFrame:
    """Listeners who played at both levels, with their free and paid play counts."""
    from encore.functions.text import strict_int
    p = plays(event_log(spark, root)).withColumn("user_id", strict_int("userId"))
    counts = p.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count_if(F.col("level") == "free").alias("free_plays"),
        F.count_if(F.col("level") == "paid").alias("paid_plays"))
    return counts.where((F.col("free_plays") > 0) & (F.col("paid_plays") > 0))


def downgrade_phases(spark: SparkSession, root: str) -> DataFrame:
    """Each known listener's events numbered by phases between submitted downgrades."""
    log = filter_non_empty(event_log(spark, root), "userId").select(
        "log_file", "line_no", "userId", "ts", "page", "level")
    return window_phase_range(log).select("log_file", "line_no", "userId", "ts", "page",
                                          "level", "phase")


def user_timeline(spark: SparkSession, root: str, user_id: str = DEFAULT_USER) -> DataFrame:
    """One listener's events in time order with level and downgrade phase."""
    log = event_log(spark, root).where(F.col("userId") == F.lit(user_id)).select(
        "log_file", "line_no", "userId", "ts", "page", "level")
    return (window_phase_range(log)
            .select("log_file", "line_no", "ts", "page", "level", "phase")
            .orderBy("ts", "log_file", "line_no"))


def user_activity(spark: SparkSession, root: str, user_id: str = DEFAULT_USER) -> DataFrame:
    """One listener's id, first name, page and song for every event."""
    return filter_user_activity(event_log(spark, root), user_id,
                                ("log_file", "line_no", "userId", "firstName", "page", "song"))


def plays_and_home_events(spark: SparkSession, root: str) -> DataFrame:
    """Play and home-page events, the home-page ones flagged."""
    rows = filter_any_page(event_log(spark, root), ["NextSong", HOME_PAGE])
    return rows.select("log_file", "line_no", "userId", "ts", "page",
                       flag_event("page", HOME_PAGE).alias("is_home"))


def home_periods_rows_frame(spark: SparkSession, root: str) -> DataFrame:
    """Home-page periods numbered with a row-by-row running count (ties by file and line)."""
    rows = filter_any_page(event_log(spark, root), ["NextSong", HOME_PAGE]).select(
        "log_file", "line_no", "userId", "ts", "page")
    return window_period_rows(rows).select("log_file", "line_no", "userId", "ts", "page",
                                           "period")


def _home_periods_range(log: DataFrame) -> DataFrame:
    rows = filter_any_page(log, ["NextSong", HOME_PAGE]).select("userId", "ts", "page")
    return window_phase_range(rows, marker_page=HOME_PAGE, out="period")


def plays_per_home_period(spark: SparkSession, root: str) -> DataFrame:
    """Plays in each period between home-page visits, per listener."""
    return agg.plays_per_period(_home_periods_range(event_log(spark, root)))


def avg_plays_between_home_visits(spark: SparkSession, root: str) -> DataFrame:
    """Mean number of plays between home-page visits over all listeners' periods."""
    return agg.avg_of_counts(agg.plays_per_period(_home_periods_range(event_log(spark, root))))


def drop_missing_ids(spark: SparkSession, root: str) -> DataFrame:
    """Log rows with both a user id (possibly empty) and a session id."""
    return drop_missing(event_log(spark, root), ["userId", "sessionId"]).select(
        "log_file", "line_no", "userId", "sessionId")


def drop_anonymous_events(spark: SparkSession, root: str) -> DataFrame:
    """Log rows of known listeners: user id neither null nor empty."""
    return filter_non_empty(event_log(spark, root), "userId").select(
        "log_file", "line_no", "userId")


def sorted_distinct_user_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct user id values, null first, then in binary text order."""
    return sort_distinct_values(event_log(spark, root), "userId")


def session_playlists_all(spark: SparkSession, root: str) -> DataFrame:
    """Every listener session's tracks in play order, repeated deliveries counted once."""
    p = filter_non_empty(plays(event_log(spark, root)), "userId")
    one = first_per_key(p, ["sessionId", "itemInSession"], ["log_file", "line_no"],
                        ["userId", "song"])
    lists = one.groupBy("userId", "sessionId").agg(
        F.sort_array(F.collect_list(F.struct("itemInSession", "song"))).alias("_items"))
    return lists.select("userId", "sessionId",
                        F.transform("_items", lambda x: x["song"]).alias("songs"),
                        F.size("_items").cast("int").alias("plays"))


def approx_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct active listeners per UTC day, from mergeable HLL sketches."""
    log = filter_non_empty(event_log(spark, root), "userId")
    day = F.to_date(epoch_ms_to_timestamp("ts")).alias("day")
    return approx_distinct(log.select(day, "userId"), ["day"], "userId", 14, "users")


def approx_top_artists(spark: SparkSession, root: str) -> DataFrame:
    """Estimated ten most played artists, counts under-estimated by at most 0.1% of plays."""
    p = plays(event_log(spark, root)).where(F.col("artist").isNotNull())
    return frequent_items(p, "artist", top=10, error=0.001)


# ---------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for the jobs above.

PLAY_START_TIMES_MS_SQL = """
SELECT log_file, line_no, ts, epoch_ms(ts) AS start_time FROM event_log WHERE page = 'NextSong'
"""

PLAY_START_TIMES_SECOND_SQL = """
SELECT log_file, line_no, ts, epoch_ms(ts - ((ts % 1000) + 1000) % 1000) AS start_time
FROM event_log WHERE page = 'NextSong'
"""

CALENDAR_PARTS_SQL = """
WITH t AS (SELECT DISTINCT epoch_ms(ts) AS start_time FROM event_log WHERE page = 'NextSong')
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(dayofmonth(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week,
       CAST(month(start_time) AS INTEGER) AS month, CAST(year(start_time) AS INTEGER) AS year
FROM t
"""

WEEKDAY_LABELS_SQL = """
WITH t AS (SELECT DISTINCT epoch_ms(ts) AS start_time FROM event_log WHERE page = 'NextSong')
SELECT start_time, dayname(start_time) AS weekday_name,
       CAST(dayofweek(start_time) AS VARCHAR) AS weekday_sun0,
       CAST(dayofweek(start_time) + 1 AS INTEGER) AS weekday_sun1
FROM t
"""

LOWERCASE_TITLES_SQL = """
SELECT song_file, title, lower(title) AS title_lower FROM song_records
"""

PLAYS_PER_HOUR_SQL = """
SELECT CAST((ts // 3600000) % 24 AS INTEGER) AS hour, count(*) AS plays
FROM event_log WHERE page = 'NextSong' GROUP BY 1 ORDER BY 1
"""

PLAYS_PER_ARTIST_SQL = """
SELECT artist, count(artist) AS plays FROM event_log GROUP BY artist
"""

TOP_ARTIST_SQL = """
SELECT artist, count(*) AS plays FROM event_log WHERE artist IS NOT NULL
GROUP BY artist ORDER BY plays DESC, artist ASC LIMIT 1
"""

TOP_ARTISTS_WITH_TIES_SQL = """
WITH c AS (SELECT artist, count(*) AS plays FROM event_log WHERE artist IS NOT NULL
           GROUP BY artist)
SELECT artist, plays FROM c WHERE plays = (SELECT max(plays) FROM c)
"""

COUNT_TITLE_PLAYS_SQL = """
WITH t AS (SELECT song AS title FROM event_log WHERE page = 'NextSong'
           ORDER BY log_file, line_no LIMIT 1)
SELECT t.title, (SELECT count(*) FROM event_log e WHERE e.song = t.title) AS plays FROM t
"""

DISTINCT_FEMALE_USERS_SQL = """
SELECT count(DISTINCT userId) AS female_users FROM event_log WHERE gender = 'F'
"""

PAGES_UNVISITED_ANONYMOUS_JOIN_SQL = """
SELECT DISTINCT page FROM event_log WHERE page IS NOT NULL
  AND page NOT IN (SELECT DISTINCT page FROM event_log WHERE userId = '' AND page IS NOT NULL)
"""

PAGES_UNVISITED_ANONYMOUS_EXCEPT_SQL = """
SELECT page FROM event_log EXCEPT SELECT page FROM event_log WHERE userId = ''
"""

DESCRIBE_LOG_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}::DOUBLE) AS mean, "
    f"stddev_samp({c}::DOUBLE) AS stddev, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max "
    f"FROM event_log" for c in DESCRIBED_COLUMNS)

USERS_WITH_LEVEL_CHANGES_SQL = """
WITH p AS (SELECT CASE WHEN regexp_full_match(userId, '[+-]?[0-9]+')
                       THEN TRY_CAST(userId AS INTEGER) END AS user_id, level
           FROM event_log WHERE page = 'NextSong')
SELECT user_id, count(*) FILTER (WHERE level = 'free') AS free_plays,
       count(*) FILTER (WHERE level = 'paid') AS paid_plays
FROM p WHERE user_id IS NOT NULL GROUP BY user_id
HAVING count(*) FILTER (WHERE level = 'free') > 0 AND count(*) FILTER (WHERE level = 'paid') > 0
"""

DOWNGRADE_PHASES_SQL = """
SELECT log_file, line_no, userId, ts, page, level,
       sum(CASE WHEN page = 'Submit Downgrade' THEN 1 ELSE 0 END) OVER (
         PARTITION BY userId ORDER BY ts DESC
         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS phase
FROM event_log WHERE userId IS NOT NULL AND userId <> ''
"""

USER_TIMELINE_SQL = """
SELECT log_file, line_no, ts, page, level,
       sum(CASE WHEN page = 'Submit Downgrade' THEN 1 ELSE 0 END) OVER (
         ORDER BY ts DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS phase
FROM event_log WHERE userId = '77'
ORDER BY ts, log_file, line_no
"""

USER_ACTIVITY_SQL = """
SELECT log_file, line_no, userId, firstName, page, song FROM event_log WHERE userId = '77'
"""

PLAYS_AND_HOME_EVENTS_SQL = """
SELECT log_file, line_no, userId, ts, page, CASE WHEN page = 'Home' THEN 1 ELSE 0 END AS is_home
FROM event_log WHERE page IN ('NextSong', 'Home')
"""

HOME_PERIODS_ROWS_FRAME_SQL = """
SELECT log_file, line_no, userId, ts, page,
       sum(CASE WHEN page = 'Home' THEN 1 ELSE 0 END) OVER (
         PARTITION BY userId ORDER BY ts DESC, log_file DESC, line_no DESC
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
FROM event_log WHERE page IN ('NextSong', 'Home')
"""

PLAYS_PER_HOME_PERIOD_SQL = """
WITH r AS (
  SELECT userId, page,
         sum(CASE WHEN page = 'Home' THEN 1 ELSE 0 END) OVER (
           PARTITION BY userId ORDER BY ts DESC
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
  FROM event_log WHERE page IN ('NextSong', 'Home'))
SELECT userId, period, count(*) AS plays FROM r WHERE page = 'NextSong' GROUP BY userId, period
"""

AVG_PLAYS_BETWEEN_HOME_VISITS_SQL = f"""
SELECT avg(plays) AS avg_plays, CAST(round(avg(plays)) AS BIGINT) AS avg_plays_rounded
FROM ({PLAYS_PER_HOME_PERIOD_SQL})
"""

DROP_MISSING_IDS_SQL = """
SELECT log_file, line_no, userId, sessionId FROM event_log
WHERE userId IS NOT NULL AND sessionId IS NOT NULL
"""

DROP_ANONYMOUS_EVENTS_SQL = """
SELECT log_file, line_no, userId FROM event_log WHERE userId <> ''
"""

SORTED_DISTINCT_USER_IDS_SQL = """
SELECT DISTINCT userId FROM event_log ORDER BY userId ASC NULLS FIRST
"""

SESSION_PLAYLISTS_ALL_SQL = """
WITH one AS (
  SELECT * FROM (
    SELECT userId, sessionId, itemInSession, song,
           row_number() OVER (PARTITION BY sessionId, itemInSession
                              ORDER BY log_file, line_no) AS rn
    FROM event_log WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> '')
  WHERE rn = 1)
SELECT userId, sessionId, list(song ORDER BY itemInSession) AS songs,
       CAST(count(*) AS INTEGER) AS plays
FROM one GROUP BY userId, sessionId
"""


# ---------------------------------------------------------------------------------------
# Further questions of the same kind.


def artist_plays_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Plays per artist split by subscription level, to see what paying listeners favour."""
    p = plays(event_log(spark, root)).where(F.col("artist").isNotNull())
    return p.groupBy("artist").agg(
        F.count_if(F.col("level") == "free").alias("free_plays"),
        F.count_if(F.col("level") == "paid").alias("paid_plays"),
        F.count(F.lit(1)).alias("plays"))


def hourly_active_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC hour of day: plays and distinct known listeners who played, in hour order."""
    from encore.functions.time import hour_of_day_utc
    p = filter_non_empty(plays(event_log(spark, root)), "userId")
    return (p.groupBy(hour_of_day_utc("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("userId").alias("listeners"))
            .orderBy("hour"))


def session_length_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per level: listener sessions with plays, mean plays per session and mean minutes from
    first to last play. A session counts under the level of its first play; repeated
    deliveries count once."""
    p = filter_non_empty(plays(event_log(spark, root)), "userId")
    one = first_per_key(p, ["sessionId", "itemInSession"], ["log_file", "line_no"],
                        ["ts", "level", "log_file", "line_no"])
    sessions = one.groupBy("sessionId").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("t0"), F.max("ts").alias("t1"),
        F.min(F.struct("ts", "log_file", "line_no", "level")).alias("_first"))
    return (sessions.groupBy(F.col("_first.level").alias("level"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.avg("n").alias("avg_plays"),
                 F.avg((F.col("t1") - F.col("t0")) / F.lit(60_000.0)).alias("avg_minutes")))


ARTIST_PLAYS_BY_LEVEL_SQL = """
SELECT artist, count(*) FILTER (WHERE level = 'free') AS free_plays,
       count(*) FILTER (WHERE level = 'paid') AS paid_plays, count(*) AS plays
FROM event_log WHERE page = 'NextSong' AND artist IS NOT NULL GROUP BY artist
"""

HOURLY_ACTIVE_LISTENERS_SQL = """
SELECT CAST((ts // 3600000) % 24 AS INTEGER) AS hour, count(*) AS plays,
       count(DISTINCT userId) AS listeners
FROM event_log WHERE page = 'NextSong' AND userId <> '' GROUP BY 1 ORDER BY 1
"""

SESSION_LENGTH_STATS_SQL = """
WITH one AS (
  SELECT * FROM (
    SELECT sessionId, ts, level, log_file, line_no,
           row_number() OVER (PARTITION BY sessionId, itemInSession
                              ORDER BY log_file, line_no) AS rn
    FROM event_log WHERE page = 'NextSong' AND userId <> '')
  WHERE rn = 1),
s AS (
  SELECT sessionId, count(*) AS n, min(ts) AS t0, max(ts) AS t1,
         arg_min(level, (ts, log_file, line_no)) AS level
  FROM one GROUP BY sessionId)
SELECT level, count(*) AS sessions, avg(n) AS avg_plays, avg((t1 - t0) / 60000.0) AS avg_minutes
FROM s GROUP BY level
"""

DESCRIBE_TEXT_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, min({c}) AS min, max({c}) AS max FROM event_log"
    for c in TEXT_COLUMNS)

ARTIST_RETENTION_SQL = """
WITH w AS (SELECT artist, userId, count(DISTINCT date_trunc('week', epoch_ms(ts))) AS weeks
           FROM event_log WHERE page = 'NextSong' AND artist IS NOT NULL AND userId <> ''
           GROUP BY ALL),
     a AS (SELECT artist, count(*) AS listeners, count(*) FILTER (weeks > 1) AS returning_listeners
           FROM w GROUP BY artist)
SELECT *, rank() OVER (ORDER BY returning_listeners DESC)::INT AS rank FROM a
"""

ARTIST_PAYOUT_SHARES_SQL = """
WITH p AS (SELECT DISTINCT CAST(date_trunc('month', epoch_ms(ts)) AS DATE) AS month, userId, artist, sessionId, itemInSession
           FROM event_log WHERE page = 'NextSong' AND level = 'paid' AND artist IS NOT NULL AND userId <> ''),
c AS (SELECT month, userId, artist, count(*) AS n FROM p GROUP BY ALL),
s AS (SELECT *, n / sum(n) OVER (PARTITION BY month, userId) AS fee FROM c),
u AS (SELECT month, count(DISTINCT userId) AS payers FROM c GROUP BY month)
SELECT month, artist, CAST(sum(n) AS BIGINT) AS plays, count(*) AS listeners, sum(fee) AS payout, sum(fee) / any_value(payers) AS payout_share
FROM s JOIN u USING (month) GROUP BY month, artist
"""

CHURN_AFTER_DOWNGRADE_SQL = """
WITH d AS (SELECT DISTINCT userId, ts AS downgrade_ts FROM event_log
           WHERE page = 'Submit Downgrade' AND userId <> ''),
     p AS (SELECT userId, min(ts) AS ts FROM event_log WHERE page = 'NextSong' AND userId <> ''
           GROUP BY userId, sessionId, itemInSession),
     s AS (SELECT min(ts) AS a, max(ts) AS b FROM event_log)
SELECT d.userId, downgrade_ts,
       count(*) FILTER (p.ts > downgrade_ts - 604800000 AND p.ts <= downgrade_ts) AS plays_before,
       count(*) FILTER (p.ts > downgrade_ts AND p.ts <= downgrade_ts + 604800000) AS plays_after,
       any_value(s.a <= downgrade_ts - 604800000 AND s.b >= downgrade_ts + 604800000) AS full_weeks
FROM d LEFT JOIN p ON p.userId = d.userId CROSS JOIN s GROUP BY d.userId, downgrade_ts
"""
