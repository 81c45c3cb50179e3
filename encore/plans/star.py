"""Star-schema tables (songplays, users, songs, artists, time) in three load profiles.

The profiles give different answers on the same input, by design:

* ``incremental``: the first record per key wins (catalog by song_file, plays by arrival);
  plays resolve songs by title, artist name and length with a left join; times keep
  milliseconds; ids follow arrival order.
* ``warehouse``: distinct rows with required columns present; plays pair with catalog
  records on artist name and title (inner); the weekday is a digit string with Sunday '0'.
* ``lake``: plain distinct rows; plays pair with songs on title only; times are truncated
  to the second; user ids stay text; the weekday is an integer with Sunday 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.time import calendar_parts, weekday_label
from encore.operators.joins import (join_artist_title, join_left_lookup, join_song_artist,
                                    join_title)
from encore.operators.keys import (arrival_ordered_ids, first_per_key, surrogate_identity,
                                   surrogate_monotonic)
from encore.plans.common import (plays, with_arrival, with_int_user, with_start_time_ms,
                                 with_start_time_second)
from encore.session import ensure_checkpoint_dir, scratch_path
from encore.sinks.files import sink_parquet_partitioned
from encore.sources.parquet import scan_parquet_partitioned
from encore.sources.tables import event_log, song_records

INCREMENTAL, WAREHOUSE, LAKE = "incremental", "warehouse", "lake"
SONG_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
ARTIST_COLUMNS = ["artist_id", "name", "location", "latitude", "longitude"]
USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
FACT_COLUMNS = ["songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
                "session_id", "location", "user_agent"]


def _artist_projection(catalog: DataFrame) -> DataFrame:
    return catalog.select("artist_id", F.col("artist_name").alias("name"),
                          F.col("artist_location").alias("location"),
                          F.col("artist_latitude").alias("latitude"),
                          F.col("artist_longitude").alias("longitude"))


def dim_songs(catalog: DataFrame, profile: str) -> DataFrame:
    """Song dimension: first record per song_id, or distinct song rows."""
    if profile == INCREMENTAL:
        kept = catalog.where(F.col("song_id").isNotNull() & F.col("title").isNotNull()
                             & F.col("duration").isNotNull())
        return first_per_key(kept, ["song_id"], ["song_file"], SONG_COLUMNS).select(*SONG_COLUMNS)
    rows = catalog.select(*SONG_COLUMNS)
    if profile == WAREHOUSE:
        rows = rows.dropna(how="any")
    return rows.distinct()


def dim_artists(catalog: DataFrame, profile: str) -> DataFrame:
    """Artist dimension: first record per artist_id, or distinct artist attribute rows."""
    if profile == INCREMENTAL:
        kept = catalog.where(F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull())
        first = first_per_key(kept, ["artist_id"], ["song_file"],
                              ["artist_id", "artist_name", "artist_location",
                               "artist_latitude", "artist_longitude"])
        return _artist_projection(first)
    rows = _artist_projection(catalog)
    if profile == WAREHOUSE:
        rows = rows.dropna(how="any", subset=["artist_id", "name"])
    return rows.distinct()


def dim_users(log: DataFrame, profile: str) -> DataFrame:
    """User dimension from plays: first play per user, or distinct listener rows."""
    p = plays(log)
    if profile == INCREMENTAL:
        typed = with_arrival(with_int_user(p)).where(
            F.col("user_id").isNotNull() & F.col("firstName").isNotNull()
            & F.col("lastName").isNotNull() & F.col("level").isNotNull())
        typed = typed.select("user_id", "_file_date", "log_file", "line_no",
                             F.col("firstName").alias("first_name"),
                             F.col("lastName").alias("last_name"), "gender", "level")
        return first_per_key(typed, ["user_id"], ["_file_date", "log_file", "line_no"],
                             USER_COLUMNS).select(*USER_COLUMNS)
    typed = with_int_user(p)
    user = F.col("user_id") if profile == WAREHOUSE else F.col("userId").alias("user_id")
    rows = typed.select(user, F.col("firstName").alias("first_name"),
                        F.col("lastName").alias("last_name"), "gender", "level")
    if profile == WAREHOUSE:
        rows = rows.dropna(how="any")
    return rows.distinct()


def dim_time(start_times: DataFrame, profile: str) -> DataFrame:
    """Time dimension: one row per distinct start_time with its calendar parts."""
    distinct = start_times.select("start_time").distinct()
    parts = calendar_parts("start_time")
    if profile == INCREMENTAL:
        return distinct.select("start_time", *[parts[k].alias(k) for k in
                                               ("hour", "day", "week", "month", "year")],
                               weekday_label("start_time", "name").alias("weekday"))
    if profile == WAREHOUSE:
        return distinct.select("start_time", weekday_label("start_time", "sun0").alias("weekday"),
                               *[parts[k].alias(k) for k in ("hour", "day", "week", "month", "year")])
    return distinct.select("start_time", *[parts[k].alias(k) for k in
                                           ("hour", "day", "week", "month", "year")],
                           weekday_label("start_time", "sun1").alias("weekday"))


def staged_events(log: DataFrame) -> DataFrame:
    """Warehouse staging view of the log: integer user ids and millisecond start times."""
    return with_start_time_ms(with_int_user(log))


def warehouse_fact_rows(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct warehouse fact rows (without ids): staged plays paired with staged songs on
    artist name and title, rows with a null in any column but location dropped."""
    events = staged_events(plays(log))
    songs = catalog.select(F.col("artist_name").alias("_artist_name"),
                           F.col("title").alias("_title"), "song_id", "artist_id")
    pairs = events.join(songs, (events["artist"] == songs["_artist_name"])
                        & (events["song"] == songs["_title"]), "inner")
    rows = pairs.select("start_time", "user_id", "level", "song_id", "artist_id",
                        F.col("sessionId").cast("int").alias("session_id"), "location",
                        F.col("userAgent").alias("user_agent"))
    rows = rows.dropna(how="any", subset=[c for c in rows.columns if c != "location"])
    return rows.distinct()


def first_catalog_records(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Songs and artists as a keyed insert stores them: the first record per key (by
    song_file) wins, and it is kept only when its required columns are present."""
    songs = first_per_key(catalog.where(F.col("song_id").isNotNull()), ["song_id"],
                          ["song_file"], SONG_COLUMNS)
    songs = songs.where(F.col("title").isNotNull() & F.col("duration").isNotNull())
    artists = first_per_key(catalog.where(F.col("artist_id").isNotNull()), ["artist_id"],
                            ["song_file"], ["artist_id", "artist_name", "artist_location",
                                            "artist_latitude", "artist_longitude"])
    artists = _artist_projection(artists.where(F.col("artist_name").isNotNull()))
    return songs.select(*SONG_COLUMNS), artists


def fact_songplays(log: DataFrame, catalog: DataFrame, profile: str) -> DataFrame:
    """The songplays fact of one profile."""
    p = plays(log)
    if profile == INCREMENTAL:
        kept = with_arrival(with_start_time_ms(with_int_user(p))).where(
            F.col("user_id").isNotNull())
        matched = join_left_lookup(kept, join_song_artist(*first_catalog_records(catalog)))
        ided = arrival_ordered_ids(matched, "songplay_id", "_file_date", "log_file", "line_no")
        return ided.select("songplay_id", "start_time", "user_id", "level", "song_id",
                           "artist_id", F.col("sessionId").cast("int").alias("session_id"),
                           "location", F.col("userAgent").alias("user_agent"))
    if profile == WAREHOUSE:
        ensure_checkpoint_dir(log.sparkSession)
        rows = warehouse_fact_rows(log, catalog).checkpoint()  # numbering reads the rows again
        return surrogate_identity(rows).select(*FACT_COLUMNS)
    songs = dim_songs(catalog, LAKE).select("song_id", "title", "artist_id")
    pairs = join_title(with_start_time_second(p), songs).select(
        "start_time", F.col("userId").alias("user_id"), "level", "song_id", "artist_id",
        F.col("sessionId").cast("int").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"),
        F.month("start_time").cast("int").alias("month"),
        F.year("start_time").cast("int").alias("year"))
    return surrogate_monotonic(pairs).select(*FACT_COLUMNS, "month", "year")


# ---------------------------------------------------------------------------------------
# Jobs over the stored tables.


def songs_first_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Song dimension of the incremental load (first record per song_id by song_file)."""
    return dim_songs(song_records(spark, root), INCREMENTAL)


def songs_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Song dimension of the warehouse load (distinct complete song rows)."""
    return dim_songs(song_records(spark, root), WAREHOUSE)


def artists_first_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Artist dimension of the incremental load (first record per artist_id)."""
    return dim_artists(song_records(spark, root), INCREMENTAL)


def artists_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Artist dimension of the warehouse load (distinct artist attribute rows)."""
    return dim_artists(song_records(spark, root), WAREHOUSE)


def users_first_per_key(spark: SparkSession, root: str) -> DataFrame:
    """User dimension of the incremental load (attributes of each listener's first play)."""
    return dim_users(event_log(spark, root), INCREMENTAL)


def users_distinct(spark: SparkSession, root: str) -> DataFrame:
    """User dimension of the warehouse load (one row per level a listener played at)."""
    return dim_users(event_log(spark, root), WAREHOUSE)


def time_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts of every distinct play time, milliseconds kept, weekday by name."""
    return dim_time(with_start_time_ms(plays(event_log(spark, root))), INCREMENTAL)


def time_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts of the distinct start times of the warehouse fact."""
    fact = warehouse_fact_rows(event_log(spark, root), song_records(spark, root))
    return dim_time(fact, WAREHOUSE)


def time_lake(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts of play times truncated to the second, one row per distinct time.

    The table is written partitioned by year and month, and returned as stored.
    """
    times = dim_time(with_start_time_second(plays(event_log(spark, root))), LAKE)
    path = scratch_path(spark, "lake-time")
    sink_parquet_partitioned(times, path, ["year", "month"], spread=["start_time"])
    return scan_parquet_partitioned(spark, path, times.schema).select(*times.columns)


def song_artist_lookup(spark: SparkSession, root: str) -> DataFrame:
    """(song, title, artist, artist name, duration) of songs whose artist row exists."""
    catalog = song_records(spark, root)
    return join_song_artist(dim_songs(catalog, INCREMENTAL), dim_artists(catalog, INCREMENTAL))


def match_plays_three_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Every play with at most one song equal on title, artist name and length."""
    catalog = song_records(spark, root)
    lookup = join_song_artist(dim_songs(catalog, INCREMENTAL), dim_artists(catalog, INCREMENTAL))
    p = plays(event_log(spark, root)).select("log_file", "line_no", "song", "artist", "length")
    return join_left_lookup(p, lookup).select("log_file", "line_no", "song", "artist", "length",
                                              "song_id", "artist_id")


def match_plays_artist_title(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of plays and catalog records with equal artist name and title."""
    log = event_log(spark, root).select("log_file", "line_no", "page", "artist", "song")
    catalog = song_records(spark, root).select("song_file", "song_id", "artist_id",
                                               "artist_name", "title")
    return join_artist_title(log, catalog).select("log_file", "line_no", "song_file", "song_id",
                                                  "artist_id")


def match_plays_title(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of plays and distinct catalog songs with equal title."""
    p = plays(event_log(spark, root)).select("log_file", "line_no", "song")
    songs = dim_songs(song_records(spark, root), LAKE)
    return join_title(p, songs).select("log_file", "line_no", "song_id", "artist_id", "year",
                                       "duration")


def songplay_identity_ids(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse fact rows with dense identity keys 0..n-1."""
    return fact_songplays(event_log(spark, root), song_records(spark, root), WAREHOUSE)


# ---------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for the jobs above.

STRICT_INT_USER_SQL = ("CASE WHEN regexp_full_match(userId, '[+-]?[0-9]+') "
                       "THEN TRY_CAST(userId AS INTEGER) END")
FILE_DATE_SQL = r"CAST(regexp_extract(log_file, '(\d{4}-\d{2}-\d{2})[^/]*$', 1) AS DATE)"

SONGS_FIRST_PER_KEY_SQL = """
SELECT song_id, title, artist_id, year, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY song_file) AS rn
  FROM song_records
  WHERE song_id IS NOT NULL AND title IS NOT NULL AND duration IS NOT NULL)
WHERE rn = 1
"""

SONGS_DISTINCT_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records
WHERE song_id IS NOT NULL AND title IS NOT NULL AND artist_id IS NOT NULL
  AND year IS NOT NULL AND duration IS NOT NULL
"""

ARTISTS_FIRST_PER_KEY_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY song_file) AS rn
  FROM song_records WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL)
WHERE rn = 1
"""

ARTISTS_DISTINCT_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_records WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
"""

USERS_FIRST_PER_KEY_SQL = f"""
WITH p AS (
  SELECT {STRICT_INT_USER_SQL} AS user_id, firstName, lastName, gender, level,
         log_file, line_no, {FILE_DATE_SQL} AS file_date
  FROM event_log WHERE page = 'NextSong')
SELECT user_id, firstName AS first_name, lastName AS last_name, gender, level FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY file_date, log_file, line_no) AS rn
  FROM p WHERE user_id IS NOT NULL AND firstName IS NOT NULL AND lastName IS NOT NULL
    AND level IS NOT NULL)
WHERE rn = 1
"""

USERS_DISTINCT_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT {STRICT_INT_USER_SQL} AS user_id, firstName AS first_name, lastName AS last_name,
         gender, level
  FROM event_log WHERE page = 'NextSong')
WHERE user_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
  AND gender IS NOT NULL AND level IS NOT NULL
"""

CALENDAR_SQL = """CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(dayofmonth(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week,
       CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year"""

TIME_INCREMENTAL_SQL = f"""
WITH t AS (SELECT DISTINCT epoch_ms(ts) AS start_time FROM event_log WHERE page = 'NextSong')
SELECT start_time, {CALENDAR_SQL}, dayname(start_time) AS weekday FROM t
"""

WAREHOUSE_FACT_ROWS_SQL = f"""
WITH e AS (
  SELECT *, epoch_ms(ts) AS start_time, {STRICT_INT_USER_SQL} AS user_id
  FROM event_log WHERE page = 'NextSong')
SELECT DISTINCT e.start_time, e.user_id, e.level, s.song_id, s.artist_id,
       CAST(e.sessionId AS INTEGER) AS session_id, e.location, e.userAgent AS user_agent
FROM e JOIN song_records s ON s.artist_name = e.artist AND s.title = e.song
WHERE e.user_id IS NOT NULL AND e.level IS NOT NULL AND s.song_id IS NOT NULL
  AND s.artist_id IS NOT NULL AND e.sessionId IS NOT NULL AND e.userAgent IS NOT NULL
"""

TIME_WAREHOUSE_SQL = f"""
WITH t AS (SELECT DISTINCT start_time FROM ({WAREHOUSE_FACT_ROWS_SQL}))
SELECT start_time, CAST(dayofweek(start_time) AS VARCHAR) AS weekday, {CALENDAR_SQL} FROM t
"""

TIME_LAKE_SQL = """
WITH t AS (SELECT DISTINCT epoch_ms(ts - ((ts % 1000) + 1000) % 1000) AS start_time
           FROM event_log WHERE page = 'NextSong')
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(dayofmonth(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week,
       CAST(month(start_time) AS INTEGER) AS month, CAST(year(start_time) AS INTEGER) AS year,
       CAST(dayofweek(start_time) + 1 AS INTEGER) AS weekday
FROM t
"""

SONG_ARTIST_LOOKUP_SQL = f"""
SELECT s.song_id, s.title, s.artist_id, a.name AS artist_name, s.duration
FROM ({SONGS_FIRST_PER_KEY_SQL}) s JOIN ({ARTISTS_FIRST_PER_KEY_SQL}) a USING (artist_id)
"""

MATCH_PLAYS_THREE_ATTRIBUTES_SQL = f"""
WITH best AS (
  SELECT title, artist_name, duration, min(song_id) AS song_id,
         arg_min(artist_id, song_id) AS artist_id
  FROM ({SONG_ARTIST_LOOKUP_SQL}) GROUP BY title, artist_name, duration)
SELECT p.log_file, p.line_no, p.song, p.artist, p.length, b.song_id, b.artist_id
FROM event_log p LEFT JOIN best b
  ON p.song = b.title AND p.artist = b.artist_name AND p.length = b.duration
WHERE p.page = 'NextSong'
"""

MATCH_PLAYS_ARTIST_TITLE_SQL = """
SELECT e.log_file, e.line_no, s.song_file, s.song_id, s.artist_id
FROM event_log e JOIN song_records s ON s.artist_name = e.artist AND s.title = e.song
WHERE e.page = 'NextSong'
"""

MATCH_PLAYS_TITLE_SQL = """
WITH songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records)
SELECT e.log_file, e.line_no, s.song_id, s.artist_id, s.year, s.duration
FROM event_log e JOIN songs s ON s.title = e.song
WHERE e.page = 'NextSong'
"""
