"""Integrity checks of the star schema, reported as violation tables.

Plain Parquet tables enforce neither NOT NULL nor keys, so each declared constraint becomes a
query returning the rows that break it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.functions.time import timestamp_text_ms
from encore.operators.quality import (check_foreign_key, check_not_null, check_primary_key,
                                      union_all)
from encore.plans.star import (LAKE, WAREHOUSE, dim_artists, dim_songs, dim_time, dim_users,
                               fact_songplays, warehouse_fact_rows)
from encore.session import ensure_checkpoint_dir
from encore.sources.tables import event_log, song_records

# Columns the warehouse declares NOT NULL, per table.
WAREHOUSE_REQUIRED = {
    "songplays": ["start_time", "user_id", "level", "song_id", "artist_id", "session_id",
                  "user_agent"],
    "users": ["user_id", "first_name", "last_name", "gender", "level"],
    "songs": ["song_id", "title", "artist_id", "year", "duration"],
    "artists": ["artist_id", "name"],
}


def lake_tables(log: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    """The lake profile's tables, as built before they are written."""
    return {"songplays": fact_songplays(log, catalog, LAKE),
            "users": dim_users(log, LAKE),
            "songs": dim_songs(catalog, LAKE),
            "artists": dim_artists(catalog, LAKE)}


def not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    """Null counts of the warehouse's required columns, checked on the lake tables."""
    tables = lake_tables(event_log(spark, root), song_records(spark, root))
    return union_all([check_not_null(tables[name], name, cols)
                      for name, cols in WAREHOUSE_REQUIRED.items()])


def primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Null or repeated key values of the lake songs, artists and users."""
    log, catalog = event_log(spark, root), song_records(spark, root)
    return union_all([
        check_primary_key(dim_songs(catalog, LAKE), "songs", "song_id"),
        check_primary_key(dim_artists(catalog, LAKE), "artists", "artist_id"),
        check_primary_key(dim_users(log, LAKE), "users", "user_id"),
    ])


def foreign_key_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse fact keys that have no row in their dimension."""
    log, catalog = event_log(spark, root), song_records(spark, root)
    ensure_checkpoint_dir(spark)
    fact = warehouse_fact_rows(log, catalog).checkpoint()  # each check reads it
    return union_all([
        check_foreign_key(fact, "user_id", dim_users(log, WAREHOUSE), "user_id"),
        check_foreign_key(fact, "song_id", dim_songs(catalog, WAREHOUSE), "song_id"),
        check_foreign_key(fact, "artist_id", dim_artists(catalog, WAREHOUSE), "artist_id"),
        check_foreign_key(fact, "start_time", dim_time(fact, WAREHOUSE), "start_time",
                          as_text=timestamp_text_ms),
    ])


# ---------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB).

LAKE_FACT_ROWS_SQL = """
SELECT epoch_ms(e.ts - ((e.ts % 1000) + 1000) % 1000) AS start_time, e.userId AS user_id,
       e.level, s.song_id, s.artist_id, CAST(e.sessionId AS INTEGER) AS session_id,
       e.location, e.userAgent AS user_agent
FROM event_log e
JOIN (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records) s
  ON s.title = e.song
WHERE e.page = 'NextSong'
"""
_LAKE_USERS_SQL = """
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender,
       level FROM event_log WHERE page = 'NextSong'
"""
_LAKE_SONGS_SQL = "SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records"
_LAKE_ARTISTS_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude FROM song_records
"""
_LAKE_SQL = {"songplays": LAKE_FACT_ROWS_SQL, "users": _LAKE_USERS_SQL, "songs": _LAKE_SONGS_SQL,
             "artists": _LAKE_ARTISTS_SQL}

NOT_NULL_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM ({_LAKE_SQL[t]})"
    for t, cols in WAREHOUSE_REQUIRED.items() for c in cols)

PRIMARY_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, count(*) AS row_count "
    f"FROM ({_LAKE_SQL[t]}) GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"
    for t, k in (("songs", "song_id"), ("artists", "artist_id"), ("users", "user_id")))


def _foreign_key_orphans_sql() -> str:
    from encore.plans.star import (SONGS_DISTINCT_SQL, TIME_WAREHOUSE_SQL, USERS_DISTINCT_SQL,
                                   ARTISTS_DISTINCT_SQL, WAREHOUSE_FACT_ROWS_SQL)
    checks = [("user_id", USERS_DISTINCT_SQL, "CAST(user_id AS VARCHAR)"),
              ("song_id", SONGS_DISTINCT_SQL, "song_id"),
              ("artist_id", ARTISTS_DISTINCT_SQL, "artist_id"),
              ("start_time", TIME_WAREHOUSE_SQL,
               "strftime(start_time, '%Y-%m-%d %H:%M:%S.%g')")]
    parts = [f"""SELECT '{c}' AS fk_column, {text} AS value, count(*) AS fact_rows
FROM ({WAREHOUSE_FACT_ROWS_SQL}) f
WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {c} FROM ({dim}) WHERE {c} IS NOT NULL)
GROUP BY {c}""" for c, dim, text in checks]
    return "\nUNION ALL\n".join(parts)


FOREIGN_KEY_ORPHANS_SQL = _foreign_key_orphans_sql()
