"""Daily event CSV exports turned into query-specific keyed tables.

Each keyed table holds one row per (partition key, clustering key): a later upload of an
existing key replaces the stored row. Tables are bucketed by their partition key and sorted
inside each bucket by the clustering key, so a lookup by key reads one bucket and the rows
of one partition come back in clustering order. Spark reads one bucket only if there is a single
bucket column, so a key of two columns is bucketed by a hash of both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.text import strict_double, strict_int
from encore.functions.time import file_date
from encore.operators.filters import compact_play_events
from encore.operators.keys import last_per_key
from encore.operators.loads import upsert_last_wins
from encore.schemas import COMPACT_PLAY_FIELDS
from encore.session import join_path, scratch_path
from encore.sinks.files import sink_csv_header, sink_csv_quoted, sink_parquet
from encore.sinks.tables import ensure_namespace, sink_keyed
from encore.sources.csv import parse_csv_lines
from encore.sources.tables import event_csv_lines, song_records

UPLOAD_ORDER = ["file_name", "line_no"]
INT_FIELDS = ["itemInSession", "sessionId", "userId"]
DOUBLE_FIELDS = ["length"]

# Keyed table layouts: (partition key, clustering key, payload).
PLAYS_BY_SESSION = (["sessionId"], ["itemInSession"], ["artist", "song", "length"])
PLAYS_BY_USER_SESSION = (["userId", "sessionId"], ["itemInSession"],
                         ["artist", "song", "firstName", "lastName"])
LISTENERS_BY_SONG = (["song"], ["userId"], ["firstName", "lastName"])
KEYED_TABLES = {"plays_by_session": PLAYS_BY_SESSION,
                "plays_by_user_session": PLAYS_BY_USER_SESSION,
                "listeners_by_song": LISTENERS_BY_SONG}
USER_SESSION = "user_session"  # hash of userId and sessionId
ROWS_PER_BUCKET = 2_000_000
UPSERT_CUTOFF = "2018-11-15"


def compact_records(lines: DataFrame) -> DataFrame:
    """Play records of the CSV export with the eleven compact fields, as text."""
    return compact_play_events(parse_csv_lines(lines))


def cast_with_rejects(compact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows for keyed loading, and the rejected rows with the reason they failed."""
    typed = compact.select(
        "file_name", "line_no",
        *[(strict_int(c) if c in INT_FIELDS else strict_double(c) if c in DOUBLE_FIELDS
           else F.col(c)).alias(c) for c in COMPACT_PLAY_FIELDS],
        *[F.col(c).alias(f"_raw_{c}") for c in INT_FIELDS + DOUBLE_FIELDS])
    problems = [F.when(F.col(c).isNull(), F.concat(F.lit(f"{c} is not a number: '"),
                                                  F.col(f"_raw_{c}"), F.lit("'")))
                for c in INT_FIELDS + DOUBLE_FIELDS]
    reasoned = typed.withColumn("_reason", F.concat_ws("; ", *problems))
    accepted = reasoned.where(F.col("_reason") == "").select("file_name", "line_no",
                                                             *COMPACT_PLAY_FIELDS)
    rejects = reasoned.where(F.col("_reason") != "").select(
        "file_name", "line_no", F.col("_reason").alias("reason"))
    return accepted, rejects


def keyed_rows(accepted: DataFrame, layout) -> DataFrame:
    """One row per (partition key, clustering key): the last in upload order."""
    pk, ck, payload = layout
    return last_per_key(accepted, pk + ck, UPLOAD_ORDER, pk + ck + payload).select(
        *pk, *ck, *payload)


def store_keyed_table(accepted: DataFrame, name: str, target: str, namespace: str,
                      buckets: int | None = None) -> DataFrame:
    """Write one keyed table from stored typed rows and return it as stored.

    Unless given, the number of buckets follows the number of rows.
    """
    spark = accepted.sparkSession
    pk, ck, _ = KEYED_TABLES[name]
    rows, bucket_key = keyed_rows(accepted, KEYED_TABLES[name]), pk
    if len(pk) > 1:
        rows, bucket_key = rows.withColumn(USER_SESSION, F.xxhash64(*pk)), [USER_SESSION]
    ensure_namespace(spark, namespace)
    table = f"{namespace}.{name}_{target.rstrip('/').rsplit('-', 1)[-1]}"
    sink_keyed(rows, table, join_path(target, name), pk, ck,
               buckets or 1 + accepted.count() // ROWS_PER_BUCKET, bucket_key)
    return spark.table(table)


def store_typed_plays(spark: SparkSession, compact: DataFrame, target: str
                      ) -> tuple[DataFrame, DataFrame]:
    """Write the typed rows and the quarantine under target; returns both as stored."""
    paths = [join_path(target, name) for name in ("typed_plays", "quarantine")]
    for rows, path in zip(cast_with_rejects(compact), paths):
        sink_parquet(rows, path)
    return spark.read.parquet(paths[0]), spark.read.parquet(paths[1])


def load_keyed_tables(spark: SparkSession, lines: DataFrame, target: str,
                      namespace: str = "encore_keyed",
                      buckets: int | None = None) -> dict[str, DataFrame]:
    """Write the compact CSV, the quarantine and the three keyed tables under target."""
    compact = compact_records(lines)
    sink_csv_quoted(compact.select(*COMPACT_PLAY_FIELDS), join_path(target, "compact_plays_csv"))
    accepted, rejects = store_typed_plays(spark, compact, target)
    tables = {name: store_keyed_table(accepted, name, target, namespace, buckets)
              for name in KEYED_TABLES}
    return tables | {"quarantine": rejects}


# ---------------------------------------------------------------------------------------
# Jobs.


def parse_event_csv(spark: SparkSession, root: str) -> DataFrame:
    """The daily CSV files as one table of text fields (headers and non-CSV files skipped)."""
    return parse_csv_lines(event_csv_lines(spark, root))


def compact_play_csv(spark: SparkSession, root: str) -> DataFrame:
    """Play records with eleven fields, also written as one fully quoted CSV dataset."""
    compact = compact_records(event_csv_lines(spark, root))
    sink_csv_quoted(compact.select(*COMPACT_PLAY_FIELDS),
                    scratch_path(spark, "compact-play-csv"))
    return compact


def cast_csv_with_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Accepted, typed compact play rows; rejected rows go to a quarantine table."""
    accepted, rejects = cast_with_rejects(compact_records(event_csv_lines(spark, root)))
    sink_parquet(rejects, scratch_path(spark, "csv-quarantine"))
    return accepted


def keyed_tables_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the three keyed tables; returns the plays-by-session table as stored."""
    tables = load_keyed_tables(spark, event_csv_lines(spark, root),
                               scratch_path(spark, "keyed-tables"))
    return tables["plays_by_session"]


def keyed_upsert_last_wins(spark: SparkSession, root: str,
                           cutoff: str = UPSERT_CUTOFF) -> DataFrame:
    """Apply later files' plays to the stored plays-by-user-session table (last row wins)."""
    accepted, _ = cast_with_rejects(compact_records(event_csv_lines(spark, root)))
    dated = accepted.withColumn("_d", file_date("file_name"))
    pk, ck, payload = PLAYS_BY_USER_SESSION
    columns = pk + ck + payload
    target = scratch_path(spark, "plays-by-user-session")
    stored_path, result_path = join_path(target, "v1"), join_path(target, "v2")
    sink_parquet(keyed_rows(dated.where(F.col("_d") <= F.lit(cutoff)), PLAYS_BY_USER_SESSION),
                 stored_path)
    stored = spark.read.parquet(stored_path).select(*columns)
    batch = dated.where(F.col("_d") > F.lit(cutoff))
    updated = upsert_last_wins(stored, batch.select(*columns, *UPLOAD_ORDER), pk + ck,
                               UPLOAD_ORDER)
    sink_parquet(updated, result_path)
    return spark.read.parquet(result_path)


def _stored_lookup(spark: SparkSession, root: str, name: str) -> tuple[DataFrame, DataFrame]:
    """The typed plays and one keyed table, as stored."""
    target = scratch_path(spark, "keyed-lookup")
    accepted, _ = store_typed_plays(spark, compact_records(event_csv_lines(spark, root)), target)
    return accepted, store_keyed_table(accepted, name, target, "encore_keyed")


def session_item_lookup(spark: SparkSession, root: str, session_id: int | None = None,
                        item: int | None = None) -> DataFrame:
    """Artist, title and length played at one position of one session.

    By default the first play of the lowest session.
    """
    _, table = _stored_lookup(spark, root, "plays_by_session")
    if session_id is None:
        session_id = table.agg(F.min("sessionId")).first()[0]
    if item is None:
        item = table.where(F.col("sessionId") == F.lit(session_id)).agg(
            F.min("itemInSession")).first()[0]
    return lookup_session_item(table, session_id, item)


def user_session_playlist(spark: SparkSession, root: str, user_id: int | None = None,
                          session_id: int | None = None) -> DataFrame:
    """Every play of one listener's session, in play order; by default the first one uploaded."""
    accepted, table = _stored_lookup(spark, root, "plays_by_user_session")
    if user_id is None or session_id is None:
        first = accepted.orderBy(*UPLOAD_ORDER).first()
        user_id = first["userId"] if user_id is None and first else user_id
        session_id = first["sessionId"] if session_id is None and first else session_id
    return lookup_user_session(table, user_id, session_id)


def song_listeners(spark: SparkSession, root: str, title: str | None = None) -> DataFrame:
    """Every listener of one exact title, once per listener, by user id; by default of the first
    title uploaded."""
    accepted, table = _stored_lookup(spark, root, "listeners_by_song")
    if title is None:
        first = accepted.orderBy(*UPLOAD_ORDER).first()
        title = first["song"] if first else None
    return lookup_song_listeners(table, title)


def csv_header_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The song catalog written as CSV with a header and read back with every column as text."""
    path = scratch_path(spark, "songs-csv")
    sink_csv_header(song_records(spark, root), path)
    # Texts may hold quotes and line breaks, so a record can span lines.
    return (spark.read.option("header", "true").option("inferSchema", "false")
            .option("multiLine", "true").option("escape", '"').csv(path))


# ---------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB). CSV fields are split with a regular expression: after a comma
# (one is put before the line), a field is either a quoted run with doubled quotes inside or
# a run without commas.

CSV_FIELDS_SQL = r"""
WITH l AS (
  SELECT file_name, line_no,
         regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw
  FROM event_csv_lines WHERE file_name LIKE '%.csv' AND line_no > 0),
f AS (
  SELECT file_name, line_no,
         list_transform(raw, lambda x: CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"')
                                       ELSE x END) AS v
  FROM l)
SELECT file_name, line_no, v[1] AS artist, v[2] AS auth, v[3] AS firstName, v[4] AS gender,
       v[5] AS itemInSession, v[6] AS lastName, v[7] AS length, v[8] AS level,
       v[9] AS location, v[10] AS method, v[11] AS page, v[12] AS registration,
       v[13] AS sessionId, v[14] AS song, v[15] AS status, v[16] AS ts, v[17] AS userId
FROM f
"""

PARSE_EVENT_CSV_SQL = CSV_FIELDS_SQL

COMPACT_PLAY_CSV_SQL = f"""
SELECT file_name, line_no, artist, firstName, gender, itemInSession, lastName, length, level,
       location, sessionId, song, userId
FROM ({CSV_FIELDS_SQL}) WHERE artist <> ''
"""

_INT = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"
_DOUBLE = ("CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
           "THEN TRY_CAST({c} AS DOUBLE) END")

CAST_CSV_WITH_REJECTS_SQL = f"""
WITH t AS (
  SELECT file_name, line_no, artist, firstName, gender,
         {_INT.format(c='itemInSession')} AS itemInSession, lastName,
         {_DOUBLE.format(c='length')} AS length, level, location,
         {_INT.format(c='sessionId')} AS sessionId, song, {_INT.format(c='userId')} AS userId
  FROM ({COMPACT_PLAY_CSV_SQL}))
SELECT * FROM t WHERE itemInSession IS NOT NULL AND length IS NOT NULL
  AND sessionId IS NOT NULL AND userId IS NOT NULL
"""

KEYED_TABLES_LOAD_SQL = f"""
SELECT sessionId, itemInSession, artist, song, length FROM (
  SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession
                               ORDER BY file_name DESC, line_no DESC) AS rn
  FROM ({CAST_CSV_WITH_REJECTS_SQL}))
WHERE rn = 1
"""

KEYED_UPSERT_LAST_WINS_SQL = f"""
SELECT userId, sessionId, itemInSession, artist, song, firstName, lastName FROM (
  SELECT *, row_number() OVER (PARTITION BY userId, sessionId, itemInSession
                               ORDER BY file_name DESC, line_no DESC) AS rn
  FROM ({CAST_CSV_WITH_REJECTS_SQL}))
WHERE rn = 1
"""

SESSION_ITEM_LOOKUP_SQL = f"""
WITH k AS ({KEYED_TABLES_LOAD_SQL}),
s AS (SELECT min(sessionId) AS s FROM k),
i AS (SELECT min(itemInSession) AS i FROM k, s WHERE k.sessionId = s.s)
SELECT artist, song, length FROM k, s, i WHERE k.sessionId = s.s AND k.itemInSession = i.i
"""

USER_SESSION_PLAYLIST_SQL = f"""
WITH a AS ({CAST_CSV_WITH_REJECTS_SQL}),
first AS (SELECT userId, sessionId FROM a ORDER BY file_name, line_no LIMIT 1),
k AS (SELECT * FROM (
        SELECT a.*, row_number() OVER (PARTITION BY a.userId, a.sessionId, a.itemInSession
                                       ORDER BY file_name DESC, line_no DESC) AS rn
        FROM a JOIN first USING (userId, sessionId))
      WHERE rn = 1)
SELECT itemInSession, artist, song, firstName, lastName FROM k ORDER BY itemInSession
"""

SONG_LISTENERS_SQL = f"""
WITH a AS ({CAST_CSV_WITH_REJECTS_SQL}),
first AS (SELECT song FROM a ORDER BY file_name, line_no LIMIT 1),
k AS (SELECT * FROM (
        SELECT a.*, row_number() OVER (PARTITION BY a.song, a.userId
                                       ORDER BY file_name DESC, line_no DESC) AS rn
        FROM a JOIN first USING (song))
      WHERE rn = 1)
SELECT userId, firstName, lastName FROM k ORDER BY userId
"""

CSV_HEADER_ROUNDTRIP_SQL = """
SELECT NULLIF(song_id, '') AS song_id, NULLIF(title, '') AS title,
       NULLIF(artist_id, '') AS artist_id, NULLIF(artist_name, '') AS artist_name,
       NULLIF(artist_location, '') AS artist_location,
       CAST(artist_latitude AS VARCHAR) AS artist_latitude,
       CAST(artist_longitude AS VARCHAR) AS artist_longitude,
       CAST(duration AS VARCHAR) AS duration, CAST(year AS VARCHAR) AS year,
       CAST(num_songs AS VARCHAR) AS num_songs, song_file
FROM song_records
"""


# ---------------------------------------------------------------------------------------
# Lookups against the stored keyed tables; each filters on the table's bucket column, so
# only one bucket is read.


def lookup_session_item(plays_by_session: DataFrame, session_id: int, item: int) -> DataFrame:
    """Artist, song and length at one position of one session (zero or one row)."""
    return plays_by_session.where((F.col("sessionId") == F.lit(session_id))
                                  & (F.col("itemInSession") == F.lit(item))).select(
        "artist", "song", "length")


def lookup_user_session(plays_by_user_session: DataFrame, user_id: int,
                        session_id: int) -> DataFrame:
    """One listener's session in play order."""
    bucket = F.xxhash64(F.lit(user_id).cast("int"), F.lit(session_id).cast("int"))
    return (plays_by_user_session.where((F.col(USER_SESSION) == bucket)
                                        & (F.col("userId") == F.lit(user_id))
                                        & (F.col("sessionId") == F.lit(session_id)))
            .select("itemInSession", "artist", "song", "firstName", "lastName")
            .orderBy("itemInSession"))


def lookup_song_listeners(listeners_by_song: DataFrame, song: str) -> DataFrame:
    """Listeners of one exact title, one row per user id, by user id."""
    return (listeners_by_song.where(F.col("song") == F.lit(song))
            .select("userId", "firstName", "lastName").orderBy("userId"))
