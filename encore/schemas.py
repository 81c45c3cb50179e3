"""Declared schemas of the inputs, staging tables and star-schema outputs."""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType, DateType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One song catalog record, all fields nullable; field names as the JSON files spell them.
SONG_JSON = _schema(
    ("song_id", StringType()), ("title", StringType()), ("artist_id", StringType()),
    ("artist_name", StringType()), ("artist_location", StringType()),
    ("artist_latitude", DoubleType()), ("artist_longitude", DoubleType()),
    ("duration", DoubleType()), ("year", IntegerType()), ("num_songs", IntegerType()),
)

# The eighteen fields of one activity-log event, as a JSON reader infers them.
LOG_EVENT_FIELDS = ["artist", "auth", "firstName", "gender", "itemInSession", "lastName",
                    "length", "level", "location", "method", "page", "registration",
                    "sessionId", "song", "status", "ts", "userAgent", "userId"]

LOG_JSON = _schema(
    ("artist", StringType()), ("auth", StringType()), ("firstName", StringType()),
    ("gender", StringType()), ("itemInSession", LongType()), ("lastName", StringType()),
    ("length", DoubleType()), ("level", StringType()), ("location", StringType()),
    ("method", StringType()), ("page", StringType()), ("registration", DoubleType()),
    ("sessionId", LongType()), ("song", StringType()), ("status", LongType()),
    ("ts", LongType()), ("userAgent", StringType()), ("userId", StringType()),
)

# Field order of the daily CSV export: the log fields without userAgent.
CSV_EVENT_FIELDS = ["artist", "auth", "firstName", "gender", "itemInSession", "lastName",
                    "length", "level", "location", "method", "page", "registration",
                    "sessionId", "song", "status", "ts", "userId"]

# The eleven fields kept in the compact play CSV, in file order.
COMPACT_PLAY_FIELDS = ["artist", "firstName", "gender", "itemInSession", "lastName", "length",
                       "level", "location", "sessionId", "song", "userId"]

# Staging table of events loaded through a list of JSON paths: (column, JSON field, type).
STAGING_EVENT_MAPPING = [
    ("artist", "artist", "string"), ("auth", "auth", "string"),
    ("firstname", "firstName", "string"), ("gender", "gender", "string"),
    ("iteminsession", "itemInSession", "int"), ("lastname", "lastName", "string"),
    ("length", "length", "double"), ("level", "level", "string"),
    ("location", "location", "string"), ("method", "method", "string"),
    ("page", "page", "string"), ("registration", "registration", "double"),
    ("sessionid", "sessionId", "int"), ("song", "song", "string"),
    ("status", "status", "int"), ("ts", "ts", "epoch_ms"),
    ("useragent", "userAgent", "string"), ("userid", "userId", "int"),
]

STAGING_EVENTS = _schema(*[(c, {"string": StringType(), "int": IntegerType(),
                                 "double": DoubleType(), "epoch_ms": TimestampNTZType()}[t])
                           for c, _, t in STAGING_EVENT_MAPPING])

# Staging table of songs, columns in the order the warehouse declares them.
STAGING_SONGS = _schema(
    ("num_songs", IntegerType()), ("artist_id", StringType()),
    ("artist_latitude", DoubleType()), ("artist_longitude", DoubleType()),
    ("artist_location", StringType()), ("artist_name", StringType()),
    ("song_id", StringType()), ("title", StringType()), ("duration", DoubleType()),
    ("year", IntegerType()),
)

SONGPLAYS = _schema(
    ("songplay_id", LongType()), ("start_time", TimestampNTZType()),
    ("user_id", IntegerType()), ("level", StringType()), ("song_id", StringType()),
    ("artist_id", StringType()), ("session_id", IntegerType()), ("location", StringType()),
    ("user_agent", StringType()),
)
USERS = _schema(("user_id", IntegerType()), ("first_name", StringType()),
                ("last_name", StringType()), ("gender", StringType()), ("level", StringType()))
SONGS = _schema(("song_id", StringType()), ("title", StringType()), ("artist_id", StringType()),
                ("year", IntegerType()), ("duration", DoubleType()))
ARTISTS = _schema(("artist_id", StringType()), ("name", StringType()),
                  ("location", StringType()), ("latitude", DoubleType()),
                  ("longitude", DoubleType()))
TIME_INCREMENTAL = _schema(("start_time", TimestampNTZType()), ("hour", IntegerType()),
                           ("day", IntegerType()), ("week", IntegerType()),
                           ("month", IntegerType()), ("year", IntegerType()),
                           ("weekday", StringType()))
TIME_WAREHOUSE = _schema(("start_time", TimestampNTZType()), ("weekday", StringType()),
                         ("hour", IntegerType()), ("day", IntegerType()),
                         ("week", IntegerType()), ("month", IntegerType()),
                         ("year", IntegerType()))
TIME_LAKE = _schema(("start_time", TimestampNTZType()), ("hour", IntegerType()),
                    ("day", IntegerType()), ("week", IntegerType()),
                    ("weekday", IntegerType()), ("year", IntegerType()),
                    ("month", IntegerType()))

PLAY_DATE = DateType()

# The log's events once each, partitioned by the day they happened.
CURATED_EVENTS = StructType([StructField("event_date", DateType(), True), *[
    LOG_JSON[name] for name in LOG_EVENT_FIELDS]] + [
    StructField("log_file", StringType(), True), StructField("line_no", IntegerType(), True)])

# What the level history keeps of each play, and its periods.
LEVEL_PLAYS = _schema(("user_id", IntegerType()), ("level", StringType()), ("ts", LongType()),
                      ("sessionId", LongType()), ("itemInSession", LongType()),
                      ("_file_date", DateType()), ("log_file", StringType()),
                      ("line_no", IntegerType()))
LEVEL_HISTORY = _schema(("user_id", IntegerType()), ("period_no", IntegerType()),
                        ("level", StringType()), ("valid_from", TimestampNTZType()),
                        ("valid_to", TimestampNTZType()))
