"""Tables kept up to date as log files arrive: the curated events and listeners' levels.

Batches are expected in the order of their file dates. Late events may belong to any earlier day,
and files may be delivered again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.time import epoch_ms_to_timestamp
from encore.operators.keys import first_per_key
from encore.plans.common import ARRIVAL_ORDER, plays, with_arrival, with_int_user
from encore.schemas import CURATED_EVENTS, LEVEL_HISTORY, LEVEL_PLAYS
from encore.session import exists, join_path, publish, scratch_path
from encore.sinks.files import sink_parquet, sink_parquet_partitioned
from encore.sources.tables import event_log

EVENT_KEY = ["sessionId", "itemInSession"]
PLAY_ORDER = ["ts", "sessionId", "itemInSession", *ARRIVAL_ORDER]
CHUNK_MS = 3_600_000
SECOND_BATCH_FROM = "2018-11-16"


def load_curated_events(spark: SparkSession, log: DataFrame, table: str) -> DataFrame:
    """Add a batch of log files to the curated event table and return the table.

    An event is known by its session and its place in it. Its first delivery is stored as it
    came, under the UTC date on which the event happened; later deliveries are ignored, so the
    same batch may be loaded again. Only the two key columns of stored events are read. Files are
    planned by the deliveries of each day, so that first deliveries are looked for only once.
    """
    columns = [f.name for f in CURATED_EVENTS if f.name != "event_date"]
    batch = first_per_key(with_arrival(log), EVENT_KEY, ARRIVAL_ORDER, columns)
    if exists(spark, table):
        stored = spark.read.schema(CURATED_EVENTS).parquet(table)
        batch = batch.join(stored.select(*EVENT_KEY), EVENT_KEY, "left_anti")
    event_date = F.to_date(epoch_ms_to_timestamp("ts")).alias("event_date")
    sink_parquet_partitioned(batch.select("*", event_date), table, ["event_date"], mode="append",
                             spread=EVENT_KEY, counted=log.select(event_date))
    return spark.read.schema(CURATED_EVENTS).parquet(table).select(*CURATED_EVENTS.names)


def level_periods(listener_plays: DataFrame) -> DataFrame:
    """Runs of consecutive plays at one level, per listener.

    Plays are compared with the one before them inside an hour of a listener first. What is left,
    the changes and the first play of each hour, is few rows even for a listener with a large
    share of all plays, and is compared once more across hours.
    """
    hour = F.floor(F.col("ts") / CHUNK_MS)
    in_hour = Window.partitionBy("user_id", hour).orderBy(*PLAY_ORDER)
    of_listener = Window.partitionBy("user_id").orderBy(*PLAY_ORDER)

    def starts(rows: DataFrame, window) -> DataFrame:
        before = F.lag(F.struct("level")).over(window)
        return (rows.withColumn("_starts", ~F.struct("level").eqNullSafe(before))
                .where("_starts").drop("_starts"))

    periods = starts(starts(listener_plays, in_hour), of_listener)
    start = epoch_ms_to_timestamp("ts")
    return periods.select("user_id", F.row_number().over(of_listener).alias("period_no"), "level",
                          start.alias("valid_from"), F.lead(start).over(of_listener).alias("valid_to"))


def load_level_history(spark: SparkSession, log: DataFrame, target: str) -> DataFrame:
    """Add a batch of log files to the level history under target and return the history.

    Plays are stored in brief, because a late play can split or move any stored period. The periods
    of every listener in the batch are worked out again and the others are taken over; the new
    version of the history appears in one step, so a load that stopped is completed by running it
    again.
    """
    plays_path, history_path = join_path(target, "plays"), join_path(target, "history")
    batch = with_arrival(with_int_user(plays(log))).where(F.col("user_id").isNotNull())
    batch = batch.select(*LEVEL_PLAYS.names)
    new = batch
    if exists(spark, plays_path):
        stored = spark.read.schema(LEVEL_PLAYS).parquet(plays_path)
        new = batch.join(stored.select("log_file", "line_no"), ["log_file", "line_no"], "left_anti")
    new.select(*LEVEL_PLAYS.names).write.mode("append").parquet(plays_path)

    listeners = batch.select("user_id").distinct()
    known = spark.read.schema(LEVEL_PLAYS).parquet(plays_path)
    history = level_periods(known.join(listeners, "user_id", "left_semi"))
    version = 1
    if exists(spark, history_path):
        previous = latest_level_history(spark, target)
        history = history.unionByName(previous.join(listeners, "user_id", "left_anti"))
        version = 1 + _latest_version(spark, history_path)
    staged = join_path(target, f"_staged/history-{uuid.uuid4().hex[:12]}")
    sink_parquet(history, staged)
    publish(spark, staged, join_path(history_path, f"version={version}"))
    return latest_level_history(spark, target)


def _latest_version(spark: SparkSession, history_path: str) -> int:
    return spark.read.schema("version int").parquet(history_path).agg(F.max("version")).first()[0]


def latest_level_history(spark: SparkSession, target: str) -> DataFrame:
    """The newest finished version of the level history."""
    path = join_path(target, "history")
    version = _latest_version(spark, path)
    return spark.read.schema(LEVEL_HISTORY).parquet(join_path(path, f"version={version}"))


# ---------------------------------------------------------------------------------------
# Jobs.


def _two_batches(log: DataFrame) -> list[DataFrame]:
    day = F.lit(SECOND_BATCH_FROM).cast("date")
    dated = with_arrival(log)
    return [dated.where(F.col("_file_date") < day).drop("_file_date"),
            dated.where(F.col("_file_date") >= day).drop("_file_date")]


def curate_event_log(spark: SparkSession, root: str) -> DataFrame:
    """Every event once, under the day it happened; loaded as an earlier and a later batch, whose
    late events join days already written."""
    table = scratch_path(spark, "curated-events")
    for batch in _two_batches(event_log(spark, root)):
        curated = load_curated_events(spark, batch, table)
    return curated


def users_level_history(spark: SparkSession, root: str) -> DataFrame:
    """Dated free and paid periods of every listener, corrected by a later batch of files."""
    target = scratch_path(spark, "level-history")
    for batch in _two_batches(event_log(spark, root)):
        history = load_level_history(spark, batch, target)
    return history


# ---------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB).

_ARRIVED_SQL = r"""
SELECT *, CAST(regexp_extract(log_file, '(\d{4}-\d{2}-\d{2})[^/]*$', 1) AS DATE) AS file_date
FROM event_log
"""

CURATE_EVENT_LOG_SQL = f"""
SELECT CAST(epoch_ms(ts) AS DATE) AS event_date,
       {', '.join(f.name for f in CURATED_EVENTS if f.name != 'event_date')}
FROM ({_ARRIVED_SQL})
QUALIFY row_number() OVER (PARTITION BY sessionId, itemInSession
                           ORDER BY file_date, log_file, line_no) = 1
"""

USERS_LEVEL_HISTORY_SQL = f"""
WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(userId, '[+-]?[0-9]+') THEN TRY_CAST(userId AS INTEGER) END
              AS user_id
  FROM ({_ARRIVED_SQL}) WHERE page = 'NextSong'),
o AS (
  SELECT *, row_number() OVER w AS n, lag(level) OVER w AS before FROM p WHERE user_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id
               ORDER BY ts, sessionId, itemInSession, file_date, log_file, line_no)),
s AS (SELECT * FROM o WHERE n = 1 OR level IS DISTINCT FROM before)
SELECT user_id, CAST(row_number() OVER w AS INTEGER) AS period_no, level,
       epoch_ms(ts) AS valid_from, epoch_ms(lead(ts) OVER w) AS valid_to
FROM s WINDOW w AS (PARTITION BY user_id ORDER BY n)
"""
