"""Streaming versions of the play load and the hourly play counts.

Both read a folder where log files (JSON lines) arrive; files are taken oldest first, and
progress lives in a checkpoint folder, so a restarted query continues where it stopped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.time import epoch_ms_to_timestamp
from encore.operators.joins import join_song_artist
from encore.operators.keys import dense_ids, hash_buckets, first_per_key
from encore.plans.common import with_int_user, with_start_time_ms
from encore.plans.star import FACT_COLUMNS, first_catalog_records
from encore.schemas import LOG_JSON
from encore.session import join_path

PLAY_PAGE = "NextSong"
BATCH_ID_SHIFT = 40
BATCH_BYTES = 2 << 30


def log_stream(spark: SparkSession, incoming: str, files_per_trigger: int | None = None) -> DataFrame:
    """Log events from JSON-lines files arriving in a folder, oldest file first.

    A micro-batch takes files_per_trigger files, or by default as many as have BATCH_BYTES, since each
    batch takes about a second besides its rows and a long backlog may have many small files.
    """
    limit = (("maxFilesPerTrigger", files_per_trigger) if files_per_trigger
             else ("maxBytesPerTrigger", BATCH_BYTES))
    return spark.readStream.schema(LOG_JSON).option(*limit).option("latestFirst", "false").json(incoming)


def song_lookup(catalog: DataFrame) -> DataFrame:
    """One catalog song per (title, artist name, duration), the lowest song_id winning."""
    lookup = join_song_artist(*first_catalog_records(catalog))
    return first_per_key(lookup, ["title", "artist_name", "duration"],
                         ["song_id", "artist_id"], ["song_id", "artist_id"])


def resolved_plays(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Plays with an integer user id, matched to the static lookup (left join)."""
    p = with_start_time_ms(with_int_user(events.where(F.col("page") == PLAY_PAGE))).where(
        F.col("user_id").isNotNull())
    matched = p.join(lookup, (p["song"] == lookup["title"]) & (p["artist"] == lookup["artist_name"])
                     & (p["length"] == lookup["duration"]), "left")
    return matched.select("start_time", "user_id", "level", "song_id", "artist_id",
                          F.col("sessionId").cast("int").alias("session_id"), "location",
                          F.col("userAgent").alias("user_agent"))


def _append_batch(table: str, buckets: int):
    """foreachBatch writer: ids unique across batches, each batch written idempotently.

    A batch replayed after a failure has the same id and the same input files, and its
    folder is overwritten, so plays are neither lost nor repeated.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        cols = batch.columns
        batch.persist()
        try:
            ided = dense_ids(batch.withColumn("_bucket", hash_buckets(cols, buckets)), "_n",
                             ["_bucket"], cols)
            rows = ided.select((F.lit(batch_id).cast("long") * F.lit(1 << BATCH_ID_SHIFT)
                                + F.col("_n")).alias("songplay_id"), *cols)
            rows.select(*FACT_COLUMNS).write.mode("overwrite").parquet(
                join_path(table, f"batch={batch_id}"))
        finally:
            batch.unpersist()

    return write


def start_songplays_append(spark: SparkSession, incoming: str, catalog: DataFrame, table: str,
                           checkpoint: str, files_per_trigger: int | None = None, buckets: int = 8,
                           available_now: bool = True):
    """Start the streaming load of resolved plays into the songplays table folder.

    The static song lookup is written once next to the checkpoint when the query starts, so
    micro-batches join against a stored table instead of recomputing it from the catalog.
    """
    lookup_path = join_path(checkpoint.rstrip("/") + "-lookup", uuid.uuid4().hex[:12])
    song_lookup(catalog).write.parquet(lookup_path)
    lookup = spark.read.parquet(lookup_path)
    plays = resolved_plays(log_stream(spark, incoming, files_per_trigger), lookup)
    writer = (plays.writeStream.foreachBatch(_append_batch(table, buckets))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_songplays(spark: SparkSession, table: str) -> DataFrame:
    """The songplays appended so far."""
    from encore.schemas import SONGPLAYS
    return spark.read.schema(SONGPLAYS).parquet(table).select(*FACT_COLUMNS)


def hourly_play_counts(events: DataFrame, lateness: str = "4 days") -> DataFrame:
    """Plays per one-hour event-time window, final once the watermark passes the window.

    Plays are counted inside the aggregation rather than filtered before it, so every event
    (a play or not) reaches the watermark and moves event time forward; windows without
    plays are dropped from the output.
    """
    timed = events.withColumn("event_time", F.timestamp_millis(F.col("ts")))
    counts = (timed.withWatermark("event_time", lateness)
              .groupBy(F.window("event_time", "1 hour"))
              .agg(F.count_if(F.col("page") == PLAY_PAGE).alias("plays")))
    return counts.where(F.col("plays") > 0).select(
        epoch_ms_to_timestamp(F.unix_millis(F.col("window.start"))).alias("window_start"),
        "plays")


def start_hourly_counts(spark: SparkSession, incoming: str, output: str, checkpoint: str,
                        files_per_trigger: int | None = None, lateness: str = "4 days",
                        available_now: bool = True):
    """Start the streaming hourly counts; each window is appended once, when final."""
    counts = hourly_play_counts(log_stream(spark, incoming, files_per_trigger), lateness)
    writer = (counts.writeStream.outputMode("append").format("parquet")
              .option("path", output).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_hourly_counts(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema("window_start timestamp_ntz, plays long").parquet(output)
