"""Loads, writers and readers: reruns, restarts, layouts and round trips.

Rows built here are made up for the tests; the smallest tables come from TEST_DATA_DIR.
"""

from __future__ import annotations

import glob
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from encore.plans import keyed
from encore.plans.keyed import csv_header_roundtrip
from encore.plans.star import WAREHOUSE, time_lake
from encore.session import local_path, scratch_path
from encore.sinks.files import rows_by_file, sink_parquet_partitioned, sink_sorted
from encore.sources.csv import scan_csv_multi
from encore.sources.lines import scan_lines_with_position
from encore.sources.tables import song_records
from encore.streaming.plays import read_songplays, start_hourly_counts, start_songplays_append
from tests.support import plan


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_lake_time_is_stored_by_month(spark, sf_tiny):
    stored = time_lake(spark, sf_tiny)
    assert all("/year=2018/month=" in path for path in stored.inputFiles())


def test_files_can_be_planned_without_computing_the_rows_twice(spark):
    rows = spark.range(100).select((F.col("id") % 2).alias("k"), "id")
    first = rows.groupBy("k").agg(F.min("id").alias("id"))
    once = plan(rows_by_file(first, ["k"], 8, counted=rows)).count("HashAggregate")
    assert 0 < once < plan(rows_by_file(first, ["k"], 8)).count("HashAggregate")


def test_rows_of_a_large_partition_value_stay_spread_while_files_are_planned(spark):
    rows = spark.range(100).select(F.lit(1).alias("k"), "id")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in plan(rows_by_file(rows, ["k"], 8, rows_per_file=10))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_partitioned_write_has_files_by_rows(spark, workdir):
    rows = spark.range(4100).select(
        "id", F.when(F.col("id") < 4000, F.lit(1)).when(F.col("id") < 4090, F.col("id") % 10).alias("k"),
        F.monotonically_increasing_id().alias("made"))
    sink_parquet_partitioned(rows, f"{workdir}/t", ["k"], tasks=8, spread=["id"], rows_per_file=1000)
    files = {r.k: r["count"] for r in spark.read.parquet(f"{workdir}/t").select(
        "k", F.col("_metadata.file_path")).distinct().groupBy("k").count().collect()}
    assert spark.read.parquet(f"{workdir}/t").count() == 4100
    assert 2 <= files.pop(1) <= 5 and len(files) == 10 and set(files.values()) == {1}


def test_more_tasks_write_more_rows(spark, workdir):
    rows = spark.range(4000).withColumn("k", F.col("id") % 40)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    try:
        sink_parquet_partitioned(rows, f"{workdir}/t", ["k"], rows_per_file=100)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    task = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1)
    written = [r["count"] for r in spark.read.parquet(f"{workdir}/t").groupBy(task).count().collect()]
    assert sum(written) == 4000 and max(written) <= 500


def test_partitioned_write_leaves_no_checksum_files(spark, workdir):
    sink_parquet_partitioned(spark.range(20).withColumn("k", F.col("id") % 5), f"{workdir}/t", ["k"])
    names = [name for _, _, found in os.walk(f"{workdir}/t") for name in found]
    assert len(names) >= 5 and not [name for name in names if name.endswith(".crc")]


def test_csv_keeps_quotes_and_line_breaks(spark, workdir):
    """A made-up title with a line break, a comma and quotes."""
    songs = spark.createDataFrame([('two\nlines, "quoted"', "1"), ("plain", "2")], "title string, id string")
    songs.write.parquet(f"{workdir}/song_records.parquet")
    assert _rows(csv_header_roundtrip(spark, workdir)) == _rows(songs)


def _small_log_files(spark, workdir):
    """Made-up plays, each in a file of its own."""
    os.makedirs(f"{workdir}/in")
    for i in range(20):
        with open(f"{workdir}/in/{i}.json", "w") as out:
            out.write(f'{{"page": "NextSong", "ts": {i * 3_600_000}, "userId": "1"}}\n')
    return f"{workdir}/in"


def _batches_with_rows(query):
    query.awaitTermination()
    return [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]]


def test_hourly_stream_takes_small_files_together(spark, workdir):
    incoming = _small_log_files(spark, workdir)
    assert _batches_with_rows(start_hourly_counts(spark, incoming, f"{workdir}/out", f"{workdir}/progress")) == [20]


def test_play_stream_takes_small_files_together(spark, workdir, sf_tiny):
    query = start_songplays_append(spark, _small_log_files(spark, workdir), song_records(spark, sf_tiny),
                                   f"{workdir}/plays", f"{workdir}/progress")
    assert max(_batches_with_rows(query)) >= 20 and read_songplays(spark, f"{workdir}/plays").count() == 20


def test_sorted_write_has_sorted_disjoint_files(spark):
    path = scratch_path(spark, "sorted")
    df = spark.range(0, 5000).select(F.format_string("AR%05d", (F.col("id") * 7919) % 5000)
                                     .alias("artist_id"))
    sink_sorted(df, path, ["artist_id"], partitions=4)
    ranges = []
    for f in sorted(glob.glob(os.path.join(local_path(path), "*.parquet"))):
        keys = pq.read_table(f).column("artist_id").to_pylist()
        if keys:
            assert keys == sorted(keys)
            ranges.append((keys[0], keys[-1]))
    ranges.sort()
    assert len(ranges) > 1
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_keyed_lookups_read_one_bucket(spark, sf_tiny):
    tables = keyed.load_keyed_tables(spark, keyed.event_csv_lines(spark, sf_tiny),
                                     scratch_path(spark, "keyed-tables"), "keyed_test", buckets=4)
    play, song = tables["plays_by_session"].first(), tables["listeners_by_song"].first()
    pair = tables["plays_by_user_session"].first()
    lookups = [
        keyed.lookup_session_item(tables["plays_by_session"], play.sessionId, play.itemInSession),
        keyed.lookup_user_session(tables["plays_by_user_session"], pair.userId, pair.sessionId),
        keyed.lookup_song_listeners(tables["listeners_by_song"], song.song)]
    # The plan names the buckets it reads only if they also decide its tasks.
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    try:
        plans = [lookup._jdf.queryExecution().executedPlan().toString() for lookup in lookups]
    finally:
        spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "true")
    assert all("SelectedBucketsCount: 1 out of 4" in plan for plan in plans)
    assert not any(lookup.isEmpty() for lookup in lookups)
    assert tables["quarantine"].where(F.col("reason").isNull()).count() == 0


def test_scan_csv_folder_skips_stray_files(spark, workdir):
    os.makedirs(os.path.join(workdir, "a"))
    # made-up CSV exports for the test
    with open(os.path.join(workdir, "a", "2018-11-01-events.csv"), "w") as fh:
        fh.write('artist,song\n"Say ""Hi"", Bob",One\n,Two\n')
    with open(os.path.join(workdir, "2018-11-02-events.csv"), "w") as fh:
        fh.write("artist,song\nX,Three\n")
    with open(os.path.join(workdir, "file"), "w") as fh:
        fh.write("not a csv\n")
    rows = {tuple(r) for r in scan_csv_multi(spark, workdir).collect()}
    assert rows == {('Say "Hi", Bob', "One"), ("", "Two"), ("X", "Three")}


def test_line_positions_survive_split_files(spark, workdir):
    os.makedirs(os.path.join(workdir, "x", "y"))
    lines = [json.dumps({"n": i, "pad": "p" * (i % 37)}) for i in range(3000)]
    with open(os.path.join(workdir, "x", "y", "big.json"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    with open(os.path.join(workdir, "small.json"), "w") as fh:
        fh.write('{"n": 0}\n{"n": 1}\n')
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = scan_lines_with_position(spark, workdir, "*.json").select(
            "path", "position", F.get_json_object("value", "$.n").cast("long").alias("n"))
        rows = got.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert all(r["position"] == r["n"] for r in rows)
    assert {r["path"] for r in rows} == {"x/y/big.json", "small.json"}
    assert len(rows) == 3002
