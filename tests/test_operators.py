"""Operators on small hand-made rows, including the odd cases each decision is about.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from encore.functions.text import strict_double, strict_int
from encore.functions.time import (calendar_parts, epoch_ms_to_second, epoch_ms_to_timestamp,
                                   timestamp_to_epoch_ms, weekday_label)
from encore.operators import aggregates as agg
from encore.operators.keys import arrival_ordered_ids, surrogate_identity
from encore.operators.loads import insert_ignore, upsert_last_wins
from encore.operators.filters import drop_missing, filter_non_empty
from encore.operators.sketches import approx_distinct, frequent_items
from encore.operators.windows import window_period_rows, window_phase_range

LOG_COLS = "userId string, ts long, page string, log_file string, line_no int"


def ms(y, mo, d, h=0, mi=0, s=0, milli=0):
    return int(dt.datetime(y, mo, d, h, mi, s, milli * 1000, tzinfo=dt.timezone.utc)
               .timestamp() * 1000)


def test_time_conversions_keep_or_drop_milliseconds(spark):
    t = ms(2018, 11, 4, 13, 5, 7, 250)
    row = spark.createDataFrame([(t,)], "ts long").select(
        epoch_ms_to_timestamp("ts").alias("a"), epoch_ms_to_second("ts").alias("b"),
        timestamp_to_epoch_ms(epoch_ms_to_timestamp("ts")).alias("back")).first()
    assert row["a"] == dt.datetime(2018, 11, 4, 13, 5, 7, 250000)
    assert row["b"] == dt.datetime(2018, 11, 4, 13, 5, 7)
    assert row["back"] == t


def test_results_do_not_depend_on_session_time_zone(spark):
    t = ms(2018, 11, 4, 23, 30)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = spark.createDataFrame([(t,)], "ts long").select(
            epoch_ms_to_timestamp("ts").alias("a")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row["a"] == dt.datetime(2018, 11, 4, 23, 30)


def test_weekday_conventions_and_iso_week(spark):
    df = spark.createDataFrame([(ms(2018, 11, 4),), (ms(2018, 12, 31),)], "ts long").select(
        epoch_ms_to_timestamp("ts").alias("t"))
    parts = calendar_parts("t")
    rows = df.select(weekday_label("t", "name").alias("n"), weekday_label("t", "sun0").alias("z"),
                     weekday_label("t", "sun1").alias("o"), parts["week"].alias("w"),
                     parts["year"].alias("y")).orderBy("y", "w").collect()
    sunday = [r for r in rows if r["n"] == "Sunday"][0]
    assert (sunday["z"], sunday["o"]) == ("0", 1)
    monday = [r for r in rows if r["n"] == "Monday"][0]
    assert (monday["w"], monday["y"]) == (1, 2018)


def test_strict_numbers(spark):
    rows = spark.createDataFrame([("12",), ("-3",), ("",), ("null",), (" 4",), ("1.5",),
                                  ("99999999999",), (None,)], "v string").select(
        strict_int("v").alias("i"), strict_double("v").alias("d")).collect()
    assert [r["i"] for r in rows] == [12, -3, None, None, None, None, None, None]
    assert [r["d"] for r in rows][:6] == [12.0, -3.0, None, None, None, 1.5]


def test_insert_ignore_keeps_stored_and_upsert_keeps_last(spark):
    target = spark.createDataFrame([(1, "stored")], "k int, v string")
    batch = spark.createDataFrame([(1, "a", 0), (2, "b", 0), (2, "c", 1), (1, "d", 2)],
                                  "k int, v string, o int")
    ignored = {r["k"]: r["v"] for r in insert_ignore(target, batch, ["k"], ["o"]).collect()}
    assert ignored == {1: "stored", 2: "b"}
    upserted = {r["k"]: r["v"] for r in upsert_last_wins(target, batch, ["k"], ["o"]).collect()}
    assert upserted == {1: "d", 2: "c"}
    again = insert_ignore(insert_ignore(target, batch, ["k"], ["o"]), batch, ["k"], ["o"])
    assert again.count() == 2


def _log(spark, rows):
    return spark.createDataFrame(rows, LOG_COLS)


def test_range_frame_ties_share_a_period_rows_frame_does_not(spark):
    log = _log(spark, [("u", 10, "NextSong", "f", 0), ("u", 10, "Home", "f", 1),
                       ("u", 5, "NextSong", "f", 2)])
    ranged = {r["line_no"]: r["period"] for r in
              window_phase_range(log, "Home", out="period").collect()}
    assert ranged == {0: 1, 1: 1, 2: 1}
    rows = {r["line_no"]: r["period"] for r in window_period_rows(log).collect()}
    assert rows == {1: 1, 0: 1, 2: 1}
    ordered = {r["line_no"]: r["period"] for r in
               window_period_rows(_log(spark, [("u", 10, "Home", "f", 0),
                                               ("u", 10, "NextSong", "f", 1)])).collect()}
    assert ordered == {1: 0, 0: 1}


def test_mean_of_plays_skips_empty_periods(spark):
    log = _log(spark, [("u", 1, "NextSong", "f", 0), ("u", 2, "Home", "f", 1),
                       ("u", 3, "Home", "f", 2), ("u", 4, "NextSong", "f", 3),
                       ("u", 5, "NextSong", "f", 4)])
    periods = window_phase_range(log, "Home", out="period")
    row = agg.avg_of_counts(agg.plays_per_period(periods)).first()
    assert row["avg_plays"] == 1.5 and row["avg_plays_rounded"] == 2


def test_chunked_windows_equal_plain_windows(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        user = rnd.choice(["hot"] * 6 + ["a", "b", "", None])
        rows.append((user, rnd.randrange(0, 50_000), rnd.choice(["NextSong", "Home", "Submit Downgrade"]),
                     f"f{i % 3}", i))
    log = _log(spark, rows)
    mine = window_phase_range(log, "Submit Downgrade", chunk_ms=997)
    w = Window.partitionBy("userId").orderBy(F.col("ts").desc()).rangeBetween(
        Window.unboundedPreceding, 0)
    plain = log.withColumn("phase", F.sum(F.when(F.col("page") == "Submit Downgrade", 1)
                                          .otherwise(0)).over(w).cast("long"))
    assert sorted(mine.select("line_no", "phase").collect()) == sorted(
        plain.select("line_no", "phase").collect())
    mine_rows = window_period_rows(log, chunk_ms=1234)
    wr = Window.partitionBy("userId").orderBy(F.col("ts").desc(), F.col("log_file").desc(),
                                              F.col("line_no").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    plain_rows = log.withColumn("period", F.sum(F.when(F.col("page") == "Home", 1)
                                                .otherwise(0)).over(wr).cast("long"))
    assert sorted(mine_rows.select("line_no", "period").collect()) == sorted(
        plain_rows.select("line_no", "period").collect())


def test_missing_and_anonymous_user_ids(spark):
    df = spark.createDataFrame([(None, 1), ("", 1), ("7", 1), ("8", None)],
                               "userId string, sessionId long")
    assert drop_missing(df, ["userId", "sessionId"]).count() == 2
    assert [r["userId"] for r in filter_non_empty(df, "userId").collect()] == ["7", "8"]


def test_arrival_ids_are_dense_in_order_across_blocks(spark):
    rows = [("2018-11-02", "b", i) for i in range(25)] + [("2018-11-01", "z", i) for i in range(7)]
    df = spark.createDataFrame(rows, "d string, f string, line int").withColumn("d", F.to_date("d"))
    ided = arrival_ordered_ids(df, "id", "d", "f", "line", block_lines=4).orderBy("id").collect()
    assert [r["id"] for r in ided] == list(range(32))
    assert [(r["f"], r["line"]) for r in ided[:8]] == [("z", i) for i in range(7)] + [("b", 0)]


def test_identity_ids_are_exactly_zero_to_n_minus_one(spark):
    df = spark.range(0, 1000).select((F.col("id") % 97).alias("a"), (F.col("id") * 3).alias("b"))
    ids = [r["songplay_id"] for r in surrogate_identity(df, buckets=5).collect()]
    assert sorted(ids) == list(range(1000))


def test_frequent_items_error_bound(spark):
    rnd = random.Random(3)
    values = ["hot"] * 3000 + [f"a{int(rnd.paretovariate(1.2))}" for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "artist string").repartition(6)
    exact = {r["artist"]: r["n"] for r in df.groupBy("artist").agg(F.count("*").alias("n")).collect()}
    n = len(values)
    got = frequent_items(df, "artist", top=10, error=0.01).collect()
    assert len(got) == 10
    tenth = sorted(exact.values(), reverse=True)[9]
    for r in got:
        assert exact[r["artist"]] - 0.01 * n <= r["plays"] <= exact[r["artist"]]
        assert exact[r["artist"]] >= tenth - 0.01 * n
    returned = {r["artist"] for r in got}
    assert all(a in returned for a, c in exact.items() if c > tenth + 0.01 * n)


def test_approx_distinct_exact_for_small_counts(spark):
    df = spark.createDataFrame([(d, str(u)) for d in range(3) for u in range(40 + d * 20)] * 2,
                               "day int, u string")
    got = {r["day"]: r["users"] for r in approx_distinct(df, ["day"], "u").collect()}
    assert got == {0: 40, 1: 60, 2: 80}
