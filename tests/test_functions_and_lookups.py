"""User-function extension points and key lookups on stored keyed tables (made-up rows)."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from encore.functions.udfs import (hour_of_day_udf, map_records, register_sql_function,
                                   udf_scalar, udf_sql_registered)
from encore.operators.aggregates import avg_plays_between_visits, count_rows, count_song_plays
from encore.plans import keyed
from encore.session import scratch_path


def test_scalar_and_registered_functions(spark):
    df = spark.createDataFrame([(3_600_000 * 25 + 5,), (0,)], "ts long")
    assert [r[0] for r in df.select(hour_of_day_udf("ts")).collect()] == [1, 0]
    flag = udf_scalar(lambda s: (s > 0).astype("int32"), "int")
    assert [r[0] for r in df.select(flag("ts")).collect()] == [1, 0]
    udf_sql_registered(spark, "encore_test_hour", hour_of_day_udf)
    register_sql_function(spark, "encore_test_hour_sql", "ms BIGINT", "INT",
                          "CAST(pmod(floor(ms / 3600000), 24) AS INT)")
    rows = spark.sql("SELECT encore_test_hour(ts) AS a, encore_test_hour_sql(ts) AS b, count(*) "
                     "FROM {d} GROUP BY encore_test_hour(ts), encore_test_hour_sql(ts)",
                     d=df).collect()
    assert sorted((r["a"], r["b"]) for r in rows) == [(0, 0), (1, 1)]


def test_map_records_is_lazy_and_leaves_source_unchanged(spark):
    titles = spark.createDataFrame([("Intro",), ("INTRO",), ("Café",), (None,)], "title string")

    def lower(batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"title": batch["title"],
                             "lower": batch["title"].str.lower()})

    mapped = map_records(titles, lower, "title string, lower string")
    assert sorted((r["lower"] or "") for r in mapped.collect()) == ["", "café", "intro", "intro"]
    assert [r["title"] for r in titles.collect()] == ["Intro", "INTRO", "Café", None]


def test_counts(spark):
    log = spark.createDataFrame([("Intro",), ("Intro ",), ("INTRO",), (None,)], "song string")
    assert count_rows(log).first()[0] == 4
    assert tuple(count_song_plays(log, "Intro").first()) == ("Intro", 1)


def test_average_between_visits(spark):
    log = spark.createDataFrame([("u", 1, "NextSong"), ("u", 2, "Home"), ("u", 3, "Home"),
                                 ("u", 4, "NextSong"), ("u", 5, "NextSong"), ("v", 1, "Home")],
                                "userId string, ts long, page string")
    assert avg_plays_between_visits(log).first()["avg_plays"] == 1.5


def test_lookups_on_stored_keyed_tables(spark, sf_tiny):
    tables = keyed.load_keyed_tables(spark, keyed.event_csv_lines(spark, sf_tiny),
                                     scratch_path(spark, "keyed"), "keyed_lookup_test", 4)
    row = tables["plays_by_user_session"].orderBy("userId", "sessionId", "itemInSession").first()
    playlist = keyed.lookup_user_session(tables["plays_by_user_session"], row["userId"],
                                         row["sessionId"]).collect()
    items = [r["itemInSession"] for r in playlist]
    assert items == sorted(items) and items[0] == row["itemInSession"]
    s = tables["plays_by_session"].orderBy("sessionId", "itemInSession").first()
    one = keyed.lookup_session_item(tables["plays_by_session"], s["sessionId"],
                                    s["itemInSession"]).collect()
    assert [tuple(r) for r in one] == [(s["artist"], s["song"], s["length"])]
    listeners = keyed.lookup_song_listeners(tables["listeners_by_song"], s["song"]).collect()
    ids = [r["userId"] for r in listeners]
    assert ids == sorted(set(ids)) and len(ids) >= 1
    assert tables["listeners_by_song"].groupBy("song", "userId").count().where(
        F.col("count") > 1).count() == 0
