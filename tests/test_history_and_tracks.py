"""Laws of the jobs that keep tables up to date, and of the recommendations."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from encore.plans.common import with_arrival
from encore.plans.history import load_curated_events, load_level_history
from encore.sources.tables import event_log


def _batches(log, *days):
    dated = with_arrival(log)
    edges = ["1970-01-01", *days, "2999-01-01"]
    return [dated.where((F.col("_file_date") >= F.lit(a).cast("date"))
                        & (F.col("_file_date") < F.lit(b).cast("date"))).drop("_file_date")
            for a, b in zip(edges, edges[1:])]


def test_tables_do_not_depend_on_batches_or_repeated_loads(spark, sf_tiny, workdir):
    log = event_log(spark, sf_tiny)
    for load in (load_curated_events, load_level_history):
        name = f"{workdir}/{load.__name__}"
        once = Counter(load(spark, log, f"{name}-once").collect())
        for batch in _batches(log, "2018-11-10", "2018-11-11", "2018-11-25"):
            result = load(spark, batch, f"{name}-batches")
        assert Counter(result.collect()) == once
        assert Counter(load(spark, batch, f"{name}-batches").collect()) == once


def test_level_change_within_an_hour_across_hours_and_late(spark, workdir):
    hour = 3_600_000
    schema = ("page string, userId string, level string, ts long, sessionId long, "
              "itemInSession long, log_file string, line_no int")
    # Plays made up for this test; the last one arrives a day late and splits a period.
    first = [("NextSong", "7", level, ts, 1, i, "x/2018-11-05-events.json", i)
             for i, (level, ts) in enumerate([("free", 10), ("free", hour), ("paid", hour),
                                              ("paid", 2 * hour), ("paid", 5 * hour)])]
    late = [("NextSong", "7", "free", 3 * hour, 2, 0, "x/2018-11-06-events.json", 0)]
    load_level_history(spark, spark.createDataFrame(first, schema), workdir)
    history = load_level_history(spark, spark.createDataFrame(late, schema), workdir)
    rows = [(r.period_no, r.level, r.valid_from.hour, r.valid_to and r.valid_to.hour)
            for r in history.orderBy("period_no").collect()]
    assert rows == [(1, "free", 0, 1), (2, "paid", 1, 3), (3, "free", 3, 5), (4, "paid", 5, None)]
