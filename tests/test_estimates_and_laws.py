"""Jobs whose exact output is open: estimates within their bounds, ids and previews by law."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from encore.plans import analytics, star
from encore.functions.time import epoch_ms_to_timestamp
from encore.sources.tables import event_log
from tests.support import duckdb_rows


def test_distinct_users_per_day_within_five_percent(spark, sf_small):
    got = {r["day"]: r["users"] for r in analytics.approx_distinct_users(spark, sf_small).collect()}
    log = event_log(spark, sf_small).where((F.col("userId") != "") & F.col("userId").isNotNull())
    exact = {r["day"]: r["n"] for r in log.groupBy(F.to_date(epoch_ms_to_timestamp("ts")).alias("day"))
             .agg(F.count_distinct("userId").alias("n")).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert got[day] == n if n < 100 else abs(got[day] - n) <= 0.05 * n


def test_top_artists_estimate_bounds(spark, data_dir):
    for subset in ("sf0.01", "odd"):
        root = os.path.join(data_dir, subset)
        _, rows = duckdb_rows(root, "SELECT artist, count(*) FROM event_log WHERE page = 'NextSong' "
                                    "AND artist IS NOT NULL GROUP BY artist")
        exact = dict(rows)
        n = sum(exact.values())
        tenth = sorted(exact.values(), reverse=True)[9]
        got = analytics.approx_top_artists(spark, root).collect()
        assert len(got) <= 10
        returned = {r["artist"] for r in got}
        for r in got:
            assert exact[r["artist"]] - 0.001 * n <= r["plays"] <= exact[r["artist"]]
            assert exact[r["artist"]] >= tenth - 0.001 * n
        assert all(a in returned for a, c in exact.items() if c > tenth + 0.001 * n)


def test_preview_rows_are_distinct_source_rows(spark, sf_small):
    preview = analytics.preview_rows(spark, sf_small)
    rows = preview.collect()
    assert len(rows) == 20
    assert len({(r["log_file"], r["line_no"]) for r in rows}) == 20
    assert preview.exceptAll(event_log(spark, sf_small)).count() == 0
    assert preview.columns == event_log(spark, sf_small).columns


def test_identity_ids_are_dense(spark, sf_small):
    df = star.songplay_identity_ids(spark, sf_small)
    ids = sorted(r[0] for r in df.select("songplay_id").collect())
    assert ids == list(range(len(ids)))
    assert df.drop("songplay_id").distinct().count() == len(ids)
