"""Patterns, similar texts, dependencies and stored summaries against brute force. Rows are made up."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from encore.operators import dependencies
from encore.operators.dependencies import column_dependencies
from encore.operators.patterns import listener_events, page_visits, run_between
from encore.plans.behaviour import common_paths, hourly_deviations
from encore.plans.catalog import crowded_tiles, songs_two_way_layout
from encore.plans.star import songs_distinct
from encore.plans.summaries import PROFILED, QUANTILES, artist_audience_overlap, daily_column_quantiles, utc_day
from encore.sources.tables import event_log

EVENTS = "userId string, ts long, sessionId long, itemInSession long, page string"


@pytest.fixture(scope="module")
def events():
    """One busy listener and some others; many events share their time, and some come twice."""
    pick = random.Random(2)
    pages = ["NextSong"] * 6 + ["Home", "Downgrade", "Help", "Settings"]
    rows = [(pick.choice(["7", "7", "7", "8", "9", "", None]), pick.randint(0, 900), pick.randint(1, 2), i, pick.choice(pages))
            for i in range(900)]
    return rows + rows[:40]


def timelines(events):
    lines = {}
    for user, *event in sorted(set(e for e in events if e[0])):
        lines.setdefault(user, []).append(event)
    return lines


@pytest.mark.parametrize("chunk_ms", [7, 100, 10_000])
def test_pattern_equals_plain_scan(spark, events, chunk_ms):
    expected = set()
    for user, line in timelines(events).items():
        line = [e for e in line if e[3] in ("Home", "NextSong", "Downgrade")]
        for match in re.finditer("H(N{3,})D", "".join(e[3][0] for e in line)):
            home, end = line[match.start()], line[match.end() - 1]
            expected.add((user, home[0], len(match[1]), *end[:3]))
    found = run_between(listener_events(spark.createDataFrame(events, EVENTS)), "Home", "NextSong", "Downgrade", 3, chunk_ms)
    assert len(expected) > 10 and sorted(map(tuple, found.collect())) == sorted(expected)


def contains(visit, path):
    rest = iter(visit)
    return all(page in rest for page in path)


def test_common_paths_equal_trying_all(spark, events):
    visits = []
    for line in timelines(events).values():
        for text in "".join(e[3][0] if e[3] != "Home" else " " for e in line).split():
            visits.append(re.sub(r"(.)\1+", r"\1", text))
    found = page_visits(listener_events(spark.createDataFrame(events, EVENTS))).checkpoint()
    assert Counter("".join(p[0] for p in r.pages) for r in found.collect()) == Counter(visits)
    level, common = [""], {}
    while level:
        level = [p + page for p in level for page in "NDHS"]
        counts = {p: sum(contains(v, p) for v in visits) for p in level}
        level = [p for p, n in counts.items() if 100 * n >= 10 * len(visits)]
        common |= {p: counts[p] for p in level}
    longest = {p: n for p, n in common.items() if not any(len(q) > len(p) and contains(q, p) for q in common)}
    assert {"".join(p[0] for p in r.pages): r.visits for r in common_paths(found, 10).collect()} == longest
    assert common_paths(found.limit(0)).isEmpty()


@pytest.mark.parametrize("percent", [0, 5, 30])
def test_dependencies_equal_trying_all_sets(spark, percent):
    pick = random.Random(percent)
    rows = set()
    for i in range(120):
        city = pick.choice([None, "a", "b", "c", "d"])
        rows.add((i // 2, city, {"a": "x", "b": "x"}.get(city, "y") if pick.random() < 0.97 else "z", pick.randint(0, 9), "one"))
    rows, names = list(rows), ["id", "city", "land", "digit", "same"]
    expected, best = set(), {}
    for size in range(len(names) + 1):
        for s in combinations(sorted(names), size):
            def key(r):
                return tuple(r[names.index(c)] for c in s)
            for d in [*names, "*"]:
                if d in s or any((t, d) in best for n in range(size) for t in combinations(s, n)):
                    continue
                groups = Counter(map(key, rows))
                if d == "*":
                    kept = len(groups)
                else:
                    most = Counter()
                    for (g, _), n in Counter((key(r), r[names.index(d)]) for r in rows).items():
                        most[g] = max(most[g], n)
                    kept = sum(most.values())
                if 100 * (len(rows) - kept) <= percent * len(rows):
                    best[s, d] = len(rows) - kept
                    expected.add((s, d, len(rows) - kept))
    table = spark.createDataFrame(rows, "id int, city string, land string, digit int, same string")
    assert {(tuple(r.determinant), r.determined, r.removed) for r in column_dependencies(table, percent).collect()} == expected
    assert column_dependencies(table.limit(0)).isEmpty()


def test_dependencies_move_numbers_instead_of_texts(spark, monkeypatch):
    moved, counted = [], dependencies._counted

    def count(rows, sets, columns):
        moved.append((dict(rows.dtypes), sets))
        return counted(rows, sets, columns)

    monkeypatch.setattr(dependencies, "_counted", count)
    rows = [(f"a long text {i // 3}", i % 7, "one") for i in range(60)]
    column_dependencies(spark.createDataFrame(rows, "text string, digit int, same string"), 0)
    assert all(kind == "int" for kinds, _ in moved for kind in kinds.values())
    assert [s for _, sets in moved for s in sets] == [("digit",), ("same",), ("text",), ("digit", "text")]


def test_every_point_lies_in_one_tile(spark):
    points = [(90.0, 180.0), (-90.0, -180.0), (0.0, 0.0), (-1e-18, -1e-18)] + [(45.0 + i / 1e4, 10.0) for i in range(200)] + [(1.0, 1.0)] * 9
    tiles = crowded_tiles(spark.createDataFrame(points, "latitude double, longitude double"), most=8).collect()
    assert sum(t.artists for t in tiles) == len(points)
    assert {(t.depth, t.artists) for t in tiles if t.artists > 8} == {(20, 9)}
    # A hair south-west of the middle is not in the quarter that begins there.
    assert {(t.lat_cell, t.lon_cell) for t in tiles if t.depth == 1} == {(0, 0)}


def test_songs_are_stored_so_that_both_filters_skip_files(spark, sf_small, data_dir):
    root = f"{data_dir}/sf0.1"
    files, songs = songs_two_way_layout(spark, root).collect(), songs_distinct(spark, root).collect()
    assert len(files) >= 16 and sum(f.songs for f in files) == len(songs)
    for column in ("artist_id", "year"):
        values = {s[column] for s in songs if s[column] is not None}
        read = [sum(f[f"min_{column}"] <= v <= f[f"max_{column}"] for f in files) for v in values]
        assert min(read) > 0 and sum(read) / len(read) <= len(files) / 2
    assert songs_two_way_layout(spark, sf_small).count() >= 16


def test_audience_estimates(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    log = event_log(spark, root).where("page = 'NextSong' AND userId <> ''").where(
        utc_day().between(dt.date(2018, 11, 8), dt.date(2018, 11, 21)))
    listeners = {r.artist: set(r.users) for r in log.groupBy("artist").agg(F.collect_set("userId").alias("users")).collect()}
    top = log.where("artist IS NOT NULL").groupBy("artist").count().orderBy(F.desc("count"), "artist").limit(10)
    found = artist_audience_overlap(spark, root).collect()
    assert {r.artist for r in found} == {r.artist for r in top.collect()} and len(found) == 90
    for r in found:
        a, b = listeners[r.artist], listeners[r.other_artist]
        error = 0.05 * len(a | b) if len(a | b) >= 100 else 0
        for value, exact in ((r.listeners, a), (r.both_listeners, a & b), (r.only_listeners, a - b)):
            assert abs(value - len(exact)) <= error


def test_quantile_ranks_also_after_merging_days(spark, sf_small):
    log = event_log(spark, sf_small).withColumn("day", utc_day()).toPandas()
    found = daily_column_quantiles(spark, sf_small).collect()
    groups = {(day, c): g[c].dropna() for c in PROFILED for day, g in [(None, log), *log.groupby("day")]}
    assert {(r.day, r.column_name) for r in found} == {k for k, v in groups.items() if len(v)}
    for r in found:
        values = groups[r.day, r.column_name]
        assert r.n == len(values) and r.p05 <= r.p25 <= r.p50 <= r.p75 <= r.p95
        for name, q in QUANTILES.items():
            assert (values == r[name]).any()
            assert (values < r[name]).mean() <= q + 0.01 and (values <= r[name]).mean() >= q - 0.01


def test_only_made_up_outliers_are_unusual(spark):
    def week(changes):
        rows = []
        for hour in range(24 * 14):
            n = changes.get(hour, 20 + hour % 24 + hour % 3)
            rows += [("NextSong", hour * 3_600_000 + i, hour, i) for i in range(n)]
        return hourly_deviations(spark.createDataFrame(rows + rows[:50], "page string, ts long, sessionId long, itemInSession long"))
    assert week({}).where("unusual").isEmpty()
    odd = week({30: 0, 100: 90}).where("unusual").select((F.unix_timestamp(F.col("hour_start").cast("timestamp")) / 3600).cast("int"))
    assert sorted(r[0] for r in odd.collect()) == [30, 100]
