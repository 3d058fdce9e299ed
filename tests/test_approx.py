"""Queries without a fixed SQL answer, checked against brute force over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from soundstar.plans import jobs, log_reports


def _duck(folder):
    con = duckdb.connect()
    for t in ["listen_log", "song_records"]:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def test_late_arrivals_match_a_running_maximum(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    table = pq.read_table(os.path.join(folder, "listen_log.parquet"), columns=["ts", "page"])
    want: dict = {}
    seen = None
    import datetime as dt

    for ts, page in zip(table["ts"].to_pylist(), table["page"].to_pylist()):
        if seen is not None and seen - ts > 3_600_000:
            day = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ts)).date()
            rows, lateness, plays = want.get(day, (0, 0.0, 0))
            want[day] = (rows + 1, max(lateness, (seen - ts) / 1000.0), plays + (page == "NextSong"))
        seen = ts if seen is None else max(seen, ts)
    got = {r["event_date"]: (r["late_rows"], r["max_lateness_seconds"], r["late_plays"])
           for r in log_reports.late_arrivals(spark, folder).collect()}
    assert got == want


def test_session_length_quantiles_rank_error(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    durations = sorted(d for (d,) in _duck(folder).sql(
        "SELECT (max(ts) - min(ts)) / 1000 FROM (SELECT DISTINCT * FROM listen_log WHERE userId <> '') "
        "GROUP BY userId, sessionId").fetchall())
    n = len(durations)
    for r in log_reports.approx_session_length_quantiles(spark, folder).collect():
        assert r["sessions"] == n
        ranks = [i + 1 for i, d in enumerate(durations) if d == r["duration_seconds"]]
        assert ranks and min(abs(k - r["quantile"] * n) for k in ranks) <= 0.01 * n + 1


def test_sample_by_level_bounds_and_seed(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    fr = {"free": 0.05, "paid": 0.2}
    a = log_reports.sample_plays_by_level(spark, folder, fr, seed=3)
    b = log_reports.sample_plays_by_level(spark, folder, fr, seed=3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    counts = dict(_duck(folder).sql(
        "SELECT level, count(*) FROM listen_log WHERE page = 'NextSong' GROUP BY 1").fetchall())
    got = {r["level"]: r["count"] for r in a.groupBy("level").count().collect()}
    assert set(got) <= set(fr)
    for level, f in fr.items():
        n = counts[level]
        assert abs(got.get(level, 0) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1


def test_column_statistics_exact_parts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    stats = {(r["table_name"], r["column_name"]): r
             for r in jobs.table_column_statistics(spark, folder).collect()}
    con = _duck(folder)
    nulls, lo, hi, longest, distinct = con.sql(
        "SELECT count(*) FILTER (WHERE userId IS NULL), min(userId), max(userId), max(length(userId)), "
        "count(DISTINCT userId) FROM listen_log").fetchall()[0]
    r = stats[("staging_events", "userId")]
    assert (r["null_count"], r["min_value"], r["max_value"], r["max_length"]) == (nulls, lo, hi, longest)
    assert r["distinct_count"] == distinct
    ts_min, ts_max = con.sql("SELECT min(ts), max(ts) FROM listen_log").fetchall()[0]
    r = stats[("staging_events", "ts")]
    assert (r["min_value"], r["max_value"], r["max_length"]) == (str(ts_min), str(ts_max), None)
    assert len(stats) == 28


def test_heavy_tracks_among_many_light_ones(spark, tmp_root):
    """Made-up plays: 80 tracks near the half percent, and over three times as many light tracks as are kept."""
    n, id_ = 600_000, F.col("id")
    artist = F.when(id_ % 10 < 4, F.concat(F.lit("h"), F.pmod(F.xxhash64("id"), F.lit(80)))).otherwise(
        F.pmod(F.xxhash64("id", F.lit(1)), F.lit(35_000)).cast("string"))
    plays = spark.range(0, n, 1, 12).select(F.lit("NextSong").alias("page"), artist.alias("artist"), F.lit('a "song" \u00e9').alias("song"))
    plays.write.parquet(f"{tmp_root}/listen_log.parquet")
    exact = {r["artist"]: r["count"] for r in plays.groupBy("artist").count().collect()}
    found = log_reports.heavy_hitter_songs(spark, tmp_root).collect()
    assert {a for a, c in exact.items() if c >= 0.005 * n} <= {r["artist"] for r in found}
    for r in found:
        assert r["total_plays"] == n and r["song"] == 'a "song" \u00e9'
        assert exact[r["artist"]] >= 0.004 * n and abs(r["estimated_plays"] - exact[r["artist"]]) <= 0.0005 * n
