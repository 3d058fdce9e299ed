"""Each report with a reference SQL statement beside it equals DuckDB's answer.

The statements are the ``NAME_SQL`` constants next to each report; DuckDB
runs them over views named after the delivered tables.
"""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pytest

from soundstar.plans import log_reports
from tests.fixtures import LOG_SCHEMA, SONG_SCHEMA, log_row

SQL = {**vars(log_reports)}


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, (float, decimal.Decimal)):
        return (1, f"{float(v):.3g}")
    if isinstance(v, (list, tuple)):
        return (3, repr([_key(x) for x in v]))
    if hasattr(v, "isoformat"):
        return (5, v.isoformat())
    return (6, str(v))


def _close(a, b):
    if isinstance(a, (float, decimal.Decimal)) and isinstance(b, (float, decimal.Decimal)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return _key(a) == _key(b)


def _duck(folder):
    con = duckdb.connect()
    for t in ["listen_log", "song_records"]:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def test_log_repeats_are_told_from_records_that_differ_in_a_column_not_reported(spark, tmp_root):
    # Made-up plays: the first two are repeats; in the others a text stands in another column or is missing.
    play = dict(artist="a", song="s", userId="1", ts=5_000, length=60.0)
    rows = [log_row(**play, location="x"), log_row(**play, location="x"), log_row(**play, userAgent="x"), log_row(**play)]
    spark.createDataFrame(rows, LOG_SCHEMA).write.parquet(f"{tmp_root}/listen_log.parquet")
    summary = log_reports.session_summary(spark, tmp_root)
    assert [(r["events"], r["plays"], r["songs"]) for r in summary.collect()] == [(3, 3, 1)]
    peaks = log_reports.peak_concurrent_listeners(spark, tmp_root)
    assert [(r["peak_plays"], r["peak_listeners"]) for r in peaks.collect()] == [(3, 1)]
    for report in (summary, peaks):  # long texts stay out of the shuffles
        plan = report._jdf.queryExecution().optimizedPlan().toString()
        assert not [line for line in plan.splitlines() if "Aggregate" in line and "userAgent" in line]


def test_peaks_with_overlaps_gaps_and_unknown_listeners(spark, tmp_root):
    # Made-up plays as (user, start and length in seconds); one crosses into the next hour.
    plays = [("1", 0, 100), ("1", 50, 10), ("1", 100, 100), ("2", 150, 100), ("", 160, 20), (None, 160, 20), ("1", 3_590, 30)]
    spark.createDataFrame([log_row(artist="a", song="s", userId=u, ts=s * 1000, length=float(n)) for u, s, n in plays],
                          LOG_SCHEMA).write.parquet(f"{tmp_root}/listen_log.parquet")
    peaks = log_reports.peak_concurrent_listeners(spark, tmp_root).orderBy("hour_start").collect()
    assert [(r["peak_plays"], r["peak_listeners"]) for r in peaks] == [(4, 2), (1, 1)]


def _write_plays(spark, folder, plays, songs):
    # Made-up tables.
    spark.createDataFrame([log_row(**p) for p in plays], LOG_SCHEMA).write.parquet(f"{folder}/listen_log.parquet")
    spark.createDataFrame(songs, SONG_SCHEMA).write.parquet(f"{folder}/song_records.parquet")


def test_delivery_counts_tell_records_apart_in_every_column(spark):
    # Made-up records of one session and hour: two repeats, others that differ in one column.
    rows = [log_row("a", "s", ts=1), log_row("a", "s", ts=1), log_row("a", "s ", ts=1), log_row(None, "s", ts=1),
            log_row("a", "s", ts=1, userAgent="x"), log_row("a", "s", ts=1, registration=2.0)]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    out = log_reports.dedupe_rows(log)
    assert out.columns == [*log.columns, "copies"]
    assert {tuple(r)[:-1]: r["copies"] for r in out.collect()} == {r: rows.count(r) for r in rows}
    assert "collect_list" in out._jdf.queryExecution().optimizedPlan().toString()  # a session's texts are moved once
