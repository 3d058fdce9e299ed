"""Plan properties: pushed filters, pruned columns, checked broadcasts, no Python in the hot path."""

from __future__ import annotations

import os

from soundstar.plans import jobs, log_reports, pipeline, star
from soundstar.plans.warehouse import Warehouse
from soundstar.sources import tables
from tests.fixtures import golden_log, golden_songs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _nodes(plan):
    yield plan
    for k in range(plan.children().size()):
        yield from _nodes(plan.children().apply(k))


def _joins(df) -> list[tuple[str, str]]:
    """The condition of every join and the columns of its left side."""
    return [(n.condition().toString(), n.children().apply(0).output().mkString(" "))
            for n in _nodes(df._jdf.queryExecution().optimizedPlan()) if n.nodeName() == "Join"]


def _rows_given_keys(monkeypatch) -> list:
    """The frames that get fact keys from now on."""
    seen, keyed = [], pipeline.keyed_songplays
    monkeypatch.setattr(pipeline, "keyed_songplays", lambda rows, start=0: seen.append(rows) or keyed(rows, start))
    return seen


def test_plays_meet_the_catalog_without_their_long_texts(spark, tmp_root, monkeypatch):
    seen = _rows_given_keys(monkeypatch)
    pipeline.build_table(Warehouse(spark, tmp_root + "/wh", db="short_rows"), "songplays", golden_log(spark), golden_songs(spark))
    moved = [left for condition, left in _joins(seen[0]) if "artist_name" in condition]
    assert moved and not any(text in left for left in moved for text in ("location", "user_agent", "userAgent"))


def test_fact_scan_pushes_page_filter_and_prunes_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = _plan(star.songplay_rows(tables.listen_log(spark, folder), tables.song_records(spark, folder)))
    assert "EqualTo(page,NextSong)" in plan
    assert "firstName" not in plan and "registration" not in plan
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_per_user_windows_are_bucketed(spark, data_dir):
    plan = _plan(log_reports.sessionize_by_inactivity(spark, os.path.join(data_dir, "sf0.001")))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    for line in windows:
        partition_spec = line.split("], [")[1].split("]")[0]
        # Windows over log rows are partitioned by user and hour bucket;
        # windows over the per-bucket table are partitioned by user alone.
        assert "userId" in partition_spec
        assert "_b" in partition_spec or "_bucket" in line or "_before" in line


def test_bucketed_layout_groups_without_exchange(spark, data_dir, tmp_root):
    from soundstar.plans.specs import STAGING_EVENTS

    folder = os.path.join(data_dir, "sf0.001")
    ev, _ = jobs.staging_from_tables(tables.listen_log(spark, folder), tables.song_records(spark, folder))
    wh = Warehouse(spark, tmp_root + "/wh", db="layout_plan")
    wh.append(STAGING_EVENTS, ev, layout=True)
    agg = wh.table("staging_events").groupBy("sessionId").count()
    assert "Exchange hashpartitioning" not in _plan(agg)
    assert agg.agg({"count": "sum"}).first()[0] == ev.count()
