"""Level histories merged from batches, on made-up log rows."""

from __future__ import annotations

import random

import pytest

from soundstar.plans import jobs, level_history
from soundstar.plans.level_history import HISTORY, merge_levels
from soundstar.plans.log_reports import level_intervals
from soundstar.plans.warehouse import Warehouse

LOG = "userId string, ts long, level string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("seed", range(3))
def test_batches_in_any_order_give_one_history(spark, tmp_root, seed):
    rng = random.Random(seed)
    log = [(rng.choice(["1", "2", "3", "", None]), rng.randrange(40) * 1_800_000, rng.choice(["free", "paid", "paid", None]))
           for _ in range(120)]
    expected = rows(level_intervals(spark.createDataFrame(log, LOG)))
    wh = Warehouse(spark, tmp_root + "/wh", db=f"levels_{seed}")
    for batch in (0, 1, 1, 2, 3):
        merge_levels(wh, spark.createDataFrame(log[batch * 30:batch * 30 + 30], LOG), f"b{batch}")
    assert rows(wh.table(HISTORY.name)) == expected


def test_late_rows_close_split_and_join_intervals(spark, tmp_root):
    wh = Warehouse(spark, tmp_root + "/wh", db="levels_steps")

    def after(name, *seen):
        merge_levels(wh, spark.createDataFrame([("7", ts, level) for ts, level in seen], LOG), name)
        return [(r["level"], r["valid_from"].microsecond // 1000, r["is_current"])
                for r in wh.table(HISTORY.name).orderBy("valid_from").collect()]

    assert after("first", (10, "free"), (30, "free")) == [("free", 10, True)]
    files = wh.table(HISTORY.name).inputFiles()
    assert after("agrees", (20, "free")) == [("free", 10, True)] and wh.table(HISTORY.name).inputFiles() == files
    assert after("closes", (40, "paid")) == [("free", 10, False), ("paid", 40, True)]
    assert after("splits", (25, "paid")) == [("free", 10, False), ("paid", 25, False), ("free", 30, False), ("paid", 40, True)]
    assert after("earlier", (5, "free"), (2, "paid"))[:2] == [("paid", 2, False), ("free", 5, False)]


@pytest.mark.parametrize(("batch_rows", "merges"), [(1000, 1), (50, 3)])
def test_small_files_share_a_merge(spark, tmp_root, monkeypatch, batch_rows, merges):
    rng = random.Random(5)
    log = [(rng.choice(["1", "2"]), rng.randrange(90) * 1_800_000, rng.choice(["free", "paid"])) for _ in range(120)]
    spark.createDataFrame(log, LOG).repartition(4).write.parquet(tmp_root + "/listen_log.parquet")
    batches = []
    monkeypatch.setattr(level_history, "merge_levels", lambda wh, rows, name: (batches.append(name), merge_levels(wh, rows, name)))
    got = jobs.users_level_history(spark, tmp_root, batch_rows)
    assert rows(got) == rows(level_intervals(spark.createDataFrame(log, LOG)))
    assert len(batches) == merges
