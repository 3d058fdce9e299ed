"""Refreshing, erasing and resetting a warehouse, on made-up records."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from soundstar.plans import jobs, pipeline
from soundstar.plans.specs import ALL_TABLES, STAGING_EVENTS, STAGING_SONGS
from soundstar.plans.warehouse import BATCH, Warehouse

EVENTS = "artist string, song string, page string, level string, userId int, sessionId bigint, ts bigint, location string"


def staged(spark, events, songs):
    """Events (artist, song, user, second) and songs (id, name, title, latitude) as staging rows."""
    ev = spark.createDataFrame([(a, t, "NextSong", "free", u, 1, s * 1000, None) for a, t, u, s in events], EVENTS)
    so = spark.createDataFrame([(f"SO{i}", "AR1", n, t, lat, "100", 0) for i, n, t, lat in songs],
                               "song_id string, artist_id string, artist_name string, title string, artist_latitude string, "
                               "duration string, year int")

    def full(df, spec):
        return df.select(*((F.col(c.name) if c.name in df.columns else F.lit(None)).cast(c.type).alias(c.name)
                           for c in spec.columns if c.name != spec.generated_key))
    return full(ev, STAGING_EVENTS), full(so, STAGING_SONGS)


def content(df):
    return sorted(map(repr, map(tuple, df.drop(BATCH, "songplay_id").collect())))


VISIT = """
import sys
from pyspark.sql import SparkSession
from soundstar.plans.specs import ALL_TABLES
from soundstar.plans.warehouse import Warehouse
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
wh = Warehouse(spark, sys.argv[1])
counts = [wh.row_count(t.name) for t in ALL_TABLES]
spark.sql(f"INSERT INTO {wh.qualified('users')} VALUES ('1', 'A', 'B', 'F', 'free')")
try:
    spark.sql(f"INSERT INTO {wh.qualified('users')} VALUES ('1', 'A', 'B', '{'F' * 31}', 'free')")
except Exception as e:
    counts.append("LIMIT" in str(e))
print("COUNTS", counts)
"""


def test_another_process_finds_and_fills_reset_tables(spark, tmp_root):
    wh = Warehouse(spark, tmp_root + "/wh", db="reset_t")
    events, songs = staged(spark, [("A", "T", 7, 1)], [(1, "A", "T", None)])
    pipeline.build_star(wh, events, songs)
    for _ in range(2):
        wh.reset()
        assert all(wh.row_count(t.name) == 0 for t in ALL_TABLES)
    for users in (0, 1):
        seen = subprocess.run([sys.executable, "-c", VISIT, wh.root], capture_output=True, text=True, timeout=300, check=True)
        assert f"COUNTS {[0, 0, 0, users, 0, 0, 0, True]}" in seen.stdout
    assert wh.row_count("users") == 2


def test_reset_job_refills_every_table(spark, data_dir):
    rows = [tuple(r) for r in jobs.reset_warehouse(spark, os.path.join(data_dir, "sf0.001")).collect()]
    assert len(rows) == 7 and all(before == refilled > 0 == empty for _, before, empty, refilled in rows)
