"""Properties of the star build over generated logs that include odd rows.

The generated names, users and agents are made up for the tests.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from soundstar.plans import pipeline, star
from soundstar.plans.warehouse import Warehouse
from tests.fixtures import LOG_SCHEMA, SONG_SCHEMA, log_row, song_row

ARTISTS = ["Alpha", "alpha", "Beta ", "Béta", "Gamma", None]
TITLES = ["One", "one", "Two", "Same", "Café", "Café", None]


def _generate(spark, seed):
    rnd = random.Random(seed)
    songs = [song_row(f"AR{rnd.randrange(4)}", f"SO{i}", rnd.choice(TITLES[:-1]), rnd.choice(ARTISTS[:-1]),
                      rnd.choice([None, 100.4, 100.5, 200.0]), rnd.choice([0, 1999, 2004]),
                      rnd.choice([None, 35.1, 35.2]), rnd.choice([None, -90.0]),
                      rnd.choice([None, "", "Memphis"])) for i in range(12)]
    base = 1_541_000_000_000
    log = []
    for _ in range(300):
        user = rnd.choice(["", "7", "7", "7", "8", "9"])
        log.append(log_row(rnd.choice(ARTISTS), rnd.choice(TITLES), page=rnd.choice(["NextSong"] * 4 + ["Home", None]),
                           ts=base + rnd.randrange(0, 5_000_000), userId=user,
                           firstName="A" if user else None, level=rnd.choice(["free", "paid"]),
                           sessionId=rnd.randrange(3), location=rnd.choice([None, "Reno, NV"]),
                           userAgent=rnd.choice([None, "ua"])))
    return spark.createDataFrame(log, LOG_SCHEMA), spark.createDataFrame(songs, SONG_SCHEMA)


def _tables(log, songs):
    return {t: sorted(map(repr, pipeline.star_rows(t, log, songs).collect())) for t in pipeline.STAR_ORDER}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_repeats_and_partitioning_change_nothing(spark, seed):
    log, songs = _generate(spark, seed)
    want = _tables(log, songs)
    repeated = log.unionByName(log.sample(fraction=0.3, seed=seed)).repartition(7)
    assert _tables(repeated, songs.unionByName(songs).repartition(3)) == want


@pytest.mark.parametrize("seed", [4, 5])
def test_keys_unique_and_fact_keys_in_dimensions(spark, tmp_root, seed):
    log, songs = _generate(spark, seed)
    # Songs without a duration are rejected by the songs build; keep the valid ones here.
    songs = songs.where(F.col("duration").isNotNull())
    plays_with_user = star.plays(log).where(F.col("userId") != "")
    wh = Warehouse(spark, f"{tmp_root}/wh", db=f"props_{seed}")
    for _ in range(2):
        pipeline.build_table(wh, "songplays", plays_with_user, songs)
    ids = [r[0] for r in wh.table("songplays").select("songplay_id").collect()]
    assert len(ids) == len(set(ids)) and sorted(ids) == list(range(len(ids)))
    for t in ["users", "songs", "artists", "time"]:
        pipeline.build_table(wh, t, plays_with_user, songs)
    fact = wh.table("songplays")
    for dim, key in [("users", "user_id"), ("songs", "song_id"), ("artists", "artist_id"), ("time", "start_time")]:
        assert fact.join(wh.table(dim).select(key).distinct(), key, "left_anti").count() == 0
