"""The five star builders on hand-made rows with duplicates, ties and case mismatches."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from soundstar.plans import pipeline, star
from soundstar.plans.warehouse import Warehouse
from tests.fixtures import LOG_SCHEMA, golden_log, golden_songs, log_row


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_songplays_golden(spark, tmp_root):
    wh = Warehouse(spark, tmp_root + "/wh", db="golden_fact")
    n = pipeline.build_table(wh, "songplays", golden_log(spark), golden_songs(spark))
    got = sorted(tuple(r) for r in wh.table("songplays").collect())
    t = dt.datetime
    assert n == 4
    assert got == [
        (0, t(2018, 11, 1, 21, 1, 46), "7", "free", "SO1", "AR1", "10", "Reno", "ua1"),
        (1, t(2018, 11, 1, 21, 5, 52), "7", "paid", "SO3", "AR2", "10", "Reno", "ua1"),
        (2, t(2018, 11, 1, 21, 5, 52), "7", "paid", "SO4", "AR2", "10", "Reno", "ua1"),
        (3, t(2018, 11, 4, 0, 0, 0), "8", "free", "SO2", "AR1", "11", None, "ua2"),
    ]


def test_dimensions_golden(spark):
    log, songs = golden_log(spark), golden_songs(spark)
    assert rows(star.user_rows(log), "user_id", "first_name", "last_name", "gender", "level") == [
        ("7", "Ada", "Lee", "F", "free"), ("7", "Ada", "Lee", "F", "paid"), ("8", "Bo", "Kim", "M", "free")]
    assert rows(star.song_rows(songs), "song_id", "title", "artist_id", "year", "duration") == [
        ("SO1", "One", "AR1", 2004, Decimal(219)), ("SO2", "Two", "AR1", 0, Decimal(101)),
        ("SO3", "Same", "AR2", 1999, Decimal(180)), ("SO4", "Same", "AR2", 2001, Decimal(182))]
    assert rows(star.artist_rows(songs), "artist_id", "name", "location", "latitude", "longitude") == [
        ("AR1", "Alpha", "Memphis", Decimal(35), Decimal(-90)),
        ("AR1", "Alpha", "Memphis, TN", Decimal(35), Decimal(-90)),
        ("AR2", "Beta", None, None, None)]


def test_time_golden(spark):
    t = star.time_rows(golden_log(spark))
    got = rows(t, "start_time", "hour", "day", "week", "month", "year", "weekday")
    d = dt.datetime
    assert got == [
        (d(2018, 11, 1, 21, 1, 46), 21, 1, 44, 11, 2018, 44),
        (d(2018, 11, 1, 21, 5, 52), 21, 1, 44, 11, 2018, 44),
        (d(2018, 11, 4, 0, 0, 0), 0, 4, 44, 11, 2018, 44),
        (d(2018, 12, 31, 0, 0, 0), 0, 31, 1, 12, 2018, 1),
        (d(2021, 1, 1, 0, 0, 0), 0, 1, 53, 1, 2021, 53),
    ]
    dow = rows(star.time_rows(golden_log(spark), weekday="dow"), "start_time", "weekday")
    assert [w for _, w in dow] == [4, 4, 0, 1, 5]


def test_session_time_zone_changes_nothing(spark):
    before = rows(star.time_rows(golden_log(spark)), "start_time", "hour", "day")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = rows(star.time_rows(golden_log(spark)), "start_time", "hour", "day")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_negative_epoch_truncates_toward_zero(spark):
    from soundstar.functions.timeparts import epoch_ms_to_second

    r = spark.createDataFrame([(-1500,)], "ts bigint").select(epoch_ms_to_second("ts").alias("t")).first()
    assert r["t"] == dt.datetime(1969, 12, 31, 23, 59, 59)


def test_rerun_appends_and_keys_continue(spark, tmp_root):
    wh = Warehouse(spark, tmp_root + "/wh", db="golden_rerun")
    log, songs = golden_log(spark), golden_songs(spark)
    pipeline.build_star(wh, log, songs)
    pipeline.build_star(wh, log, songs)
    ids = [r[0] for r in wh.table("songplays").select("songplay_id").collect()]
    assert sorted(ids) == list(range(8))
    assert wh.row_count("time") == 10


def test_overwrite_rebuild_leaves_one_build(spark, tmp_root):
    wh = Warehouse(spark, tmp_root + "/wh", db="golden_over")
    log, songs = golden_log(spark), golden_songs(spark)
    pipeline.build_star(wh, log, songs)
    pipeline.build_star(wh, log, songs, mode="overwrite")
    pipeline.build_star(wh, log, songs, mode="overwrite")
    assert [wh.row_count(t) for t in pipeline.STAR_ORDER] == [4, 3, 4, 3, 5]


def test_matched_play_without_user_fails_and_writes_nothing(spark, tmp_root):
    from tests.fixtures import LOG_SCHEMA, log_row

    bad = spark.createDataFrame([log_row("Alpha", "One", ts=1541106106796, userId="")], LOG_SCHEMA)
    wh = Warehouse(spark, tmp_root + "/wh", db="golden_bad")
    with pytest.raises(Exception, match="NOT NULL"):
        pipeline.build_table(wh, "songplays", bad, golden_songs(spark))
    assert wh.row_count("songplays") == 0


def test_overlong_location_fails(spark, tmp_root):
    from tests.fixtures import LOG_SCHEMA, log_row

    bad = spark.createDataFrame([log_row("Alpha", "One", ts=1541106106796, userId="3",
                                         location="x" * 101)], LOG_SCHEMA)
    wh = Warehouse(spark, tmp_root + "/wh", db="golden_long")
    with pytest.raises(Exception, match="longer than 100"):
        pipeline.build_table(wh, "songplays", bad, golden_songs(spark))


def test_failed_overwrite_keeps_old_rows(spark, tmp_root):
    from tests.fixtures import LOG_SCHEMA, log_row

    wh = Warehouse(spark, tmp_root + "/wh", db="golden_keep")
    pipeline.build_table(wh, "songplays", golden_log(spark), golden_songs(spark))
    bad = spark.createDataFrame([log_row("Alpha", "One", ts=1541106106796, userId="")], LOG_SCHEMA)
    with pytest.raises(Exception):
        pipeline.build_table(wh, "songplays", bad, golden_songs(spark), mode="overwrite")
    assert wh.row_count("songplays") == 4


def test_empty_inputs_give_empty_typed_tables(spark, tmp_root):
    wh = Warehouse(spark, tmp_root + "/wh", db="golden_empty")
    log = golden_log(spark).limit(0)
    songs = golden_songs(spark).limit(0)
    out = pipeline.build_star(wh, log, songs)
    assert [n for _, n in out] == [0, 0, 0, 0, 0]
    assert wh.table("time").schema.simpleString().startswith("struct<start_time:timestamp_ntz,hour:smallint")


def test_resume_skips_finished_tables(spark, tmp_root):
    wh = Warehouse(spark, tmp_root + "/wh", db="golden_resume")
    log, songs = golden_log(spark), golden_songs(spark)
    out = pipeline.resume_star(wh, log, songs, "b1")
    again = pipeline.resume_star(wh, log, songs, "b1")
    assert out == again
    assert [n for _, n in out] == [4, 3, 4, 3, 5]


def test_song_with_null_title_fails_the_songs_build(spark, tmp_root):
    from tests.fixtures import SONG_SCHEMA, song_row

    songs = spark.createDataFrame([song_row("AR1", "SO1", None, "Alpha", 200.0, 2000)], SONG_SCHEMA)
    wh = Warehouse(spark, tmp_root + "/wh", db="edge_title")
    with pytest.raises(Exception, match="songs.title"):
        pipeline.build_table(wh, "songs", golden_log(spark), songs)
    assert wh.row_count("songs") == 0


def test_text_latitude_fails_the_artists_build(spark, tmp_root):
    # Staging keeps coordinates as text; a word cannot become a number.
    songs = spark.createDataFrame(
        [("AR1", "Alpha", "Memphis", "north", "-90.0")],
        "artist_id string, artist_name string, artist_location string, artist_latitude string, "
        "artist_longitude string")
    wh = Warehouse(spark, tmp_root + "/wh", db="edge_lat")
    with pytest.raises(Exception):
        wh.append(pipeline.SPECS["artists"], star.artist_rows(songs))
    assert wh.row_count("artists") == 0


def test_fractions_leave_identical_artist_rows(spark):
    from tests.fixtures import SONG_SCHEMA, song_row

    songs = spark.createDataFrame([
        song_row("AR1", "SO1", "One", "Alpha", 1.0, 1, 35.1, -90.0, "Memphis"),
        song_row("AR1", "SO2", "Two", "Alpha", 1.0, 1, 35.2, -90.0, "Memphis"),
    ], SONG_SCHEMA)
    got = rows(star.artist_rows(songs), "artist_id", "name", "location", "latitude", "longitude")
    assert got == [("AR1", "Alpha", "Memphis", Decimal(35), Decimal(-90))] * 2


def test_null_artist_never_matches(spark):
    from tests.fixtures import LOG_SCHEMA, SONG_SCHEMA, log_row, song_row

    songs = spark.createDataFrame([song_row("AR1", "SO1", "Same", None, 1.0, 1)], SONG_SCHEMA)
    log = spark.createDataFrame([log_row(None, "Same", ts=1541106106796, userId="3")], LOG_SCHEMA)
    assert star.songplay_rows(log, songs).count() == 0


def test_plays_keep_their_own_texts(spark):
    # Made-up plays whose level, user and texts change or are missing within one session.
    texts = [dict(userId=u, level=v, location=place, userAgent=agent, sessionId=s)
             for u in ("7", "", None) for v in ("free", None) for s in (10, None)
             for place, agent in (("x", None), (None, "x"), (None, None), ("x", "x"))]
    log = spark.createDataFrame([log_row("Beta", "Same", ts=k % 5 * 1000, length=180.0, **t)
                                 for k, t in enumerate(texts * 2)], LOG_SCHEMA)
    for tolerance in (None, 1.0):
        want = star.songplay_rows(log, golden_songs(spark), tolerance, deduplicate=False)
        got = star.compact_songplay_rows(log, golden_songs(spark), tolerance)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_resume_after_stop_inside_a_table(spark, tmp_root, monkeypatch):
    wh = Warehouse(spark, tmp_root + "/wh", db="golden_resume_mid")
    log, songs = golden_log(spark), golden_songs(spark)
    original = pipeline.build_table

    def stop_after_users_write(wh_, table, *args, **kwargs):
        n = original(wh_, table, *args, **kwargs)
        if table == "users":
            raise RuntimeError("stopped after the users rows were written")
        return n

    monkeypatch.setattr(pipeline, "build_table", stop_after_users_write)
    with pytest.raises(RuntimeError):
        pipeline.resume_star(wh, log, songs, "b2")
    monkeypatch.setattr(pipeline, "build_table", original)
    out = pipeline.resume_star(wh, log, songs, "b2")
    assert [n for _, n in out] == [4, 3, 4, 3, 5]
    ids = [r[0] for r in wh.table("songplays").select("songplay_id").collect()]
    assert sorted(ids) == [0, 1, 2, 3]


def test_reset_leaves_seven_empty_typed_tables(spark, tmp_root):
    from soundstar.plans.specs import ALL_TABLES

    wh = Warehouse(spark, tmp_root + "/wh", db="golden_reset")
    pipeline.build_star(wh, golden_log(spark), golden_songs(spark))
    wh.reset()
    for spec in ALL_TABLES:
        assert wh.row_count(spec.name) == 0
        assert wh.table(spec.name).columns == spec.names


def test_overwrite_stopped_during_the_write_keeps_old_rows(spark, tmp_root):
    wh = Warehouse(spark, tmp_root + "/wh", db="golden_stopped")
    spec = pipeline.SPECS["users"]
    wh.create(spec)
    wh.append(spec, spark.range(3).select(*(F.col("id").cast(f.dataType).alias(f.name) for f in wh.table("users").schema)))

    @F.udf("string")
    def lost_disk(value):
        raise OSError("made up for the test: the disk is gone")

    broken = wh.table("users").withColumn("first_name", lost_disk("first_name"))
    with pytest.raises(Exception, match="the disk is gone"):
        wh.overwrite(spec, broken)
    assert wh.row_count("users") == 3


def test_new_session_finds_rows_after_reset_and_overwrite(spark, tmp_root):
    log, songs = golden_log(spark), golden_songs(spark)
    first = Warehouse(spark, tmp_root + "/wh", db="golden_first")
    first.reset()
    pipeline.build_star(first, log, songs)
    pipeline.build_table(first, "users", log, songs, mode="overwrite")
    again = Warehouse(spark, tmp_root + "/wh", db="golden_again")
    again.ensure()
    for name in ("songplays", "users", "songs", "artists", "time"):
        assert again.row_count(name) == first.row_count(name) > 0


def test_layout_write_adds_at_most_one_file_per_bucket(spark, tmp_root):
    wh = Warehouse(spark, tmp_root + "/wh", db="golden_files", buckets=3)
    pipeline.build_table(wh, "songplays", golden_log(spark).repartition(4), golden_songs(spark), layout=True)
    files = wh.table("songplays").select(F.input_file_name()).distinct().count()
    assert 1 <= files <= 3
