"""Runnable jobs over a folder of delivered tables.

Every job takes ``(spark, folder)``: ``folder`` holds ``listen_log.parquet``
and ``song_records.parquet``.  Jobs that write tables create a fresh
warehouse under the shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundstar.functions.checks import guarded, violations
from soundstar.plans import pipeline, star
from soundstar.plans.specs import (ARTISTS, SONGPLAYS, SONGS, STAGING_EVENTS, STAGING_SONGS, USERS,
                                   Column, TableSpec)
from soundstar.plans.warehouse import Warehouse, scratch_root
from soundstar.sources import tables


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return tables.listen_log(spark, folder), tables.song_records(spark, folder)


def new_warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, scratch_root(spark, label))


def _build_one(spark: SparkSession, folder: str, table: str) -> DataFrame:
    events, songs = _inputs(spark, folder)
    wh = new_warehouse(spark, table)
    pipeline.build_table(wh, table, events, songs)
    return wh.table(table)


def build_songplays(spark: SparkSession, folder: str) -> DataFrame:
    """Fact of plays matched to the catalog, deduplicated and keyed; appended to songplays."""
    return _build_one(spark, folder, "songplays")


def build_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct user attribute tuples of plays with a user; appended to users."""
    return _build_one(spark, folder, "users")


def build_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct catalog song tuples, whole-second durations; appended to songs."""
    return _build_one(spark, folder, "songs")


def build_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw artist tuples, coordinates then cut to whole degrees; appended to artists."""
    return _build_one(spark, folder, "artists")


def build_time(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct play seconds with calendar parts; appended to time."""
    return _build_one(spark, folder, "time")


def build_star_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Fill the fact and the four dimensions in order; rows appended per table."""
    events, songs = _inputs(spark, folder)
    wh = new_warehouse(spark, "star")
    out = pipeline.build_star(wh, events, songs)
    return pipeline.counts_frame(spark, out, ["table_name", "rows_appended"])


def rerun_without_reset(spark: SparkSession, folder: str) -> DataFrame:
    """Two append-only star builds in a row; fact keys continue after the maximum."""
    events, songs = _inputs(spark, folder)
    wh = new_warehouse(spark, "rerun")
    pipeline.build_star(wh, events, songs)
    first = {t: wh.row_count(t) for t in pipeline.STAR_ORDER}
    pipeline.build_star(wh, events, songs)
    rows = [(t, first[t], wh.row_count(t)) for t in pipeline.STAR_ORDER]
    return pipeline.counts_frame(spark, rows, ["table_name", "rows_after_first", "rows_after_second"])


def rebuild_star_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the five star tables with one build's rows, validating first."""
    events, songs = _inputs(spark, folder)
    wh = new_warehouse(spark, "rebuild")
    pipeline.build_star(wh, events, songs, mode="append")
    pipeline.build_star(wh, events, songs, mode="overwrite")
    rows = [(t, wh.row_count(t)) for t in pipeline.STAR_ORDER]
    return pipeline.counts_frame(spark, rows, ["table_name", "row_count"])


def resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Finish a star build after a stop, skipping tables the ledger marks complete."""
    events, songs = _inputs(spark, folder)
    wh = new_warehouse(spark, "resume")
    build_id = uuid.uuid4().hex
    # A first attempt that stops after two tables: the ledger records them.
    attempt = {"n": 0}

    class Stop(Exception):
        pass

    def stop_after_two(table: str, n: int) -> None:
        spark.createDataFrame([(build_id, table, n)],
                              "build_id string, table_name string, rows_written bigint"
                              ).write.insertInto(wh.qualified(pipeline.LEDGER))
        attempt["n"] += 1
        if attempt["n"] == 2:
            raise Stop()

    spark.sql(f"CREATE TABLE IF NOT EXISTS {wh.qualified(pipeline.LEDGER)} "
              f"(build_id STRING, table_name STRING, rows_written BIGINT) USING parquet "
              f"LOCATION '{wh.root}/{pipeline.LEDGER}'")
    try:
        pipeline.build_star(wh, events, songs, mode="overwrite", on_done=stop_after_two)
    except Stop:
        pass
    rows = pipeline.resume_star(wh, events, songs, build_id)
    return pipeline.counts_frame(spark, rows, ["table_name", "row_count"])


def songplays_duration_checked(spark: SparkSession, folder: str) -> DataFrame:
    """Fact whose catalog match also needs |length - duration| <= 2 seconds."""
    events, songs = _inputs(spark, folder)
    wh = new_warehouse(spark, "checked")
    rows = star.compact_songplay_rows(events, songs, duration_tolerance=2.0)
    wh.append(SONGPLAYS, pipeline.keyed_songplays(rows))
    return wh.table("songplays")


def time_with_day_of_week(spark: SparkSession, folder: str) -> DataFrame:
    """Time dimension whose weekday is the day of the week, Sunday 0."""
    events, _ = _inputs(spark, folder)
    return star.time_rows(events, weekday="dow")


def songs_fractional_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Songs dimension keeping durations to five decimals."""
    _, songs = _inputs(spark, folder)
    rows = star.song_rows(songs, scale=5)
    spec = TableSpec("songs", tuple(
        Column(c.name, "decimal(12,5)" if c.name == "duration" else c.type, c.nullable, c.max_length)
        for c in SONGS.columns))
    return guarded(rows, spec)


def artists_fractional_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Artists dimension keeping coordinates to five decimals before deduplication."""
    _, songs = _inputs(spark, folder)
    rows = star.artist_rows(songs, scale=5)
    spec = TableSpec("artists", tuple(
        Column(c.name, "decimal(9,5)" if c.name in ("latitude", "longitude") else c.type,
               c.nullable, c.max_length)
        for c in ARTISTS.columns))
    return guarded(rows, spec)


def constraint_violation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every NOT NULL and length violation the star build would hit, per table and column."""
    events, songs = _inputs(spark, folder)
    parts = [
        violations(star.songplay_rows(events, songs), SONGPLAYS),
        violations(star.user_rows(events), USERS),
        violations(star.song_rows(songs), SONGS),
        violations(star.artist_rows(songs), ARTISTS),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def star_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts, duplicate keys, orphan fact keys, unmatched plays and plays without a user."""
    from soundstar.plans.audit import audit

    events, songs = _inputs(spark, folder)
    wh = new_warehouse(spark, "audit")
    pipeline.build_star(wh, events, songs)
    return audit(wh, events, songs)


def songplays_with_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """The fact joined to users, songs, artists and time: wide rows showing inflation."""
    from soundstar.plans.audit import with_dimensions

    events, songs = _inputs(spark, folder)
    wh = new_warehouse(spark, "wide")
    pipeline.build_star(wh, events, songs)
    return with_dimensions(wh)


def staging_from_tables(events: DataFrame, songs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The delivered log and catalog cast to the staging tables' columns."""
    from soundstar.sources.landing import with_row_keys

    ev = events.select(*[
        (F.col(c.name).cast(c.type) if c.type == "string"
         else F.nullif(F.trim(F.col(c.name).cast("string")), F.lit("")).cast(c.type)).alias(c.name)
        for c in STAGING_EVENTS.columns if c.name != STAGING_EVENTS.generated_key])
    ev = with_row_keys(ev, "staging_events_id", 0)
    so = songs.select(*[
        (F.col(c.name).cast("decimal(38,18)").cast(c.type) if c.name == "duration"
         else F.col(c.name).cast(c.type)).alias(c.name) for c in STAGING_SONGS.columns])
    return ev, so


def reset_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Reset a filled warehouse; later sessions that know only its place find empty tables and fill them again."""
    from soundstar.plans.specs import ALL_TABLES

    def fill(wh: Warehouse) -> None:
        events, songs = staging_from_tables(*_inputs(spark, folder))
        wh.append(STAGING_EVENTS, events)
        wh.append(STAGING_SONGS, songs)
        pipeline.build_star(wh, *_inputs(spark, folder))

    wh = new_warehouse(spark, "reset")
    fill(wh)
    counts = [[wh.row_count(t.name) for t in ALL_TABLES]]
    wh.reset()
    for visit in ("found", "refilled"):
        later = Warehouse(spark, wh.root, db=f"{wh.db}_{visit}")
        counts.append([later.row_count(t.name) for t in ALL_TABLES])
        if visit == "found":
            fill(later)
    rows = zip((t.name for t in ALL_TABLES), *counts)
    return pipeline.counts_frame(spark, list(rows), ["table_name", "rows_before", "rows_after_reset", "rows_after_refill"])


def erase_users(spark: SparkSession, folder: str) -> DataFrame:
    """Erase everyone who cancelled from the staged log, the fact and the users; counts per user."""
    from soundstar.plans import erase, refresh

    events, songs = _inputs(spark, folder)
    wh = new_warehouse(spark, "erase")
    wh.reset(batched=True)
    refresh.refresh_star(wh, *staging_from_tables(events, songs), "delivered")
    return erase.erase_users(wh, erase.cancelled_users(events))


def write_star_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Write staging and star tables bucketed by their layout keys and sorted by their sort keys."""
    from soundstar.plans.specs import ALL_TABLES

    events, songs = _inputs(spark, folder)
    wh = new_warehouse(spark, "layout")
    ev, so = staging_from_tables(events, songs)
    wh.append(STAGING_EVENTS, ev, layout=True)
    wh.append(STAGING_SONGS, so, layout=True)
    pipeline.build_star(wh, wh.table("staging_events"), wh.table("staging_songs"), layout=True)
    rows = [(t.name, wh.row_count(t.name), t.layout_key, t.sort_key) for t in ALL_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, layout_key string, "
                                       "sort_key string")


def table_column_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-column statistics of the log and catalog as staging tables, stored beside them."""
    from soundstar.plans.stats import column_statistics

    events, songs = _inputs(spark, folder)
    wh = new_warehouse(spark, "stats")
    stats = column_statistics(events, "staging_events").unionByName(
        column_statistics(songs, "staging_songs"))
    for name, df in (("staging_events", events), ("staging_songs", songs)):
        df.write.format("parquet").option("path", wh.location(name)).saveAsTable(wh.qualified(name))
        wh.analyze(name, columns=True)
    stats.write.format("parquet").option("path", wh.location("column_statistics")).saveAsTable(
        wh.qualified("column_statistics"))
    return wh.table("column_statistics")


def dedupe_listen_log(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct log records with their delivery counts, written as a table."""
    from soundstar.plans.log_reports import dedupe_rows

    wh = new_warehouse(spark, "dedupe")
    out = wh.qualified("listen_log_deduplicated")
    dedupe_rows(tables.listen_log(spark, folder)).write.format("parquet").option(
        "path", wh.location("listen_log_deduplicated")).saveAsTable(out)
    return spark.table(out)


def users_level_history(spark: SparkSession, folder: str, batch_rows: int = 1 << 28) -> DataFrame:
    """Subscription levels as validity intervals, merged batch by batch in arrival order into a history table.

    A batch is the next ``batch_rows`` rows of the log, over as many files as
    they fill, as every merge reads the history again.
    """
    from soundstar.plans.level_history import HISTORY, merge_levels

    log = tables.listen_log_in_arrival_order(spark, folder)
    files, total = [], 0
    for file, rows in log.groupBy("_file").agg(F.max("_row") + 1).orderBy("_file").collect():
        files.append((file, total, total + rows))
        total += rows
    starts = spark.createDataFrame(files, "_file string, _start bigint, _end bigint")
    placed = log.join(F.broadcast(starts), "_file").withColumn("_place", F.col("_start") + F.col("_row"))
    wh = new_warehouse(spark, "levels")
    for first in range(0, max(total, 1), batch_rows):
        last = first + batch_rows - 1
        held = [file for file, start, end in files if start <= last and end > first] or [""]  # only these are read
        merge_levels(wh, placed.where(F.col("_file").between(held[0], held[-1]) & F.col("_place").between(first, last)),
                     f"rows-{first}")
    return wh.table(HISTORY.name)


def upsert_users_dimension(spark: SparkSession, folder: str, batch_rows: int = 1 << 20
                           ) -> DataFrame:
    """Merge the log, in arrival order and in batches, into a one-row-per-user table.

    Batches are consecutive row ranges of each log file, taken in file
    order.  Each merge writes a new version of the table, which also cuts
    the lineage, so a lost executor recomputes at most one batch.
    """
    from soundstar.plans.log_reports import merge_users, user_candidates

    log = tables.listen_log_in_arrival_order(spark, folder).withColumn(
        "_batch", F.floor(F.col("_row") / batch_rows))
    batches = [(r["_file"], r["_batch"]) for r in
               log.select("_file", "_batch").distinct().orderBy("_file", "_batch").collect()]
    wh = new_warehouse(spark, "users_upsert")
    state = None
    for i, (path, b) in enumerate(batches):
        batch = user_candidates(log.where((F.col("_file") == path) & (F.col("_batch") == b)))
        merged = merge_users(state, batch)
        name = f"users_v{i}"
        merged.write.format("parquet").option("path", wh.location(name)).saveAsTable(wh.qualified(name))
        state = wh.table(name)
    if state is None:
        state = merge_users(None, user_candidates(log))
    from soundstar.functions.timeparts import epoch_ms_to_instant

    return state.select("user_id", "first_name", "last_name", "gender", "level",
                        epoch_ms_to_instant("ts").alias("updated_at"))


# Reference SQL (DuckDB dialect) stating what the star builders return, over
# views named after the delivered tables.  Used by the tests as an oracle.
PLAY_SECOND_SQL = "make_timestamp((ts - ts % 1000) * 1000)"
USER_ID_SQL = "CAST(CAST(NULLIF(trim(CAST(userId AS VARCHAR)), '') AS INTEGER) AS VARCHAR)"

FACT_ROWS_SQL = f"""
SELECT DISTINCT {PLAY_SECOND_SQL.replace('ts', 'l.ts')} AS start_time,
       {USER_ID_SQL.replace('userId', 'l.userId')} AS user_id,
       l.level, s.song_id, s.artist_id, CAST(l.sessionId AS VARCHAR) AS session_id,
       l.location, l.userAgent AS user_agent
FROM listen_log l JOIN song_records s ON l.artist = s.artist_name AND l.song = s.title
WHERE l.page = 'NextSong'
"""

SONGPLAYS_SQL = f"""
WITH f AS ({FACT_ROWS_SQL})
SELECT CAST(row_number() OVER (ORDER BY start_time NULLS FIRST, user_id NULLS FIRST,
         level NULLS FIRST, song_id NULLS FIRST, artist_id NULLS FIRST, session_id NULLS FIRST,
         location NULLS FIRST, user_agent NULLS FIRST) - 1 AS INTEGER) AS songplay_id, *
FROM f
"""

USERS_SQL = f"""
SELECT DISTINCT {USER_ID_SQL} AS user_id, firstName AS first_name, lastName AS last_name,
       gender, level
FROM listen_log WHERE page = 'NextSong' AND NULLIF(trim(userId), '') IS NOT NULL
"""

SONGS_SQL = """
SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year,
       CAST(duration AS DECIMAL(9,0)) AS duration
FROM song_records WHERE song_id IS NOT NULL
"""

ARTISTS_SQL = """
SELECT artist_id, name, location, CAST(latitude AS DECIMAL(9,0)) AS latitude,
       CAST(longitude AS DECIMAL(9,0)) AS longitude
FROM (SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
             artist_latitude AS latitude, artist_longitude AS longitude
      FROM song_records WHERE artist_id IS NOT NULL)
"""

TIME_SQL = f"""
SELECT start_time, CAST(hour(start_time) AS SMALLINT) AS hour,
       CAST(day(start_time) AS SMALLINT) AS day, CAST(week(start_time) AS SMALLINT) AS week,
       CAST(month(start_time) AS SMALLINT) AS month, CAST(year(start_time) AS SMALLINT) AS year,
       CAST(week(start_time) AS SMALLINT) AS weekday
FROM (SELECT DISTINCT {PLAY_SECOND_SQL} AS start_time FROM listen_log WHERE page = 'NextSong')
"""

TIME_DAY_OF_WEEK_SQL = TIME_SQL.replace(
    "CAST(week(start_time) AS SMALLINT) AS weekday", "CAST(dayofweek(start_time) AS SMALLINT) AS weekday")

BUILD_STAR_TABLES_SQL = f"""
SELECT 'songplays' AS table_name, CAST(count(*) AS BIGINT) AS rows_appended FROM ({SONGPLAYS_SQL})
UNION ALL SELECT 'users', count(*) FROM ({USERS_SQL})
UNION ALL SELECT 'songs', count(*) FROM ({SONGS_SQL})
UNION ALL SELECT 'artists', count(*) FROM ({ARTISTS_SQL})
UNION ALL SELECT 'time', count(*) FROM ({TIME_SQL})
"""

REBUILD_STAR_SQL = BUILD_STAR_TABLES_SQL.replace("rows_appended", "row_count")

RERUN_WITHOUT_RESET_SQL = f"""
SELECT table_name, rows_appended AS rows_after_first, 2 * rows_appended AS rows_after_second
FROM ({BUILD_STAR_TABLES_SQL})
"""

SONGPLAYS_DURATION_CHECKED_SQL = SONGPLAYS_SQL.replace(
    "ON l.artist = s.artist_name AND l.song = s.title",
    "ON l.artist = s.artist_name AND l.song = s.title AND abs(l.length - s.duration) <= 2")

SONGS_FRACTIONAL_DURATION_SQL = SONGS_SQL.replace("DECIMAL(9,0)", "DECIMAL(12,5)")

ARTISTS_FRACTIONAL_COORDINATES_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       CAST(artist_latitude AS DECIMAL(9,5)) AS latitude,
       CAST(artist_longitude AS DECIMAL(9,5)) AS longitude
FROM song_records WHERE artist_id IS NOT NULL
"""

STAR_AUDIT_SQL = f"""
WITH sp AS ({SONGPLAYS_SQL}), u AS ({USERS_SQL}), s AS ({SONGS_SQL}), a AS ({ARTISTS_SQL}),
t AS ({TIME_SQL}),
p AS (SELECT * FROM listen_log WHERE page = 'NextSong'),
c AS (SELECT DISTINCT artist_name, title FROM song_records
      WHERE artist_name IS NOT NULL AND title IS NOT NULL)
SELECT 'row_count' AS "check", 'songplays' AS table_name, count(*) AS value FROM sp
UNION ALL SELECT 'row_count', 'users', count(*) FROM u
UNION ALL SELECT 'row_count', 'songs', count(*) FROM s
UNION ALL SELECT 'row_count', 'artists', count(*) FROM a
UNION ALL SELECT 'row_count', 'time', count(*) FROM t
UNION ALL SELECT 'duplicate_keys', 'songplays', count(*) - count(DISTINCT songplay_id) FROM sp
UNION ALL SELECT 'duplicate_keys', 'users', count(*) - count(DISTINCT user_id) FROM u
UNION ALL SELECT 'duplicate_keys', 'songs', count(*) - count(DISTINCT song_id) FROM s
UNION ALL SELECT 'duplicate_keys', 'artists', count(*) - count(DISTINCT artist_id) FROM a
UNION ALL SELECT 'duplicate_keys', 'time', count(*) - count(DISTINCT start_time) FROM t
UNION ALL SELECT 'orphan_keys', 'users', count(*) FROM sp WHERE user_id NOT IN (SELECT user_id FROM u)
UNION ALL SELECT 'orphan_keys', 'songs', count(*) FROM sp WHERE song_id NOT IN (SELECT song_id FROM s)
UNION ALL SELECT 'orphan_keys', 'artists', count(*) FROM sp WHERE artist_id NOT IN (SELECT artist_id FROM a)
UNION ALL SELECT 'orphan_keys', 'time', count(*) FROM sp WHERE start_time NOT IN (SELECT start_time FROM t)
UNION ALL SELECT 'unmatched_plays', 'listen_log', count(*) FROM p
  WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.artist_name = p.artist AND c.title = p.song)
UNION ALL SELECT 'plays_without_user', 'listen_log', count(*) FROM p WHERE userId IS NULL OR userId = ''
"""

SONGPLAYS_WITH_DIMENSIONS_SQL = f"""
WITH sp AS ({SONGPLAYS_SQL}), u AS ({USERS_SQL}), s AS ({SONGS_SQL}), a AS ({ARTISTS_SQL}),
t AS ({TIME_SQL})
SELECT sp.songplay_id, sp.start_time, sp.user_id, sp.level, u.first_name, u.last_name,
       u.level AS user_level, sp.song_id, s.title, s.year, s.duration, sp.artist_id,
       a.name AS artist_name, a.location AS artist_location, t.hour, t.week, t.month
FROM sp JOIN u ON u.user_id = sp.user_id JOIN s ON s.song_id = sp.song_id
JOIN a ON a.artist_id = sp.artist_id JOIN t ON t.start_time = sp.start_time
"""

WRITE_STAR_LAYOUT_SQL = f"""
SELECT 'staging_events' AS table_name, count(*) AS row_count, 'sessionId' AS layout_key,
       'sessionId' AS sort_key FROM listen_log
UNION ALL SELECT 'staging_songs', count(*), 'artist_id', 'artist_id' FROM song_records
UNION ALL SELECT 'songplays', count(*), 'user_id', 'songplay_id' FROM ({SONGPLAYS_SQL})
UNION ALL SELECT 'users', count(*), NULL, 'user_id' FROM ({USERS_SQL})
UNION ALL SELECT 'songs', count(*), NULL, 'song_id' FROM ({SONGS_SQL})
UNION ALL SELECT 'artists', count(*), NULL, 'artist_id' FROM ({ARTISTS_SQL})
UNION ALL SELECT 'time', count(*), NULL, 'start_time' FROM ({TIME_SQL})
"""


def _violation_sql(spec, source_sql: str) -> list[str]:
    """One SELECT per constrained column of ``spec`` over the rows of ``source_sql``."""
    parts = []
    for c in spec.columns:
        if c.name not in ("songplay_id",) and not c.nullable:
            parts.append(f"SELECT '{spec.name}' AS table_name, '{c.name}' AS column_name, 'not_null' AS rule, "
                         f"count(*) FILTER (WHERE \"{c.name}\" IS NULL) AS violations, "
                         f"CAST(NULL AS VARCHAR) AS example FROM ({source_sql})")
        if c.max_length is not None:
            parts.append(f"SELECT '{spec.name}', '{c.name}', 'max_length', "
                         f"count(*) FILTER (WHERE length(\"{c.name}\") > {c.max_length}), "
                         f"min(\"{c.name}\") FILTER (WHERE length(\"{c.name}\") > {c.max_length}) "
                         f"FROM ({source_sql})")
    return parts


CONSTRAINT_VIOLATION_REPORT_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    _violation_sql(SONGPLAYS, FACT_ROWS_SQL) + _violation_sql(USERS, USERS_SQL)
    + _violation_sql(SONGS, SONGS_SQL)
    + _violation_sql(ARTISTS, "SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location "
                              "FROM song_records WHERE artist_id IS NOT NULL")
) + ") WHERE violations > 0"
