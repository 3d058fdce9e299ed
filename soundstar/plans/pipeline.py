"""Filling the star tables: append, overwrite, rerun and resume.

``build_table`` computes one star table from the staging frames and writes
it through the warehouse's checks.  ``build_star`` runs the five builders in
order (fact, then users, songs, artists, time), each table committed on its
own; the first failing table stops the run and earlier tables stay written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from soundstar.operators.keys import ranged_keys
from soundstar.plans import star
from soundstar.plans.specs import STAR_TABLES, TableSpec
from soundstar.plans.warehouse import Warehouse

STAR_ORDER = ("songplays", "users", "songs", "artists", "time")


def fact_order() -> list:
    """Total order of fact tuples used for key assignment (NULLs first)."""
    return [F.col(c).asc_nulls_first() for c in star.FACT_COLUMNS]


def keyed_songplays(rows: DataFrame, start: int = 0) -> DataFrame:
    """Drop repeated fact tuples and give the others dense keys from ``start`` in fact order."""
    return ranged_keys(rows.select(star.FACT_COLUMNS), "songplay_id", fact_order(), start=start, distinct=True).select(
        "songplay_id", *star.FACT_COLUMNS)


def star_rows(table: str, events: DataFrame, songs: DataFrame, options: dict | None = None
              ) -> DataFrame:
    """Rows of one star table, before keys and checks."""
    o = options or {}
    if table == "songplays":
        return star.songplay_rows(events, songs, o.get("duration_tolerance"))
    if table == "users":
        return star.user_rows(events)
    if table == "songs":
        return star.song_rows(songs, o.get("duration_scale", 0))
    if table == "artists":
        return star.artist_rows(songs, o.get("coordinate_scale", 0))
    if table == "time":
        return star.time_rows(events, o.get("weekday", "week"))
    raise KeyError(table)


SPECS: dict[str, TableSpec] = {s.name: s for s in STAR_TABLES}


def build_table(wh: Warehouse, table: str, events: DataFrame, songs: DataFrame,
                mode: str = "append", layout: bool = False) -> int:
    """Compute one star table and append it (or replace its rows).

    Fact keys continue after the table's current largest key on append and
    restart at 0 on overwrite.  Returns the number of rows written.
    """
    spec = SPECS[table]
    existed = wh.exists(table)
    before = wh.row_count(table) if (mode == "append" and existed) else 0
    if table == "songplays":
        start = 0
        if mode == "append" and before:
            start = wh.max_value("songplays", "songplay_id") + 1
        rows = keyed_songplays(star.compact_songplay_rows(events, songs), start)
    else:
        rows = star_rows(table, events, songs)
    if mode == "append":
        wh.append(spec, rows, layout=layout)
    elif mode == "overwrite":
        wh.overwrite(spec, rows, layout=layout)
        before = 0
    else:
        raise ValueError(f"mode must be 'append' or 'overwrite', not {mode!r}")
    return wh.row_count(table) - before


def build_star(wh: Warehouse, events: DataFrame, songs: DataFrame, mode: str = "append",
               layout: bool = False,
               on_done: Callable[[str, int], None] | None = None,
               skip: frozenset[str] = frozenset()) -> list[tuple[str, int]]:
    """Fill songplays, users, songs, artists and time in that order.

    Each table is committed on its own.  ``skip`` names tables already
    complete (used when resuming); ``on_done`` is called after each commit.
    """
    out = []
    for table in STAR_ORDER:
        if table in skip:
            continue
        n = build_table(wh, table, events, songs, mode=mode, layout=layout)
        out.append((table, n))
        if on_done is not None:
            on_done(table, n)
    return out


def counts_frame(spark: SparkSession, rows: list[tuple], names: list[str]) -> DataFrame:
    """A small result frame of (table_name, count...) rows."""
    fields = [T.StructField(names[0], T.StringType(), False)] + [
        T.StructField(n, T.LongType(), True) for n in names[1:]]
    return spark.createDataFrame([tuple(r) for r in rows], T.StructType(fields))


LEDGER = "_build_ledger"


def resume_star(wh: Warehouse, events: DataFrame, songs: DataFrame, build_id: str
                ) -> list[tuple[str, int]]:
    """Finish a star build that may have stopped part-way.

    A ledger table records ``(build_id, table_name)`` after each table
    commits.  On restart, tables recorded for this build are skipped; every
    other table is rewritten in overwrite mode, which discards any rows a
    stopped write may have left, so no table is doubled or partial.
    """
    spark = wh.spark
    spark.sql(f"CREATE TABLE IF NOT EXISTS {wh.qualified(LEDGER)} "
              f"(build_id STRING, table_name STRING, rows_written BIGINT) USING parquet "
              f"LOCATION '{wh.root}/{LEDGER}'")
    done = {r["table_name"] for r in wh.table(LEDGER).where(F.col("build_id") == build_id)
            .select("table_name").collect()}

    def record(table: str, n: int) -> None:
        spark.createDataFrame([(build_id, table, n)],
                              "build_id string, table_name string, rows_written bigint"
                              ).write.insertInto(wh.qualified(LEDGER))

    build_star(wh, events, songs, mode="overwrite", on_done=record, skip=frozenset(done))
    return [(t, wh.row_count(t)) for t in STAR_ORDER]
