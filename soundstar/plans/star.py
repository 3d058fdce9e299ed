"""The five star-schema builders.

Each builder is a function from staging DataFrames to the rows of one star
table, before keys and checks.  They accept the raw log and catalog as well
as the typed staging tables, so ``userId`` may be text or integer and
coordinates may be numbers or text.  Dimensions never derive from the fact:
unmatched plays still feed ``users`` and ``time``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soundstar.functions.timeparts import calendar_parts, epoch_ms_to_second

FACT_COLUMNS = ["start_time", "user_id", "level", "song_id", "artist_id",
                "session_id", "location", "user_agent"]
#: What the plays of a session have in common, unless the level or a text changes on the way.
VISIT_COLUMNS = ["user_id", "level", "session_id", "location", "user_agent"]


def plays(events: DataFrame) -> DataFrame:
    """Play events: ``page = 'NextSong'``; a NULL page drops out."""
    return events.where(F.col("page") == "NextSong")


def user_id_text(c: str = "userId") -> Column:
    """userId as an integer written as text; empty text and NULL give NULL."""
    return F.nullif(F.trim(F.col(c).cast("string")), F.lit("")).cast("int").cast("string")


def catalog_pairs(songs: DataFrame) -> DataFrame:
    """Distinct (artist_name, title, song_id, artist_id) of the catalog.

    NULL names or titles never match, so they are dropped before the join.
    """
    return (songs.where(F.col("artist_name").isNotNull() & F.col("title").isNotNull())
            .select("artist_name", "title", "song_id", "artist_id")
            .distinct())


def match_catalog(p: DataFrame, songs: DataFrame, duration_tolerance: float | None = None) -> DataFrame:
    """Plays (artist, song, _length) joined to the catalog's song ids; see ``songplay_rows``."""
    if duration_tolerance is None:
        c = catalog_pairs(songs)
        cond = (p["artist"] == c["artist_name"]) & (p["song"] == c["title"])
    else:
        c = (songs.where(F.col("artist_name").isNotNull() & F.col("title").isNotNull()
                         & F.col("duration").isNotNull())
             .select("artist_name", "title", "song_id", "artist_id",
                     F.col("duration").cast("double").alias("_duration"))
             .distinct())
        cond = ((p["artist"] == c["artist_name"]) & (p["song"] == c["title"])
                & (F.abs(p["_length"] - c["_duration"]) <= duration_tolerance))
    return p.join(c, cond, "inner")


def songplay_rows(events: DataFrame, songs: DataFrame,
                  duration_tolerance: float | None = None,
                  partition_by: str | None = None, deduplicate: bool = True) -> DataFrame:
    """Distinct fact tuples: plays matched exactly on artist name and title.

    Matching is case-, space- and Unicode-form-sensitive; several song ids
    with one artist and title each give a row.  With ``duration_tolerance``
    the played length must also lie within that many seconds of the
    catalog's duration (NULLs never match).  With ``partition_by`` the
    matched rows are shuffled by that column before deduplication, so a
    later step partitioned the same way needs no further exchange.  With
    ``deduplicate=False`` the matched tuples are returned with repeats, for
    callers that deduplicate themselves (a stream keeps seen tuples in state).
    """
    p = plays(events).select(
        epoch_ms_to_second("ts").alias("start_time"),
        user_id_text().alias("user_id"),
        "level",
        F.col("sessionId").cast("string").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        "artist", "song",
        F.col("length").cast("double").alias("_length"),
    )
    matched = match_catalog(p, songs, duration_tolerance).select(*FACT_COLUMNS)
    if not deduplicate:
        return matched
    if partition_by is not None:
        matched = matched.repartition(partition_by)
    return matched.distinct()


def compact_songplay_rows(events: DataFrame, songs: DataFrame, duration_tolerance: float | None = None) -> DataFrame:
    """The tuples of ``songplay_rows`` with repeats, matched without moving the texts of every play.

    A session repeats its user, location and browser texts on each play.  While
    the plays meet the catalog, the session id and a hash stand for them.  They
    are then joined back, moved once per session.  That leaves a session's rows
    side by side, so a later shuffle of them compresses well.
    """
    own = plays(events).select(
        epoch_ms_to_second("ts").alias("start_time"), user_id_text().alias("user_id"), "level",
        F.col("sessionId").cast("string").alias("session_id"), "location", F.col("userAgent").alias("user_agent"),
        "artist", "song", F.col("length").cast("double").alias("_length"))
    # A hash passes over NULLs, so it also takes in which columns are NULL.
    visit = F.xxhash64(*VISIT_COLUMNS, *(F.col(c).isNull() for c in VISIT_COLUMNS))
    visits = own.select(visit.alias("_known"), *VISIT_COLUMNS).distinct()
    matched = match_catalog(own.select("start_time", F.col("session_id").alias("_session"), visit.alias("_visit"),
                                       "artist", "song", "_length"), songs, duration_tolerance)
    same = (F.col("_visit") == F.col("_known")) & F.col("_session").eqNullSafe(F.col("session_id"))
    return (matched.select("start_time", "_session", "_visit", "song_id", "artist_id")
            .join(visits, same).select(*FACT_COLUMNS))


def user_rows(events: DataFrame) -> DataFrame:
    """Distinct user attribute tuples of plays that carry a user."""
    return (plays(events)
            .select(user_id_text().alias("user_id"),
                    F.col("firstName").alias("first_name"),
                    F.col("lastName").alias("last_name"),
                    "gender", "level")
            .where(F.col("user_id").isNotNull())
            .distinct())


def rounded(c: Column, scale: int, precision: int) -> Column:
    """Round half away from zero to ``scale`` decimals as decimal(precision, scale)."""
    return c.cast("decimal(38,18)").cast(f"decimal({precision},{scale})")


def song_rows(songs: DataFrame, scale: int = 0) -> DataFrame:
    """Distinct song tuples with durations rounded to ``scale`` decimals."""
    precision = 9 if scale == 0 else 12
    return (songs.where(F.col("song_id").isNotNull())
            .select("song_id", "title", "artist_id",
                    F.col("year").cast("int").alias("year"),
                    rounded(F.col("duration"), scale, precision).alias("duration"))
            .distinct())


def artist_rows(songs: DataFrame, scale: int = 0) -> DataFrame:
    """Distinct artist tuples.

    With ``scale=0`` (the warehouse's DECIMAL(9)) the tuples are made distinct
    on the coordinates as delivered and only then rounded to whole degrees,
    so two deliveries differing in fractions give two identical rows.  With a
    positive scale the coordinates are rounded first and then deduplicated.
    """
    base = songs.where(F.col("artist_id").isNotNull()).select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )
    precision = 9
    if scale == 0:
        return base.distinct().select(
            "artist_id", "name", "location",
            rounded(F.col("latitude"), 0, precision).alias("latitude"),
            rounded(F.col("longitude"), 0, precision).alias("longitude"))
    return base.select(
        "artist_id", "name", "location",
        rounded(F.col("latitude"), scale, precision).alias("latitude"),
        rounded(F.col("longitude"), scale, precision).alias("longitude")).distinct()


def time_rows(events: DataFrame, weekday: str = "week") -> DataFrame:
    """Each distinct second with a play, with its calendar parts."""
    seconds = plays(events).select(epoch_ms_to_second("ts").alias("start_time")).distinct()
    return seconds.select("start_time", *calendar_parts("start_time", weekday))
