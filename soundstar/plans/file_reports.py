"""Reports that follow records from the landing files into the warehouse."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soundstar.functions.timeparts import epoch_ms_to_date
from soundstar.plans import loads, star
from soundstar.plans.warehouse import Warehouse
from soundstar.sources import landing
from soundstar.sources.objects import list_objects

#: What makes two plays one fact row, apart from the song they match.
PLAY_KEY = ["second", "userId", "level", "artist", "song", "sessionId", "location", "userAgent"]


def parsed_lines(spark: SparkSession, wh: Warehouse, root: str, prefixes: tuple[str, ...] = loads.LOG_PREFIXES) -> DataFrame:
    """Every line that isn't blank with its file, number and ``reason`` if bad, and the staging columns of good ones."""
    lines, mapping = loads.judged_lines(spark, root, prefixes)
    source = F.struct("path", "line_no", "reason")
    good = F.when(F.col("reason").isNull(), F.col("line"))
    scratch = f"{wh.root}/_scratch/parsed-{uuid.uuid4().hex[:12]}"
    lines.where(~F.col("blank")).select(landing.with_source(source, good)).write.text(scratch)
    raw = landing.read_with_source(spark, scratch, "path string, line_no int, reason string", list(mapping.values()))
    return raw.select("path", "line_no", "reason", *landing.event_columns(mapping, strict=False))


def delivered_songs(spark: SparkSession, wh: Warehouse, root: str) -> DataFrame:
    return landing.raw_songs(spark, wh, root, list_objects(spark, root, "song_data/"))


def catalog_names(songs: DataFrame) -> DataFrame:
    """Distinct (artist, song) that plays can match."""
    return songs.select(F.col("artist_name").alias("artist"), F.col("title").alias("song")).dropna().distinct()


def reconcile_log_files(spark: SparkSession, wh: Warehouse, root: str, songs: DataFrame) -> DataFrame:
    """Per log object, what became of its lines on the way to the fact; the five counts add up to ``lines``.

    ``songs`` is the catalog beside the delivered song objects.  Of plays that
    give one fact row the first by path and line number counts as a fact play
    and the others as repeated.  Blank lines count nowhere.
    """
    lines = parsed_lines(spark, wh, root)
    names = catalog_names(songs).union(catalog_names(delivered_songs(spark, wh, root))).distinct()
    judged = wh.written(lines.join(names.withColumn("known", F.lit(True)), ["artist", "song"], "left").withColumn(
        "outcome", F.when(F.col("reason").isNotNull(), "bad_lines").when(~F.col("page").eqNullSafe("NextSong"), "other_pages")
        .when(F.col("known").isNull(), "unmatched_plays").otherwise("matched")), "outcomes")

    def number(outcome: str) -> Column:
        return F.count_if(F.col("outcome") == outcome)

    counts = judged.groupBy("path").agg(F.count("*").alias("lines"), number("matched").alias("matched"), *(
        number(outcome).alias(outcome) for outcome in ("bad_lines", "other_pages", "unmatched_plays")))
    firsts = (judged.where("outcome = 'matched'").withColumn("second", F.expr("ts div 1000"))
              .groupBy(*PLAY_KEY).agg(F.min(F.struct("path", "line_no")).alias("first"))
              .groupBy("first.path").agg(F.count("*").alias("fact_plays")))
    files = list_objects(spark, root, *loads.LOG_PREFIXES).select("path")
    both = files.join(counts, "path", "left").join(firsts, "path", "left").na.fill(0)
    return both.select("path", "lines", "bad_lines", "other_pages", "unmatched_plays",
                       (F.col("matched") - F.col("fact_plays")).alias("repeated_plays"), "fact_plays")


def catalog_freshness(spark: SparkSession, wh: Warehouse, root: str, events: DataFrame, songs: DataFrame) -> DataFrame:
    """Per day, plays of songs whose first catalog object arrived only after the play, and how late it came.

    Plays are those of ``events`` and of the good lines of the log objects.
    ``songs`` is the catalog from before all plays.
    """
    columns = ["ts", "artist", "song"]
    plays = star.plays(events).select(columns).unionByName(
        star.plays(parsed_lines(spark, wh, root).where("reason IS NULL")).select(columns))
    arrivals = (delivered_songs(spark, wh, root).groupBy(F.col("artist_name").alias("artist"), F.col("title").alias("song"))
                .agg(F.min(F.unix_micros("modified")).alias("arrived")).join(catalog_names(songs), ["artist", "song"], "left_anti"))
    lag = (F.col("arrived") - F.col("ts") * 1000) / 1_000_000
    dated = plays.join(arrivals, ["artist", "song"], "left").select(
        epoch_ms_to_date("ts").alias("play_date"), F.when(lag > 0, lag).alias("lag"), F.struct("artist", "song").alias("name"))
    return dated.groupBy("play_date").agg(
        F.count("*").alias("plays"), F.count("lag").alias("early_plays"),
        F.count_distinct(F.when(F.col("lag").isNotNull(), F.col("name"))).alias("early_songs"),
        F.avg("lag").alias("mean_lag_seconds"), F.max("lag").alias("max_lag_seconds"))
