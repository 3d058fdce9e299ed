"""Reports over the raw listening log.

These read ``listen_log`` directly, matched to the catalog or not.  Per-user
ordered computations (sessions, level runs, transitions, feedback
attribution, lateness) use the bucketed helpers of
``soundstar.operators.ordered`` so a heavy account is spread over many
tasks; everything else is grouped with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soundstar.functions.timeparts import epoch_ms_to_date, epoch_ms_to_instant, week_start
from soundstar.operators.ordered import hour_bucket, previous_row, running_max
from soundstar.plans import star
from soundstar.sources import tables

GAP_MS = 30 * 60 * 1000


def has_user() -> Column:
    return F.col("userId").isNotNull() & (F.col("userId") != "")


def is_play() -> Column:
    return F.col("page") == "NextSong"


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return tables.listen_log(spark, folder)


def record_digest(columns: list[str]) -> list[Column]:
    """128 bits that tell records apart, as two longs; which columns are NULL counts too."""
    parts = [F.col(c).isNull() for c in columns] + [F.col(c) for c in columns]
    return [F.xxhash64(*parts).alias("_digest_1"), F.xxhash64(F.lit(1), *reversed(parts)).alias("_digest_2")]


def _distinct_log(spark: SparkSession, folder: str, where: Column, columns: list[str]) -> DataFrame:
    """``columns`` of the log rows matching ``where``, exact repeats (all eighteen columns equal) collapsed.

    The whole record takes part as a digest, so the shuffle doesn't move its long texts.
    """
    log = _log(spark, folder)
    return log.where(where).select(*columns, *record_digest(log.columns)).dropDuplicates().select(*columns)


def _distinct_log_by(spark: SparkSession, folder: str, keys: list[str], where: Column, columns: list[str]) -> DataFrame:
    """As ``_distinct_log``, with ``ts`` and hour bucket ``_b``, hash-partitioned by ``keys`` and ``_b``.

    Repeats are collapsed after one shuffle on (keys, hour); the bucketed
    windows that follow are partitioned the same way and need no second
    shuffle of the log.
    """
    log, kept = _log(spark, folder), [*keys, "ts", *columns]
    rows = log.where(where).select(*kept, hour_bucket("ts").alias("_b"), *record_digest(log.columns))
    return rows.repartition(*keys, "_b").dropDuplicates().select(*kept, "_b")


# -- sessions and users -----------------------------------------------------

def anonymous_session_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Logged-out activity per session number, attributed when one user used it."""
    anon = ~has_user()
    agg = _log(spark, folder).groupBy("sessionId").agg(
        F.count_if(anon).alias("anonymous_events"),
        F.min(F.when(anon, F.col("ts"))).alias("_first"),
        F.countDistinct(F.when(has_user(), F.col("userId"))).alias("users_seen"),
        F.max(F.when(has_user(), F.col("userId"))).alias("_user"))
    return agg.where(F.col("anonymous_events") > 0).select(
        F.col("sessionId").alias("session_id"), "anonymous_events",
        epoch_ms_to_instant("_first").alias("first_anonymous_at"),
        F.when(F.col("users_seen") == 1, F.col("_user")).alias("user_id"), "users_seen")


def session_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per logged-in (userId, sessionId) over distinct log rows."""
    d = _distinct_log(spark, folder, has_user(), ["userId", "sessionId", "ts", "page", "artist", "song", "length"])
    play = is_play()
    return d.groupBy("userId", "sessionId").agg(
        F.min("ts").alias("_start"), F.max("ts").alias("_end"),
        F.count(F.lit(1)).alias("events"), F.count_if(play).alias("plays"),
        F.countDistinct(F.when(play, F.struct("artist", "song"))).alias("songs"),
        F.coalesce(F.sum(F.when(play, F.col("length"))), F.lit(0.0)).alias("listened_seconds"))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Span, events, plays, distinct songs and seconds listened of each logged-in session."""
    s = session_rows(spark, folder)
    return s.select(
        F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"),
        epoch_ms_to_instant("_start").alias("start_at"), epoch_ms_to_instant("_end").alias("end_at"),
        "events", "plays", "songs", "listened_seconds",
        ((F.col("_end") - F.col("_start")) / 1000.0).alias("duration_seconds"))


def approx_session_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of session durations (rank error 1e-4)."""
    s = session_rows(spark, folder).select(((F.col("_end") - F.col("_start")) / 1000.0).alias("d"))
    qs = [0.5, 0.9, 0.99]
    agg = s.agg(F.percentile_approx("d", qs, 10000).alias("v"), F.count(F.lit(1)).alias("sessions"))
    return agg.select(F.posexplode("v").alias("i", "duration_seconds"), "sessions").select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("quantile"),
        F.col("duration_seconds").cast("double"), "sessions")


def sessionize_by_inactivity(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per user cut at gaps of more than thirty minutes, ignoring session numbers."""
    d = _distinct_log_by(spark, folder, ["userId"], has_user(), ["page", "sessionId"])
    prev = running_max(d, ["userId"], "_b", ["ts"], "ts", "_prev_ts", inclusive=False)
    starts = prev.withColumn(
        "_start_ts", F.when(F.col("_prev_ts").isNull() | (F.col("ts") - F.col("_prev_ts") > GAP_MS),
                            F.col("ts")))
    owned = running_max(starts, ["userId"], "_b", ["ts"], "_start_ts", "_session_start")
    return owned.groupBy("userId", "_session_start").agg(
        F.max("ts").alias("_end"), F.count(F.lit(1)).alias("events"),
        F.count_if(is_play()).alias("plays"),
        F.countDistinct("sessionId").alias("logged_sessions")).select(
        F.col("userId").alias("user_id"),
        epoch_ms_to_instant("_session_start").alias("session_start"),
        epoch_ms_to_instant("_end").alias("session_end"), "events", "plays", "logged_sessions")


def _level_runs(spark: SparkSession, folder: str) -> DataFrame:
    """First rows of each user's maximal runs of equal level, with the run before."""
    return level_run_starts(_log(spark, folder))


def level_run_starts(log: DataFrame) -> DataFrame:
    """First rows (userId, ts, level) of each user's runs of equal level; ``prev`` is the row before."""
    rows = (log.where(has_user() & F.col("level").isNotNull())
            .select("userId", "ts", "level").distinct()
            .withColumn("_b", hour_bucket("ts")))
    prev = previous_row(rows, ["userId"], "_b", ["ts", "level"], ["ts", "level"], out="prev")
    return prev.where(F.col("prev").isNull() | (F.col("prev.level") != F.col("level")))


def level_intervals(log: DataFrame) -> DataFrame:
    """Subscription levels of ``log`` (userId, ts, level) as validity intervals per user."""
    starts = level_run_starts(log)
    runs = starts.withColumn("_b", hour_bucket("ts"))
    chained = previous_row(runs, ["userId"], "_b", ["ts", "level"], ["ts", "level"], out="prev_run")
    # Each run closes its predecessor: the predecessor's valid_to is this run's start.
    closes = chained.where(F.col("prev_run").isNotNull()).select(
        F.col("userId").alias("_u"), F.col("prev_run.ts").alias("_ts"),
        F.col("prev_run.level").alias("_level"), F.col("ts").alias("_next_ts"))
    hist = starts.join(closes, (starts["userId"] == closes["_u"]) & (starts["ts"] == closes["_ts"])
                       & (starts["level"] == closes["_level"]), "left")
    return hist.select(
        F.col("userId").alias("user_id"), "level",
        epoch_ms_to_instant("ts").alias("valid_from"),
        epoch_ms_to_instant("_next_ts").alias("valid_to"),
        F.col("_next_ts").isNull().alias("is_current"))


def daily_level_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Upgrades to paid and downgrades to free per day, from the level history."""
    changes = _level_runs(spark, folder).where(F.col("prev").isNotNull())
    return (changes.groupBy(epoch_ms_to_date("ts").alias("change_date"))
            .agg(F.count_if((F.col("level") == "paid") & (F.col("prev.level") == "free")).alias("upgrades"),
                 F.count_if((F.col("level") == "free") & (F.col("prev.level") == "paid")).alias("downgrades")))


def users_latest_level(spark: SparkSession, folder: str) -> DataFrame:
    """Users dimension with one row per user from that user's latest play."""
    p = star.plays(_log(spark, folder)).where(has_user())
    latest = F.max(F.struct("ts", "level", "firstName", "lastName", "gender")).alias("m")
    return (p.groupBy(star.user_id_text().alias("user_id")).agg(latest)
            .select("user_id", F.col("m.firstName").alias("first_name"),
                    F.col("m.lastName").alias("last_name"), F.col("m.gender").alias("gender"),
                    F.col("m.level").alias("level")))


def user_candidates(log: DataFrame) -> DataFrame:
    """Profile candidates of an upsert: rows with a user and a level, any page."""
    return log.where(has_user() & F.col("level").isNotNull()).select(
        F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level", "ts")


def merge_users(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of candidates into a one-row-per-user state.

    A stored row is replaced only by a candidate with a greater ts, ties
    going to the greater (level, first_name, last_name, gender), NULL lowest.
    Taking the maximum of that tuple is order-independent, so late batches
    never overwrite newer rows and any batching gives the same state.
    """
    both = batch if state is None else state.unionByName(batch)
    best = F.max(F.struct("ts", "level", "first_name", "last_name", "gender")).alias("m")
    return both.groupBy("user_id").agg(best).select(
        "user_id", F.col("m.first_name").alias("first_name"),
        F.col("m.last_name").alias("last_name"), F.col("m.gender").alias("gender"),
        F.col("m.level").alias("level"), F.col("m.ts").alias("ts"))


def daily_listening_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds listened per user and day, with the paid part."""
    d = _distinct_log(spark, folder, is_play() & has_user(), ["userId", "ts", "length", "level"])
    return d.groupBy(F.col("userId").alias("user_id"), epoch_ms_to_date("ts").alias("play_date")).agg(
        F.count(F.lit(1)).alias("plays"), F.sum("length").alias("seconds"),
        F.coalesce(F.sum(F.when(F.col("level") == "paid", F.col("length"))), F.lit(0.0)).alias("paid_seconds"))


def new_vs_returning_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's listeners split into first-time and returning ones."""
    p = (_log(spark, folder).where(is_play() & has_user())
         .select("userId", "ts", epoch_ms_to_date("ts").alias("play_date")))
    first = p.groupBy("userId").agg(epoch_ms_to_date(F.min("ts")).alias("_first_day"))
    daily = p.select("userId", "play_date").distinct()
    return (daily.join(first, "userId").groupBy("play_date")
            .agg(F.count(F.lit(1)).alias("listeners"),
                 F.count_if(F.col("play_date") == F.col("_first_day")).alias("new_listeners"))
            .withColumn("returning_listeners", F.col("listeners") - F.col("new_listeners")))


def weekly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Active users, listeners and paid users per ISO week-year and week."""
    d = _log(spark, folder).where(has_user()).withColumn("_t", epoch_ms_to_instant("ts"))
    return (d.groupBy(F.expr("extract(YEAROFWEEK FROM _t)").cast("int").alias("iso_year"),
                      F.weekofyear("_t").cast("int").alias("iso_week"))
            .agg(F.countDistinct("userId").alias("active_users"),
                 F.countDistinct(F.when(is_play(), F.col("userId"))).alias("listeners"),
                 F.countDistinct(F.when(F.col("level") == "paid", F.col("userId"))).alias("paid_users")))


def weekly_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Of users who first played in a week, how many play again k weeks later."""
    weeks = (_log(spark, folder).where(is_play() & has_user())
             .select("userId", week_start(epoch_ms_to_instant("ts")).alias("_week")).distinct())
    cohort = weeks.groupBy("userId").agg(F.min("_week").alias("cohort_week"))
    active = (weeks.join(cohort, "userId")
              .withColumn("week_offset", (F.datediff("_week", "cohort_week") / 7).cast("int"))
              .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("users")))
    size = Window.partitionBy("cohort_week")
    return active.withColumn(
        "cohort_size", F.max(F.when(F.col("week_offset") == 0, F.col("users"))).over(size)
    ).withColumn("retention", F.col("users") / F.col("cohort_size"))


def churned_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users who cancelled: when, at which level, plays before and days registered."""
    log = _log(spark, folder)
    cancels = log.where((F.col("page") == "Cancellation Confirmation") & has_user())
    first = cancels.groupBy("userId").agg(F.min("ts").alias("_cts"))
    at = (cancels.join(first, (cancels["userId"] == first["userId"]) & (cancels["ts"] == first["_cts"]))
          .drop(first["userId"])
          .groupBy("userId", "_cts").agg(F.max(F.struct("level", "registration")).alias("m")))
    plays = log.where(is_play() & has_user()).dropDuplicates()
    small = at.select("userId", "_cts")
    before = (plays.join(small, "userId").where(F.col("ts") < F.col("_cts"))
              .groupBy("userId").agg(F.count(F.lit(1)).alias("plays_before")))
    return at.join(before, "userId", "left").select(
        F.col("userId").alias("user_id"), epoch_ms_to_instant("_cts").alias("cancelled_at"),
        F.col("m.level").alias("level"),
        F.coalesce("plays_before", F.lit(0)).cast("bigint").alias("plays_before"),
        F.floor((F.col("_cts") - F.col("m.registration")) / 86_400_000).cast("bigint").alias("days_registered"))


def user_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose names, gender, location or user agent disagree across records."""
    attrs = ["firstName", "lastName", "gender", "location", "userAgent"]
    pairs = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value"))
                                for a in attrs]))
    d = (_log(spark, folder).where(has_user()).select(F.col("userId").alias("user_id"), pairs.alias("p"))
         .select("user_id", "p.attribute", "p.value").where(F.col("value").isNotNull()).distinct())
    return (d.groupBy("user_id", "attribute")
            .agg(F.count(F.lit(1)).cast("int").alias("value_count"),
                 F.sort_array(F.collect_list("value")).alias("value_list"))
            .where(F.col("value_count") >= 2))


# -- traffic and lateness ----------------------------------------------------

def page_counts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Events, distinct users, anonymous events and 404s per day and page."""
    return (_log(spark, folder)
            .groupBy(epoch_ms_to_date("ts").alias("event_date"), "page")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.countDistinct(F.when(has_user(), F.col("userId"))).alias("users"),
                 F.count_if(~has_user()).alias("anonymous_events"),
                 F.count_if(F.col("status") == 404).alias("errors")))


ARRIVAL_CHUNK_ROWS = 1 << 16


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Records more than an hour behind the latest event already received, per day."""
    log = tables.listen_log_in_arrival_order(spark, folder).select("ts", "page", "_file", "_row")
    # Buckets are chunks of consecutive rows of a file, ordered with the file.
    log = log.withColumn("_chunk", F.struct("_file", F.floor(F.col("_row") / ARRIVAL_CHUNK_ROWS)))
    seen = running_max(log, [], "_chunk", ["_file", "_row"], "ts", "_seen", inclusive=False)
    late = seen.where(F.col("_seen") - F.col("ts") > 3_600_000)
    return (late.groupBy(epoch_ms_to_date("ts").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("late_rows"),
                 (F.max(F.col("_seen") - F.col("ts")) / 1000.0).alias("max_lateness_seconds"),
                 F.count_if(is_play()).alias("late_plays")))


#: What the records of one session mostly have in common.
SESSION_COLUMNS = ["sessionId", "userId", "auth", "level", "firstName", "lastName", "gender", "location", "registration",
                   "userAgent"]


def dedupe_rows(log: DataFrame) -> DataFrame:
    """One row per distinct record with the number of copies delivered.

    The records of a session in one hour are gathered first, so the shuffle
    moves what they share, such as the user agent, once for all of them.
    """
    shared = [c for c in log.columns if c in SESSION_COLUMNS]
    own = [c for c in log.columns if c not in shared]
    gathered = log.groupBy(*shared, hour_bucket("ts").alias("_b")).agg(F.collect_list(F.struct(*own)).alias("_rows"))
    rows = gathered.select(*shared, "_b", F.inline("_rows"))
    return rows.groupBy(*log.columns, "_b").agg(F.count(F.lit(1)).alias("copies")).select(*log.columns, "copies")


HOUR_MS = 3_600_000


def _hour_pieces(intervals: DataFrame) -> DataFrame:
    """Cut intervals [s, e) at hour boundaries: one piece per hour touched."""
    hours = F.sequence(F.floor(F.col("s") / HOUR_MS), F.floor((F.col("e") - 1) / HOUR_MS))
    return (intervals.where(F.col("e") > F.col("s"))
            .withColumn("h", F.explode(hours))
            .withColumn("cs", F.greatest("s", F.col("h") * HOUR_MS))
            .withColumn("ce", F.least("e", (F.col("h") + 1) * HOUR_MS)))


def _cover_changes(pieces: DataFrame) -> DataFrame:
    """(h, t, plays, listeners): by how much the plays and listeners at an instant change, summed per instant.

    A listener counts once however many of their plays overlap: they start
    where none of their earlier plays in the hour reaches, and stop there too.
    """
    # Plays without a user form groups by their start, so they don't meet in one.
    own = Window.partitionBy("h", "u", F.when(F.col("u").isNull(), F.col("cs"))).orderBy("cs", "ce")
    reach = F.max("ce").over(own.rowsBetween(Window.unboundedPreceding, -1))
    known = F.col("u").isNotNull()
    swept = pieces.withColumn("reach", reach).withColumn("last", known & F.lead("cs").over(own).isNull())
    starts = known & (F.col("reach").isNull() | (F.col("cs") >= F.col("reach")))

    def change(t: Column, plays: int, listeners: Column) -> Column:
        return F.struct(t.alias("t"), F.lit(plays).alias("plays"), listeners.cast("int").alias("listeners"))

    changes = F.array(change(F.col("cs"), 1, starts), change(F.col("ce"), -1, F.lit(0)),
                      change(F.when(starts, F.col("reach")), 0, F.lit(-1)),
                      change(F.when(F.col("last"), F.greatest("reach", "ce")), 0, F.lit(-1)))
    return (swept.select("h", F.inline(changes)).where("t IS NOT NULL")
            .groupBy("h", "t").agg(F.sum("plays").alias("plays"), F.sum("listeners").alias("listeners")))


def peak_concurrent_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Peak simultaneous plays and listeners per UTC hour, each play lasting its length."""
    d = _distinct_log(spark, folder, is_play() & F.col("length").isNotNull(), ["ts", "length", "userId"])
    iv = d.select(F.col("ts").alias("s"),
                  (F.col("ts") + F.round(F.col("length") * 1000).cast("bigint")).alias("e"),
                  F.when(has_user(), F.col("userId")).alias("u"))
    minute = F.floor(F.col("t") / 60_000).alias("m")
    changes = _cover_changes(_hour_pieces(iv).select("u", "h", "cs", "ce")).select("h", minute, "t", "plays", "listeners")
    # Sums run within minutes, so a crowded hour is spread over many tasks; what a minute leaves is carried on.
    within, before = Window.partitionBy("h", "m").orderBy("t"), Window.partitionBy("h").orderBy("m").rowsBetween(Window.unboundedPreceding, -1)
    counts = ("plays", "listeners")
    minutes = (changes.select("h", "m", *counts, *(F.sum(c).over(within).alias(f"{c}_now") for c in counts)).groupBy("h", "m")
               .agg(*(F.sum(c).alias(c) for c in counts), *(F.max(f"{c}_now").alias(f"{c}_top") for c in counts)))
    peaks = minutes.select("h", *((F.coalesce(F.sum(c).over(before), F.lit(0)) + F.col(f"{c}_top")).alias(c) for c in counts))
    return peaks.groupBy("h").agg(*(F.max(c).alias(f"peak_{c}") for c in counts)).select(
        F.timestamp_add("MILLISECOND", F.col("h") * HOUR_MS, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).alias("hour_start"),
        "peak_plays", "peak_listeners")


# -- play sequences -----------------------------------------------------------

def shared_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Users who play in several sessions at once: most sessions, total time with two or more, and first instant.

    Plays are cut at hours, so a busy account is spread over many tasks.  A
    session counts once however many of its plays overlap.
    """
    length = F.col("length")
    plays = _log(spark, folder).where(is_play() & has_user() & (length > 0) & (length < float("inf")))
    pieces = _hour_pieces(plays.select("userId", "sessionId", F.col("ts").alias("s"),
                                       (F.col("ts") + F.floor(length * 1000 + 0.5)).alias("e")))
    ends = F.explode(F.array(F.struct(F.col("cs").alias("t"), F.lit(1).alias("d")), F.struct(F.col("ce").alias("t"), F.lit(-1).alias("d"))))

    def covered(changes: DataFrame, *key: str) -> DataFrame:
        """What covers each instant where something starts or ends, with the cover before."""
        sums = changes.groupBy(*key, "t").agg(F.sum("d").alias("d"))
        return sums.withColumn("n", F.sum("d").over(Window.partitionBy(*key).orderBy("t"))).withColumn("before", F.col("n") - F.col("d"))

    sessions = (covered(pieces.select("userId", "h", "sessionId", ends.alias("x")).select("userId", "h", "sessionId", "x.*"),
                        "userId", "h", "sessionId")
                .withColumn("d", F.least("n", F.lit(1)) - F.least("before", F.lit(1))))
    next_at = F.lead("t").over(Window.partitionBy("userId", "h").orderBy("t"))
    shared = covered(sessions, "userId", "h").withColumn("until", next_at).where("n >= 2 AND until > t")
    return shared.groupBy(F.col("userId").alias("user_id")).agg(
        F.max("n").alias("max_sessions"), (F.sum(F.col("until") - F.col("t")) / 1000).alias("shared_seconds"),
        epoch_ms_to_instant(F.min("t")).alias("first_shared_at"))


def upgrade_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per week of a user's first advert: how many later opened the upgrade page and submitted the upgrade.

    A step is the user's first such page not before the previous step.
    """
    steps = _log(spark, folder).where(has_user() & F.col("page").isin("Advert", "Upgrade", "Submit Upgrade")).select(
        "userId", "page", "ts")
    users = steps.where("page = 'Advert'").groupBy("userId").agg(F.min("ts").alias("advert"))
    for page, before, name in (("Upgrade", "advert", "upgrade"), ("Submit Upgrade", "upgrade", "submit")):
        reached = (steps.where(F.col("page") == page).join(users, "userId").where(F.col("ts") >= F.col(before))
                   .groupBy("userId").agg(F.min("ts").alias(name)))
        users = users.join(reached, "userId", "left")
    return users.groupBy(week_start(epoch_ms_to_instant("advert")).alias("week_start")).agg(
        F.count("advert").alias("saw_advert"), F.count("upgrade").alias("opened_upgrade"),
        F.count("submit").alias("submitted_upgrade"),
        F.avg((F.col("submit") - F.col("advert")) / 86_400_000).alias("mean_days_to_submit"))


def song_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How often one track directly follows another within a listening session."""
    p = _distinct_log_by(spark, folder, ["userId", "sessionId"], is_play() & has_user(), ["itemInSession", "artist", "song"])
    order = ["ts", "itemInSession", "artist", "song"]
    prev = previous_row(p, ["userId", "sessionId"], "_b", order, ["artist", "song"], out="prev")
    return (prev.where(F.col("prev").isNotNull())
            .groupBy(F.col("prev.artist").alias("from_artist"), F.col("prev.song").alias("from_song"),
                     F.col("artist").alias("to_artist"), F.col("song").alias("to_song"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def song_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Plays, likes and dislikes per track, each feedback given to the last play before it."""
    d = (_distinct_log_by(spark, folder, ["userId", "sessionId"],
                          has_user() & F.col("page").isin("NextSong", "Like", "Dislike"),
                          ["itemInSession", "page", "artist", "song"])
         .withColumn("_kind", F.when(is_play(), 0).otherwise(1)))
    # The latest play up to each row is the maximum of the plays' order keys.
    d = d.withColumn("_play", F.when(is_play(), F.struct("ts", "itemInSession", "artist", "song")))
    last = running_max(d, ["userId", "sessionId"], "_b", ["ts", "itemInSession", "_kind"],
                       "_play", "_last_play")
    fb = last.where((F.col("_kind") == 1) & F.col("_last_play").isNotNull()).select(
        F.col("_last_play.artist").alias("artist"), F.col("_last_play.song").alias("song"),
        F.lit(0).alias("p"), (F.col("page") == "Like").cast("int").alias("l"),
        (F.col("page") == "Dislike").cast("int").alias("dl"))
    pl = d.where(F.col("_kind") == 0).select("artist", "song", F.lit(1).alias("p"),
                                              F.lit(0).alias("l"), F.lit(0).alias("dl"))
    return (pl.unionByName(fb).groupBy("artist", "song")
            .agg(F.sum("p").cast("bigint").alias("plays"), F.sum("l").cast("bigint").alias("likes"),
                 F.sum("dl").cast("bigint").alias("dislikes")))


SKIP_MS = 30_000


def skip_rate_by_song(spark: SparkSession, folder: str) -> DataFrame:
    """Per track: plays, plays cut short by the next play within 30 seconds, and the share.

    A play is skipped when the next play of the same user and session (by
    ts, then itemInSession) starts less than 30,000 ms after it.  Repeated
    records count once.
    """
    p = _distinct_log_by(spark, folder, ["userId", "sessionId"], is_play() & has_user(), ["itemInSession", "artist", "song"])
    order = ["ts", "itemInSession", "artist", "song"]
    prev = previous_row(p, ["userId", "sessionId"], "_b", order, ["ts", "artist", "song"], out="prev")
    skipped = (prev.where(F.col("prev").isNotNull() & (F.col("ts") - F.col("prev.ts") < SKIP_MS))
               .select(F.col("prev.artist").alias("artist"), F.col("prev.song").alias("song"),
                       F.lit(0).alias("p"), F.lit(1).alias("k")))
    played = p.select("artist", "song", F.lit(1).alias("p"), F.lit(0).alias("k"))
    return (played.unionByName(skipped).groupBy("artist", "song")
            .agg(F.sum("p").cast("bigint").alias("plays"), F.sum("k").cast("bigint").alias("skipped"))
            .withColumn("skip_rate", F.col("skipped") / F.col("plays")))


def listening_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: active days, the longest run of consecutive play days, and the current run.

    Days are UTC dates with at least one play.  Runs are found on the
    distinct (user, day) pairs, whose count per user is bounded by the days
    in the span, not by the user's number of plays.
    """
    days = (_log(spark, folder).where(is_play() & has_user())
            .select("userId", epoch_ms_to_date("ts").alias("d")).distinct())
    w = Window.partitionBy("userId").orderBy("d")
    runs = days.withColumn("_run", F.date_sub("d", F.row_number().over(w) - 1))
    per_run = runs.groupBy("userId", "_run").agg(F.count(F.lit(1)).alias("n"), F.min("d").alias("start"),
                                                 F.max("d").alias("end"))
    return per_run.groupBy("userId").agg(
        F.sum("n").alias("active_days"),
        F.max(F.struct(F.col("n"), (-F.datediff("start", F.lit("1970-01-01"))).alias("_neg"),
                       F.col("start"))).alias("_best"),
        F.max_by("n", "end").alias("current_streak"),
        F.max("end").alias("last_play_date")).select(
        F.col("userId").alias("user_id"), F.col("active_days").cast("bigint"),
        F.col("_best.n").cast("bigint").alias("longest_streak"),
        F.col("_best.start").alias("longest_streak_start"),
        F.col("current_streak").cast("bigint"), "last_play_date")


# -- matching quality ---------------------------------------------------------

def _play_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Plays aggregated per (artist, song), repeats counted: the join input for matching."""
    return star.plays(_log(spark, folder)).groupBy("artist", "song").agg(
        F.count(F.lit(1)).alias("n"))


def unmatched_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Artist and title pairs of plays matching no catalog record, with counts."""
    plays = star.plays(_log(spark, folder))
    cat = (star.catalog_pairs(tables.song_records(spark, folder))
           .select("artist_name", "title").distinct())
    un = plays.join(cat, (plays["artist"] == cat["artist_name"]) & (plays["song"] == cat["title"]),
                    "left_anti")
    return un.groupBy("artist", "song").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct(F.when(has_user(), F.col("userId"))).alias("listeners"),
        epoch_ms_to_instant(F.min("ts")).alias("first_played"))


def normalized_match_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Plays matching exactly versus after normalising case, spaces and Unicode form."""
    from soundstar.functions.text import normalized

    pairs = _play_pairs(spark, folder)
    cat = star.catalog_pairs(tables.song_records(spark, folder)).select("artist_name", "title").distinct()
    exact = cat.select(F.col("artist_name").alias("_ea"), F.col("title").alias("_et"),
                       F.lit(True).alias("_exact"))
    norm = (cat.select(normalized("artist_name").alias("_na"), normalized("title").alias("_nt"))
            .distinct().withColumn("_norm", F.lit(True)))
    p = pairs.withColumn("_pa", normalized("artist")).withColumn("_ps", normalized("song"))
    j = (p.join(exact, (p["artist"] == exact["_ea"]) & (p["song"] == exact["_et"]), "left")
         .join(norm, (F.col("_pa") == norm["_na"]) & (F.col("_ps") == norm["_nt"]), "left"))
    out = j.agg(F.sum("n").alias("plays"),
                F.sum(F.when(F.col("_exact"), F.col("n")).otherwise(0)).alias("exact_matched"),
                F.sum(F.when(F.col("_norm"), F.col("n")).otherwise(0)).alias("normalized_matched"))
    return out.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ["plays", "exact_matched", "normalized_matched"]]
                      ).withColumn("gained", F.col("normalized_matched") - F.col("exact_matched"))


def ambiguous_catalog_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Artist and title pairs carrying several song ids, with their plays."""
    songs = tables.song_records(spark, folder).where(
        F.col("artist_name").isNotNull() & F.col("title").isNotNull())
    amb = (songs.groupBy("artist_name", "title")
           .agg(F.sort_array(F.collect_set("song_id")).alias("song_ids"),
                F.sort_array(F.collect_set("artist_id")).alias("artist_ids"))
           .where(F.size("song_ids") >= 2))
    pairs = _play_pairs(spark, folder)
    j = amb.join(pairs, (amb["artist_name"] == pairs["artist"]) & (amb["title"] == pairs["song"]), "left")
    return j.select("artist_name", "title", "song_ids", "artist_ids",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("plays"))


def catalog_match_rate_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily share of plays matching the catalog exactly, and fact rows before deduplication."""
    p = (star.plays(_log(spark, folder))
         .groupBy(epoch_ms_to_date("ts").alias("play_date"), "artist", "song")
         .agg(F.count(F.lit(1)).alias("n")))
    records = (tables.song_records(spark, folder)
               .where(F.col("artist_name").isNotNull() & F.col("title").isNotNull())
               .groupBy("artist_name", "title").agg(F.count(F.lit(1)).alias("m")))
    j = p.join(records, (p["artist"] == records["artist_name"]) & (p["song"] == records["title"]), "left")
    return (j.groupBy("play_date")
            .agg(F.sum("n").cast("bigint").alias("plays"),
                 F.sum(F.when(F.col("m").isNotNull(), F.col("n")).otherwise(0)).cast("bigint").alias("matched_plays"),
                 F.sum(F.coalesce(F.col("m"), F.lit(0)) * F.col("n")).cast("bigint").alias("fact_rows"))
            .withColumn("match_rate", F.col("matched_plays") / F.col("plays"))
            .select("play_date", "plays", "matched_plays", "match_rate", "fact_rows"))


TRACKED = 10_000


def heavy_hitter_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks taking at least half a percent of all plays, found in one scan.

    Every task keeps a frequent-items sketch of fixed size, and the sketches are
    merged.  Of ``TRACKED`` tracks or fewer the counts are exact.  With more of them
    they are at most 0.05 % of all plays too high, so no heavy track is missed.
    """
    track = F.to_json(F.struct("artist", "song"))
    found = star.plays(_log(spark, folder)).select(track.alias("track")).agg(
        F.expr(f"approx_top_k(track, 200, {TRACKED})").alias("top"), F.count("*").alias("total_plays"))
    return (found.select(F.explode("top").alias("t"), "total_plays").where(F.col("t.count") >= F.col("total_plays") * 0.005)
            .select(F.from_json("t.item", "artist string, song string").alias("track"), "t.count", "total_plays")
            .select("track.*", F.col("count").alias("estimated_plays"), "total_plays"))


def sample_plays_by_level(spark: SparkSession, folder: str, fractions: dict | None = None,
                          seed: int = 42) -> DataFrame:
    """A stratified Bernoulli sample of plays: each level keeps its own fraction."""
    fr = fractions or {"free": 0.01, "paid": 0.01}
    p = star.plays(_log(spark, folder)).select(
        "ts", "userId", "sessionId", "itemInSession", "level", "artist", "song", "length")
    return p.sampleBy("level", fr, seed)


# -- catalog -----------------------------------------------------------------

def catalog_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Song ids with several records: repeats versus conflicting versions."""
    s = tables.song_records(spark, folder)
    return (s.groupBy("song_id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.countDistinct(F.struct(*s.columns)).alias("versions"),
                 F.countDistinct("title").alias("titles"),
                 F.countDistinct("duration").alias("durations"),
                 F.countDistinct("year").alias("years"))
            .where(F.col("records") >= 2))


def artist_location_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Artists whose records give several locations, names or coordinate pairs."""
    s = tables.song_records(spark, folder)
    pair = F.when(F.col("artist_latitude").isNotNull() & F.col("artist_longitude").isNotNull(),
                  F.struct("artist_latitude", "artist_longitude"))
    agg = s.groupBy("artist_id").agg(
        F.sort_array(F.collect_set("artist_location")).alias("locations"),
        F.sort_array(F.collect_set("artist_name")).alias("names"),
        F.countDistinct(pair).alias("coordinate_pairs"),
        F.count(F.lit(1)).alias("records"))
    return agg.where((F.size("locations") > 1) | (F.size("names") > 1) | (F.col("coordinate_pairs") > 1))


def songs_per_artist(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog size per artist: songs, titles, name spellings and known release years."""
    s = tables.song_records(spark, folder)
    known = F.when(F.col("year") > 0, F.col("year"))
    return s.groupBy("artist_id").agg(
        F.countDistinct("song_id").alias("songs"), F.countDistinct("title").alias("titles"),
        F.sort_array(F.collect_set("artist_name")).alias("names"),
        F.min(known).cast("int").alias("first_year"), F.max(known).cast("int").alias("last_year"))


def artists_one_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """Artists dimension with one row per id: the first tuple by attributes, NULLs last."""
    rows = star.artist_rows(tables.song_records(spark, folder))
    key = F.struct(*[x for c in ["name", "location", "latitude", "longitude"]
                     for x in (F.col(c).isNull().alias(f"_{c}_null"), F.col(c))])
    return rows.groupBy("artist_id").agg(F.min(F.struct(key.alias("k"), F.struct(
        "name", "location", "latitude", "longitude").alias("v"))).alias("m")).select(
        "artist_id", F.col("m.v.name").alias("name"), F.col("m.v.location").alias("location"),
        F.col("m.v.latitude").alias("latitude"), F.col("m.v.longitude").alias("longitude"))


# Reference SQL (DuckDB dialect) for the reports above, over views named after
# the delivered tables.  The tests compare each report with its statement.
ANONYMOUS_SESSION_ATTRIBUTION_SQL = """
SELECT sessionId AS session_id,
       count(*) FILTER (WHERE userId IS NULL OR userId = '') AS anonymous_events,
       make_timestamp(min(ts) FILTER (WHERE userId IS NULL OR userId = '') * 1000) AS first_anonymous_at,
       CASE WHEN count(DISTINCT userId) FILTER (WHERE userId <> '') = 1
            THEN max(userId) FILTER (WHERE userId <> '') END AS user_id,
       count(DISTINCT userId) FILTER (WHERE userId <> '') AS users_seen
FROM listen_log GROUP BY sessionId
HAVING count(*) FILTER (WHERE userId IS NULL OR userId = '') > 0
"""

SESSION_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM listen_log WHERE userId <> '')
SELECT userId AS user_id, sessionId AS session_id, make_timestamp(min(ts) * 1000) AS start_at,
       make_timestamp(max(ts) * 1000) AS end_at, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT (artist, song)) FILTER (WHERE page = 'NextSong') AS songs,
       coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0) AS listened_seconds,
       (max(ts) - min(ts)) / 1000 AS duration_seconds
FROM d GROUP BY 1, 2
"""

SESSIONIZE_BY_INACTIVITY_SQL = """
WITH d AS (SELECT DISTINCT * FROM listen_log WHERE userId <> ''),
g AS (SELECT *, lag(ts) OVER (PARTITION BY userId ORDER BY ts) AS p FROM d),
s AS (SELECT *, sum(CASE WHEN p IS NULL OR ts - p > 1800000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY userId ORDER BY ts, p NULLS FIRST
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT userId AS user_id, make_timestamp(min(ts) * 1000) AS session_start,
       make_timestamp(max(ts) * 1000) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT sessionId) AS logged_sessions
FROM s GROUP BY userId, sid
"""

LEVEL_RUNS_SQL = """
WITH r AS (SELECT DISTINCT userId, ts, level FROM listen_log
           WHERE userId <> '' AND level IS NOT NULL),
g AS (SELECT *, lag(level) OVER (PARTITION BY userId ORDER BY ts, level) AS pl FROM r)
SELECT * FROM g WHERE pl IS NULL OR pl <> level
"""

USERS_LEVEL_HISTORY_SQL = f"""
WITH s AS ({LEVEL_RUNS_SQL}),
n AS (SELECT *, lead(ts) OVER (PARTITION BY userId ORDER BY ts, level) AS nx FROM s)
SELECT userId AS user_id, level, make_timestamp(ts * 1000) AS valid_from,
       make_timestamp(nx * 1000) AS valid_to, nx IS NULL AS is_current
FROM n
"""

DAILY_LEVEL_CHANGES_SQL = f"""
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS change_date,
       count(*) FILTER (WHERE level = 'paid' AND pl = 'free') AS upgrades,
       count(*) FILTER (WHERE level = 'free' AND pl = 'paid') AS downgrades
FROM ({LEVEL_RUNS_SQL}) WHERE pl IS NOT NULL GROUP BY 1
"""

USERS_LATEST_LEVEL_SQL = """
WITH p AS (SELECT CAST(CAST(trim(userId) AS INTEGER) AS VARCHAR) AS user_id, *
           FROM listen_log WHERE page = 'NextSong' AND userId <> ''),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, level DESC NULLS LAST,
             firstName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST) AS rn
      FROM p)
SELECT user_id, firstName AS first_name, lastName AS last_name, gender, level FROM r WHERE rn = 1
"""

UPSERT_USERS_DIMENSION_SQL = """
WITH p AS (SELECT userId AS user_id, * FROM listen_log WHERE userId <> '' AND level IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, level DESC NULLS LAST,
             firstName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST) AS rn
      FROM p)
SELECT user_id, firstName AS first_name, lastName AS last_name, gender, level,
       make_timestamp(ts * 1000) AS updated_at
FROM r WHERE rn = 1
"""

DAILY_LISTENING_SECONDS_SQL = """
WITH d AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong' AND userId <> '')
SELECT userId AS user_id, CAST(make_timestamp(ts * 1000) AS DATE) AS play_date, count(*) AS plays,
       sum(length) AS seconds,
       coalesce(sum(length) FILTER (WHERE level = 'paid'), 0) AS paid_seconds
FROM d GROUP BY 1, 2
"""

NEW_VS_RETURNING_LISTENERS_SQL = """
WITH p AS (SELECT userId, ts, CAST(make_timestamp(ts * 1000) AS DATE) AS d FROM listen_log
           WHERE page = 'NextSong' AND userId <> ''),
f AS (SELECT userId, CAST(make_timestamp(min(ts) * 1000) AS DATE) AS fd FROM p GROUP BY 1),
x AS (SELECT DISTINCT userId, d FROM p)
SELECT d AS play_date, count(*) AS listeners, count(*) FILTER (WHERE d = fd) AS new_listeners,
       count(*) FILTER (WHERE d <> fd) AS returning_listeners
FROM x JOIN f USING (userId) GROUP BY 1
"""

WEEKLY_ACTIVE_USERS_SQL = """
SELECT CAST(isoyear(t) AS INTEGER) AS iso_year, CAST(week(t) AS INTEGER) AS iso_week,
       count(DISTINCT userId) AS active_users,
       count(DISTINCT userId) FILTER (WHERE page = 'NextSong') AS listeners,
       count(DISTINCT userId) FILTER (WHERE level = 'paid') AS paid_users
FROM (SELECT *, make_timestamp(ts * 1000) AS t FROM listen_log WHERE userId <> '') GROUP BY 1, 2
"""

WEEKLY_RETENTION_COHORTS_SQL = """
WITH w AS (SELECT DISTINCT userId, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS wk
           FROM listen_log WHERE page = 'NextSong' AND userId <> ''),
c AS (SELECT userId, min(wk) AS cohort_week FROM w GROUP BY 1),
a AS (SELECT cohort_week, CAST((wk - cohort_week) // 7 AS INTEGER) AS week_offset, count(*) AS users
      FROM w JOIN c USING (userId) GROUP BY 1, 2),
z AS (SELECT cohort_week, users AS cohort_size FROM a WHERE week_offset = 0)
SELECT a.cohort_week, a.week_offset, a.users, z.cohort_size, a.users / z.cohort_size AS retention
FROM a JOIN z USING (cohort_week)
"""

CHURNED_USERS_SQL = """
WITH c AS (SELECT * FROM listen_log WHERE page = 'Cancellation Confirmation' AND userId <> ''),
f AS (SELECT userId, min(ts) AS cts FROM c GROUP BY 1),
a AS (SELECT c.userId, f.cts, c.level, c.registration,
             row_number() OVER (PARTITION BY c.userId ORDER BY c.level DESC NULLS LAST,
                                c.registration DESC NULLS LAST) AS rn
      FROM c JOIN f ON c.userId = f.userId AND c.ts = f.cts),
p AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong' AND userId <> ''),
b AS (SELECT p.userId, count(*) AS n FROM p JOIN f ON p.userId = f.userId AND p.ts < f.cts GROUP BY 1)
SELECT a.userId AS user_id, make_timestamp(a.cts * 1000) AS cancelled_at, a.level,
       coalesce(b.n, 0) AS plays_before,
       CAST(floor((a.cts - a.registration) / 86400000) AS BIGINT) AS days_registered
FROM a LEFT JOIN b USING (userId) WHERE rn = 1
"""

USER_ATTRIBUTE_CONFLICTS_SQL = "WITH v AS (" + "\nUNION ALL\n".join(
    f"SELECT DISTINCT userId AS user_id, '{a}' AS attribute, {a} AS value FROM listen_log "
    f"WHERE userId <> '' AND {a} IS NOT NULL"
    for a in ["firstName", "lastName", "gender", "location", "userAgent"]) + """)
SELECT user_id, attribute, CAST(count(*) AS INTEGER) AS value_count, list_sort(list(value)) AS value_list
FROM v GROUP BY 1, 2 HAVING count(*) >= 2
"""

PAGE_COUNTS_BY_DAY_SQL = """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS event_date, page, count(*) AS events,
       count(DISTINCT userId) FILTER (WHERE userId <> '') AS users,
       count(*) FILTER (WHERE userId IS NULL OR userId = '') AS anonymous_events,
       count(*) FILTER (WHERE status = 404) AS errors
FROM listen_log GROUP BY 1, 2
"""

DEDUPE_LISTEN_LOG_SQL = "SELECT *, count(*) AS copies FROM listen_log GROUP BY ALL"

SONG_TRANSITIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong' AND userId <> ''),
g AS (SELECT lag(artist) OVER w AS fa, lag(song) OVER w AS fs, artist, song,
             row_number() OVER w AS rn
      FROM d WINDOW w AS (PARTITION BY userId, sessionId
                          ORDER BY ts NULLS FIRST, itemInSession NULLS FIRST, artist NULLS FIRST,
                                   song NULLS FIRST))
SELECT fa AS from_artist, fs AS from_song, artist AS to_artist, song AS to_song,
       count(*) AS transitions
FROM g WHERE rn > 1 GROUP BY 1, 2, 3, 4
"""

SONG_FEEDBACK_SQL = """
WITH d AS (SELECT DISTINCT * FROM listen_log
           WHERE userId <> '' AND page IN ('NextSong', 'Like', 'Dislike')),
k AS (SELECT *, CASE WHEN page = 'NextSong' THEN 0 ELSE 1 END AS kind FROM d),
l AS (SELECT *, arg_max(CASE WHEN kind = 0 THEN {'artist': artist, 'song': song} END,
                        CASE WHEN kind = 0 THEN {'ts': ts, 'item': coalesce(itemInSession, -1),
                                                 'a': coalesce(artist, ''), 's': coalesce(song, '')} END)
                OVER (PARTITION BY userId, sessionId ORDER BY ts, itemInSession NULLS FIRST, kind
                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lp FROM k),
u AS (SELECT artist, song, 1 AS p, 0 AS li, 0 AS di FROM k WHERE kind = 0
      UNION ALL
      SELECT lp.artist, lp.song, 0, CASE WHEN page = 'Like' THEN 1 ELSE 0 END,
             CASE WHEN page = 'Dislike' THEN 1 ELSE 0 END
      FROM l WHERE kind = 1 AND lp IS NOT NULL)
SELECT artist, song, CAST(sum(p) AS BIGINT) AS plays, CAST(sum(li) AS BIGINT) AS likes,
       CAST(sum(di) AS BIGINT) AS dislikes
FROM u GROUP BY 1, 2
"""

CATALOG_PAIRS_SQL = """SELECT DISTINCT artist_name, title FROM song_records
WHERE artist_name IS NOT NULL AND title IS NOT NULL"""

UNMATCHED_PLAYS_SQL = f"""
WITH c AS ({CATALOG_PAIRS_SQL})
SELECT artist, song, count(*) AS plays, count(DISTINCT userId) FILTER (WHERE userId <> '') AS listeners,
       make_timestamp(min(ts) * 1000) AS first_played
FROM listen_log l
WHERE page = 'NextSong'
  AND NOT EXISTS (SELECT 1 FROM c WHERE c.artist_name = l.artist AND c.title = l.song)
GROUP BY 1, 2
"""

_NORM = "regexp_replace(trim(lower(nfc_normalize({c}))), '\\s+', ' ', 'g')"

NORMALIZED_MATCH_GAIN_SQL = f"""
WITH p AS (SELECT artist, song FROM listen_log WHERE page = 'NextSong'),
c AS ({CATALOG_PAIRS_SQL}),
n AS (SELECT DISTINCT {_NORM.format(c='artist_name')} AS a, {_NORM.format(c='title')} AS t FROM c),
m AS (SELECT EXISTS (SELECT 1 FROM c WHERE c.artist_name = p.artist AND c.title = p.song) AS e,
             EXISTS (SELECT 1 FROM n WHERE n.a = {_NORM.format(c='p.artist')}
                                      AND n.t = {_NORM.format(c='p.song')}) AS x
      FROM p)
SELECT count(*) AS plays, count(*) FILTER (WHERE e) AS exact_matched,
       count(*) FILTER (WHERE x) AS normalized_matched,
       count(*) FILTER (WHERE x) - count(*) FILTER (WHERE e) AS gained
FROM m
"""

AMBIGUOUS_CATALOG_MATCHES_SQL = """
WITH a AS (SELECT artist_name, title, list_sort(list(DISTINCT song_id)) AS song_ids,
                  list_sort(list(DISTINCT artist_id)) AS artist_ids
           FROM song_records WHERE artist_name IS NOT NULL AND title IS NOT NULL
           GROUP BY 1, 2 HAVING count(DISTINCT song_id) >= 2),
p AS (SELECT artist, song, count(*) AS n FROM listen_log WHERE page = 'NextSong' GROUP BY 1, 2)
SELECT a.artist_name, a.title, a.song_ids, a.artist_ids, coalesce(p.n, 0) AS plays
FROM a LEFT JOIN p ON p.artist = a.artist_name AND p.song = a.title
"""

CATALOG_MATCH_RATE_BY_DAY_SQL = """
WITH p AS (SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS d, artist, song FROM listen_log
           WHERE page = 'NextSong'),
r AS (SELECT artist_name, title, count(*) AS m FROM song_records
      WHERE artist_name IS NOT NULL AND title IS NOT NULL GROUP BY 1, 2)
SELECT d AS play_date, count(*) AS plays, count(r.m) AS matched_plays,
       count(r.m) / count(*) AS match_rate, CAST(coalesce(sum(r.m), 0) AS BIGINT) AS fact_rows
FROM p LEFT JOIN r ON p.artist = r.artist_name AND p.song = r.title GROUP BY 1
"""

HEAVY_HITTER_SONGS_SQL = """
WITH p AS (SELECT artist, song, count(*) AS n FROM listen_log WHERE page = 'NextSong' GROUP BY 1, 2),
t AS (SELECT sum(n) AS tot FROM p)
SELECT artist, song, n AS estimated_plays, CAST(tot AS BIGINT) AS total_plays
FROM p, t WHERE n >= 0.005 * tot
"""

CATALOG_CONFLICTS_SQL = """
SELECT song_id, count(*) AS records,
       count(DISTINCT (num_songs, artist_id, artist_latitude, artist_longitude, artist_location,
                       artist_name, song_id, title, duration, year)) AS versions,
       count(DISTINCT title) AS titles, count(DISTINCT duration) AS durations,
       count(DISTINCT year) AS years
FROM song_records GROUP BY 1 HAVING count(*) >= 2
"""

ARTIST_LOCATION_VARIANTS_SQL = """
WITH a AS (
  SELECT artist_id,
         coalesce(list_sort(list(DISTINCT artist_location) FILTER (WHERE artist_location IS NOT NULL)),
                  []::VARCHAR[]) AS locations,
         coalesce(list_sort(list(DISTINCT artist_name) FILTER (WHERE artist_name IS NOT NULL)),
                  []::VARCHAR[]) AS names,
         count(DISTINCT (artist_latitude, artist_longitude))
           FILTER (WHERE artist_latitude IS NOT NULL AND artist_longitude IS NOT NULL) AS coordinate_pairs,
         count(*) AS records
  FROM song_records GROUP BY 1)
SELECT * FROM a WHERE len(locations) > 1 OR len(names) > 1 OR coordinate_pairs > 1
"""

SONGS_PER_ARTIST_SQL = """
SELECT artist_id, count(DISTINCT song_id) AS songs, count(DISTINCT title) AS titles,
       coalesce(list_sort(list(DISTINCT artist_name) FILTER (WHERE artist_name IS NOT NULL)),
                []::VARCHAR[]) AS names,
       CAST(min(year) FILTER (WHERE year > 0) AS INTEGER) AS first_year,
       CAST(max(year) FILTER (WHERE year > 0) AS INTEGER) AS last_year
FROM song_records GROUP BY 1
"""

ARTISTS_ONE_PER_ID_SQL = """
WITH d AS (SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
                  artist_latitude AS lat, artist_longitude AS lon
           FROM song_records WHERE artist_id IS NOT NULL),
c AS (SELECT artist_id, name, location, CAST(lat AS DECIMAL(9,0)) AS latitude,
             CAST(lon AS DECIMAL(9,0)) AS longitude FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY name NULLS LAST,
             location NULLS LAST, latitude NULLS LAST, longitude NULLS LAST) AS rn FROM c)
SELECT artist_id, name, location, latitude, longitude FROM r WHERE rn = 1
"""

HOURLY_SONG_PLAYS_SQL = """
SELECT make_timestamp((ts - ts % 3600000) * 1000) AS hour_start, artist, song, count(*) AS plays
FROM listen_log WHERE page = 'NextSong' GROUP BY 1, 2, 3
"""

PLAYS_PER_MINUTE_SQL = """
SELECT make_timestamp((ts - ts % 60000) * 1000) AS window_start, count(*) AS plays
FROM listen_log WHERE page = 'NextSong' GROUP BY 1
"""

PEAK_CONCURRENT_LISTENERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong' AND length IS NOT NULL),
i AS (SELECT ts AS s, ts + CAST(round(length * 1000) AS BIGINT) AS e,
             CASE WHEN userId <> '' THEN userId END AS u FROM d),
v AS (SELECT * FROM i WHERE e > s),
h AS (SELECT DISTINCT unnest(range(s // 3600000, (e - 1) // 3600000 + 1)) AS hr FROM v),
c AS (SELECT hr, hr * 3600000 AS t FROM h UNION SELECT s // 3600000, s FROM v),
cov AS (SELECT c.hr, c.t, count(*) AS plays, count(DISTINCT v.u) AS listeners
        FROM c JOIN v ON v.s <= c.t AND c.t < v.e GROUP BY 1, 2)
SELECT make_timestamp(hr * 3600000 * 1000) AS hour_start, max(plays) AS peak_plays,
       max(listeners) AS peak_listeners
FROM cov GROUP BY hr
"""

SHARED_ACCOUNTS_SQL = """
WITH v AS (SELECT userId, sessionId, ts AS s, ts + CAST(floor(length * 1000 + 0.5) AS BIGINT) AS e FROM listen_log
           WHERE page = 'NextSong' AND userId <> '' AND length > 0 AND isfinite(length)),
c AS (SELECT userId, s AS t FROM v UNION SELECT userId, e FROM v),
g AS (SELECT userId, t, lead(t) OVER (PARTITION BY userId ORDER BY t) AS until FROM c),
n AS (SELECT g.userId, t, until, count(DISTINCT sessionId) AS sessions
      FROM g JOIN v ON g.userId = v.userId AND v.s <= t AND t < v.e GROUP BY ALL)
SELECT userId AS user_id, max(sessions) AS max_sessions, CAST(sum(until - t) AS DOUBLE) / 1000 AS shared_seconds,
       make_timestamp(min(t) * 1000) AS first_shared_at
FROM n WHERE sessions >= 2 GROUP BY 1
"""

UPGRADE_FUNNEL_SQL = """
WITH l AS (SELECT userId, page, ts FROM listen_log WHERE userId <> ''),
a AS (SELECT userId, min(ts) AS advert FROM l WHERE page = 'Advert' GROUP BY 1),
u AS (SELECT userId, advert, (SELECT min(ts) FROM l WHERE l.userId = a.userId AND page = 'Upgrade' AND ts >= advert) AS upgrade FROM a),
s AS (SELECT *, (SELECT min(ts) FROM l WHERE l.userId = u.userId AND page = 'Submit Upgrade' AND ts >= upgrade) AS submit FROM u)
SELECT CAST(date_trunc('week', make_timestamp(advert * 1000)) AS DATE) AS week_start, count(*) AS saw_advert,
       count(upgrade) AS opened_upgrade, count(submit) AS submitted_upgrade, avg((submit - advert) / 86400000) AS mean_days_to_submit
FROM s GROUP BY 1
"""

SKIP_RATE_BY_SONG_SQL = """
WITH d AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong' AND userId <> ''),
n AS (SELECT artist, song, ts,
             lead(ts) OVER (PARTITION BY userId, sessionId ORDER BY ts NULLS FIRST,
                            itemInSession NULLS FIRST, artist NULLS FIRST, song NULLS FIRST) AS nx
      FROM d)
SELECT artist, song, count(*) AS plays, count(*) FILTER (WHERE nx - ts < 30000) AS skipped,
       count(*) FILTER (WHERE nx - ts < 30000) / count(*) AS skip_rate
FROM n GROUP BY 1, 2
"""

LISTENING_STREAKS_SQL = """
WITH days AS (SELECT DISTINCT userId, CAST(make_timestamp(ts * 1000) AS DATE) AS d FROM listen_log
              WHERE page = 'NextSong' AND userId <> ''),
r AS (SELECT userId, d, d - CAST(row_number() OVER (PARTITION BY userId ORDER BY d) AS INTEGER) AS g
      FROM days),
runs AS (SELECT userId, g, count(*) AS n, min(d) AS s, max(d) AS e FROM r GROUP BY 1, 2),
best AS (SELECT userId, n, s, row_number() OVER (PARTITION BY userId ORDER BY n DESC, s) AS k FROM runs),
cur AS (SELECT userId, n, row_number() OVER (PARTITION BY userId ORDER BY e DESC) AS k FROM runs)
SELECT runs.userId AS user_id, CAST(sum(runs.n) AS BIGINT) AS active_days,
       any_value(best.n) AS longest_streak, any_value(best.s) AS longest_streak_start,
       any_value(cur.n) AS current_streak, max(runs.e) AS last_play_date
FROM runs JOIN best ON best.userId = runs.userId AND best.k = 1
JOIN cur ON cur.userId = runs.userId AND cur.k = 1
GROUP BY runs.userId
"""
