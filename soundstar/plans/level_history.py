"""A kept history of subscription levels: one row per user and interval of equal level.

Batches of the log are merged in whatever order they arrive.  Most rows agree
with the interval they fall into and change nothing.  One that disagrees
closes the current interval, splits an earlier one or starts before the
first; only the log rows of such an interval, from the disagreement on, are
read again.  Intervals that then meet with one level are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soundstar.functions.timeparts import EPOCH_NTZ
from soundstar.plans.log_reports import has_user, level_intervals
from soundstar.plans.specs import Column, TableSpec
from soundstar.plans.warehouse import BATCH, Warehouse

LEVEL_LOG = TableSpec("level_log", (Column("userId", "string", False), Column("ts", "bigint", False),
                                    Column("level", "string", False)))
HISTORY = TableSpec("users_level_history", (
    Column("user_id", "string", False), Column("level", "string", False), Column("valid_from", "timestamp_ntz", False),
    Column("valid_to", "timestamp_ntz"), Column("is_current", "boolean", False)), sort_key="user_id")


def merge_levels(wh: Warehouse, log: DataFrame, batch: str) -> None:
    """Merge a batch of log rows into the history table.

    Rows without a user or level are ignored and repeats count once; at one
    instant ``free`` comes before ``paid``.  Any order and cut of batches leads to
    one history.  A batch that is merged again changes nothing.
    """
    if not wh.exists(HISTORY.name):
        wh.reset((LEVEL_LOG,), batched=True)
        wh.reset((HISTORY,))
    if batch not in wh.batches(LEVEL_LOG.name):
        wh.add_batch(LEVEL_LOG, log.where(has_user() & F.col("level").isNotNull()).select("userId", "ts", "level").distinct(), batch)
        wh.record_batch([LEVEL_LOG.name], batch)
    at = F.struct("ts", "level")
    seen = wh.table(LEVEL_LOG.name).select("userId", "ts", "level", at.alias("at"), BATCH)
    if wh.table(HISTORY.name).isEmpty():
        wh.overwrite(HISTORY, level_intervals(seen))
        return
    broken = wh.written(broken_intervals(seen.where(F.col(BATCH) == batch), wh.table(HISTORY.name)), "broken-levels")
    if broken.isEmpty():
        return
    # The rows that can start an interval now: old starts, and what the log holds from each disagreement on.
    users = broken.select(F.col("user").alias("userId")).distinct()
    again = seen.join(broken, (F.col("userId") == F.col("user")) & (F.col("at") >= F.col("since"))
                      & (F.col("until").isNull() | (F.col("at") < F.col("until")))).select("userId", "ts", "level")
    old = interval_starts(wh.table(HISTORY.name)).join(users, "userId", "left_semi").select("userId", "ts", "level")
    kept = wh.table(HISTORY.name).join(users, F.col("user_id") == F.col("userId"), "left_anti")
    wh.overwrite(HISTORY, kept.unionByName(level_intervals(old.unionByName(again))))


def interval_starts(history: DataFrame) -> DataFrame:
    """(userId, ts, level) of each interval's first row."""
    return history.select(F.col("user_id").alias("userId"), "level",
                          F.timestamp_diff("MILLISECOND", F.expr(EPOCH_NTZ), F.col("valid_from")).alias("ts"))


def broken_intervals(new: DataFrame, history: DataFrame) -> DataFrame:
    """Intervals that some ``new`` row disagrees with: user, first such row (since) and next interval's start (until).

    The time before a user's first interval counts as one without a level.
    """
    starts = interval_starts(history).select(F.col("userId").alias("user"), F.col("level").alias("held"),
                                             F.struct("ts", "level").alias("start"))
    intervals = starts.withColumn("until", F.lead("start").over(Window.partitionBy("user").orderBy("start")))
    nothing = F.lit(None).cast("string")
    before = starts.groupBy("user").agg(F.min("start").alias("until")).select(
        "user", nothing.alias("held"), F.when(F.lit(False), F.col("until")).alias("start"), "until")
    inside = ((F.col("userId") == F.col("user")) & (F.col("start").isNull() | (F.col("at") >= F.col("start")))
              & (F.col("until").isNull() | (F.col("at") < F.col("until"))))
    return (new.join(intervals.unionByName(before), inside, "left").where(~F.col("held").eqNullSafe(F.col("level")))
            .groupBy(F.col("userId").alias("user"), "start", "until").agg(F.min("at").alias("since")).drop("start"))
