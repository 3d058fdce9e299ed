"""Dense, repeatable surrogate keys without a global single-task sort.

A plain ``row_number()`` over the whole table moves every row to one task,
and ``monotonically_increasing_id`` jumps by 2**33 per partition, which
overflows a 32-bit key.  Instead rows are grouped by a coarse *bucket*
column whose order agrees with the first sort column:

1. count the rows of each bucket (partial aggregation, one row per bucket);
2. a running sum over that small table gives each bucket its first key;
3. ``row_number`` inside each bucket, ordered by the full sort key, adds the
   rank within the bucket.

The result equals a global ``row_number`` over the sort key (minus one, plus
``start``), is dense and does not depend on partitioning, so re-executed
tasks produce the same keys.  The bucket table has one row per distinct
bucket value, which is bounded by the time span for time buckets, not by the
number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INT_MAX = 2**31 - 1


def dense_keys(
    df: DataFrame,
    key: str,
    bucket: str,
    order: list[Column],
    start: Column | int = 0,
    key_type: str = "int",
    group: Column | None = None,
) -> DataFrame:
    """Add ``key`` = ``start`` + global rank of each row by ``order``.

    ``bucket`` must name a non-NULL column of ``df`` that is non-decreasing
    in ``order`` (the first sort column, or a truncation of it).  ``order``
    must be a total order over the rows, e.g. every column of distinct rows.
    Rows are shuffled once by ``bucket``; the rank inside the bucket and the
    bucket's row count both run on that partitioning (the planner reuses the
    one exchange for both), and only the small table of bucket offsets moves
    again.  ``group``, an expression of the bucket that is non-decreasing with
    it (the day of a second), splits the offset sums in two levels; see
    ``bucket_offsets``.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    part = df.repartition(bucket)
    ranked = part.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(bucket).orderBy(*order)) - 1)
    counts = part.groupBy(bucket).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    offsets = bucket_offsets(counts, bucket, group)
    # A left join keeps the planner from adding a filter to the ranked side
    # only, so both sides share one exchange; every bucket has an offset.
    keyed = ranked.join(offsets, bucket, "left")
    value = start_col.cast("bigint") + F.col("_bucket_offset") + F.col("_rank")
    if key_type == "int":
        value = F.when(value > INT_MAX,
                       F.raise_error(F.lit(f"{key}: surrogate key exceeds the 32-bit range"))
                       ).otherwise(value).cast("int")
    else:
        value = value.cast(key_type)
    return keyed.withColumn(key, value).drop("_bucket_offset", "_rank")


def bucket_offsets(counts: DataFrame, bucket: str, group: Column | None = None) -> DataFrame:
    """Rows before each bucket: a running sum over the per-bucket counts.

    Without ``group`` the sum runs over all buckets in one task; that table has
    one row per bucket.  With ``group`` the buckets are summed per group first,
    the groups get their offsets from a running sum over one row per group,
    and each group's buckets are summed in their own partition, so no task
    holds more than one group's buckets.
    """
    if group is None:
        running = Window.orderBy(F.col(bucket)).rowsBetween(Window.unboundedPreceding, -1)
        return counts.select(
            bucket, F.coalesce(F.sum("_bucket_rows").over(running), F.lit(0)).alias("_bucket_offset"))
    with_group = counts.withColumn("_group", group)
    totals = with_group.groupBy("_group").agg(F.sum("_bucket_rows").alias("_group_rows"))
    before_group = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    group_offsets = totals.select(
        "_group", F.coalesce(F.sum("_group_rows").over(before_group), F.lit(0)).alias("_group_offset"))
    within = Window.partitionBy("_group").orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return (with_group.join(F.broadcast(group_offsets), "_group")
            .select(bucket, (F.col("_group_offset")
                             + F.coalesce(F.sum("_bucket_rows").over(within), F.lit(0))).alias("_bucket_offset")))


def ranged_keys(df: DataFrame, key: str, order: list[Column], start: Column | int = 0,
                key_type: str = "int", partitions: int | None = None, distinct: bool = False) -> DataFrame:
    """Add ``key`` = ``start`` + global rank by ``order``, with no task owning a hot value.

    Rows are range-partitioned on the whole sort order (boundaries sampled
    by Spark), sorted within each partition and written, with their place, to
    Parquet files in the session's checkpoint folder, which fixes every
    partition's rows and their order.  Sorted columns take little room there.
    A row's rank is its partition's offset, from a running sum over one count
    per partition, plus its position in the partition.  Even a value shared by
    a large share of rows is spread over several partitions, because ``order``
    is total.  The write runs when this function is called.

    With ``distinct`` repeated rows are dropped first.  ``order`` must then hold
    columns of ``df`` only: repeats meet in one range, so they need no shuffle
    of their own.
    """
    from soundstar.plans.warehouse import scratch_root

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    ranged = df.repartitionByRange(n, *order)
    # monotonically_increasing_id puts the partition index in the upper 31 bits
    # and the position within the partition in the lower 33.
    fixed = ((ranged.distinct() if distinct else ranged).sortWithinPartitions(*order)
             .withColumn("_part", F.spark_partition_id())
             .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("bigint"), 33)))
    path = scratch_root(spark, "ranged-rows")
    fixed.write.parquet(path)
    placed = spark.read.schema(fixed.schema).parquet(path)
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: a proven small side.
    keyed = placed.join(F.broadcast(offsets), "_part")
    value = start_col.cast("bigint") + F.col("_offset") + F.col("_pos")
    if key_type == "int":
        value = F.when(value > INT_MAX,
                       F.raise_error(F.lit(f"{key}: surrogate key exceeds the 32-bit range"))
                       ).otherwise(value).cast("int")
    else:
        value = value.cast(key_type)
    return keyed.withColumn(key, value).drop("_part", "_pos", "_offset")
