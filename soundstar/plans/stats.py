"""Per-column statistics of a table in one aggregation pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def number_text(c: Column, dtype: T.DataType) -> Column:
    """A number as short text: integers as digits, integral doubles with ``.0``."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        integral = (c == F.floor(c)) & (F.abs(c) < 1e15)
        return F.when(integral, F.concat(c.cast("bigint").cast("string"), F.lit(".0"))
                      ).otherwise(c.cast("string"))
    return c.cast("string")


def _sketchable(c: Column, dtype: T.DataType) -> Column:
    """A value the HLL sketch counts: integers as they are, anything else as prefixed text.

    The sketch ignores empty text, so text gets a one-character prefix; that
    keeps distinct values distinct and counts the empty string as a value.
    """
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return c
    return F.concat(F.lit("v"), c.cast("string"))


def column_statistics(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: null_count, distinct_count (HLL estimate), min, max, max_length.

    Text is compared by code point and numbers by value; min and max are
    written as text.  All columns are summarised by a single aggregate with
    partial aggregation, then unpivoted.
    """
    aggs, names = [], []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        is_text = isinstance(f.dataType, T.StringType)
        aggs += [
            F.count_if(c.isNull()).alias(f"{f.name}__nulls"),
            F.hll_sketch_estimate(F.hll_sketch_agg(_sketchable(c, f.dataType), 14)).cast("double")
            .alias(f"{f.name}__distinct"),
            (F.min(c) if is_text else number_text(F.min(c), f.dataType)).alias(f"{f.name}__min"),
            (F.max(c) if is_text else number_text(F.max(c), f.dataType)).alias(f"{f.name}__max"),
            (F.max(F.char_length(c)) if is_text else F.lit(None).cast("int")).alias(f"{f.name}__len"),
        ]
        names.append(f.name)
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}__nulls`, `{n}__distinct`, `{n}__min`, `{n}__max`, `{n}__len`"
                      for n in names)
    long = wide.selectExpr(f"stack({len(names)}, {stack}) as "
                           "(column_name, null_count, distinct_count, min_value, max_value, max_length)")
    return long.select(F.lit(table_name).alias("table_name"), "column_name",
                       F.col("null_count").cast("bigint"), "distinct_count", "min_value", "max_value",
                       F.col("max_length").cast("int"))
