"""Column constraints evaluated inside the write's projection.

``guarded`` wraps every constrained column in an expression that raises when
a NULL reaches a NOT NULL column or a text exceeds its character limit.  The
check runs in the same tasks that write the rows, so a violation aborts the
job before it commits and the table gains no rows.  ``violations`` evaluates
the same rules as data instead of failing, for reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soundstar.plans.specs import TableSpec


def _checked(spec: TableSpec, name: str, c: Column, check_nulls: bool = True) -> Column:
    col = spec.column(name)
    out = c
    if col.max_length is not None:
        out = F.when(F.char_length(out) > col.max_length,
                     F.raise_error(F.lit(f"{spec.name}.{name}: value longer than {col.max_length} characters"))
                     ).otherwise(out)
    if check_nulls and not col.nullable:
        out = F.when(out.isNull(),
                     F.raise_error(F.lit(f"{spec.name}.{name}: NULL in a NOT NULL column"))
                     ).otherwise(out)
    return out


def guarded(df: DataFrame, spec: TableSpec, skip: tuple[str, ...] = ()) -> DataFrame:
    """Cast ``df`` to the table's column types and attach the constraint checks.

    Columns are taken by name and returned in table order.  Casts are the
    explicit assignment casts: integers become text for ids, text becomes
    decimal for coordinates, calendar parts are narrowed to smallint.
    """
    cols = []
    for c in spec.columns:
        if c.name in skip:
            cols.append(F.col(c.name))
            continue
        cast = F.col(c.name).cast(c.type)
        cols.append(_checked(spec, c.name, cast).alias(c.name))
    return df.select(*cols)


def violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per (column, rule) that some row of ``df`` breaks.

    Columns: table_name, column_name, rule (``not_null`` or ``max_length``),
    violations (offending rows) and example (the smallest offending value in
    code-point order; NULL for ``not_null``).  The checks are aggregated in a
    single pass with partial aggregation, so no row moves to one task.
    """
    aggs = []
    rules = []
    for c in spec.columns:
        if c.name not in df.columns:
            continue
        v = F.col(c.name).cast(c.type) if c.type != "string" else F.col(c.name)
        if not c.nullable:
            rules.append((c.name, "not_null"))
            aggs.append(F.count_if(v.isNull()).alias(f"{c.name}__not_null__n"))
            aggs.append(F.lit(None).cast("string").alias(f"{c.name}__not_null__ex"))
        if c.max_length is not None:
            bad = F.char_length(v) > c.max_length
            rules.append((c.name, "max_length"))
            aggs.append(F.count_if(bad).alias(f"{c.name}__max_length__n"))
            aggs.append(F.min(F.when(bad, v.cast("string"))).alias(f"{c.name}__max_length__ex"))
    if not aggs:
        raise ValueError(f"no constrained column of {spec.name} in the frame")
    wide = df.agg(*aggs)
    stack = ", ".join(
        f"'{name}', '{rule}', `{name}__{rule}__n`, `{name}__{rule}__ex`" for name, rule in rules)
    long = wide.selectExpr(
        f"stack({len(rules)}, {stack}) as (column_name, rule, violations, example)")
    return (long.where(F.col("violations") > 0)
            .select(F.lit(spec.name).alias("table_name"), "column_name", "rule",
                    F.col("violations").cast("bigint").alias("violations"), "example"))
