"""Find secrets in text and tell live-looking credentials from copied examples.

Patterns give candidate spans.  A value's hash is then counted over the whole
corpus by distinct repositories and owners: a value that many owners have is a
widely copied example, one that a single owner has looks live.  Long mixed
strings that no key word introduces are reported only when they look live.

All of it runs as Spark SQL expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soundstar.llm.storage import materialized

#: Assignments of a value to a telling name; letters of the name in either case.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: (kind, pattern, group that holds the value, least length of that group).
#: A run of one character class is taken whole, so its least length can stand in the pattern.
PATTERNS = [
    ("assign", ASSIGN, 2, 12),
    ("access", "AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", "[0-9a-f]{16,}", 0, 16),
    ("bare", "(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{24,}", 0, 24),
]
BASE_KINDS = ["assign", "access", "hex"]
SPAN = "struct<kind:int,start:bigint,end:bigint,value:string>"
MASK = "[SECRET]"


def spans(text: Column, kind: int) -> Column:
    """Non-overlapping matches from the left: kind, start and end in characters, and the value.

    The text between matches gives the positions: a match starts where the
    pieces and matches before it end.
    """
    _, pattern, group, least = PATTERNS[kind]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(F.split(text, pattern, -1), whole, lambda piece, match: F.struct(
        F.length(piece).cast("long").alias("gap"), match.alias("match")))
    empty = F.array().cast(f"array<{SPAN}>")
    found = F.aggregate(
        pieces, F.struct(F.lit(0).cast("long").alias("at"), empty.alias("spans")),
        lambda acc, p: F.struct(
            (acc["at"] + p["gap"] + F.coalesce(F.length(p["match"]), F.lit(0))).alias("at"),
            F.when(p["match"].isNull(), acc["spans"]).otherwise(F.concat(acc["spans"], F.array(F.struct(
                F.lit(kind).alias("kind"), (acc["at"] + p["gap"]).alias("start"),
                (acc["at"] + p["gap"] + F.length(p["match"])).alias("end"),
                F.regexp_extract(p["match"], pattern if group else "(?s)^.*$", group).alias("value"))))).alias("spans")),
        lambda acc: acc["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)),
                  F.filter(found, lambda s: F.length(s["value"]) >= least)).otherwise(empty)


def secret_spans(docs: DataFrame, out: str = "secrets", text_col: str = "text", owner_col: str = "source",
                 repo_col: str = "doc_id", example_owners: int = 3) -> DataFrame:
    """``docs`` with an array column ``out`` of (kind, start, end, value, owners, repos, live).

    Spans are sorted by start, then kind.  ``owners`` and ``repos`` count the
    distinct owners and repositories that hold the value anywhere in the
    corpus; ``live`` is true below ``example_owners`` owners.  Spans of kind
    ``bare`` are kept only when live and outside all other spans.  Null
    texts have no spans; a null owner or repository counts as one of its own.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = materialized(
        docs.withColumn("_spans", F.concat(*(spans(text, k) for k in range(len(PATTERNS)))))
        .withColumn("_row", F.monotonically_increasing_id()), "secret-spans")
    some = found.where(F.size("_spans") > 0)
    candidates = some.select(
        "_row", F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("_owner"),
        F.coalesce(F.col(repo_col).cast("string"), F.lit("")).alias("_repo"), F.explode("_spans").alias("_span")
    ).withColumn("_hash", F.sha2("_span.value", 256))
    owned = candidates.groupBy("_hash", "_owner").agg(F.count_distinct("_repo").alias("_repos"))
    # A repository belongs to one owner, so its count is the sum over owners.
    spread = owned.groupBy("_hash").agg(F.count("*").alias("_owners"), F.sum("_repos").alias("_repos"))
    judged = (candidates.join(spread, "_hash").groupBy("_row").agg(F.array_sort(F.collect_list(F.struct(
        F.col("_span.start").alias("start"), F.col("_span.kind").alias("kind"), F.col("_span.end").alias("end"),
        F.col("_span.value").alias("value"), F.col("_owners").alias("owners"), F.col("_repos").alias("repos"),
        (F.col("_owners") < example_owners).alias("live")))).alias("_all")))
    base = F.filter("_all", lambda s: s["kind"] < len(BASE_KINDS))
    kept = F.filter("_all", lambda s: (s["kind"] < len(BASE_KINDS)) | (
        s["live"] & ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))))
    names = F.array(*(F.lit(p[0]) for p in PATTERNS))
    named = F.transform(kept, lambda s: F.struct(
        names[s["kind"]].alias("kind"), *(s[c].alias(c) for c in ("start", "end", "value", "owners", "repos", "live"))))
    marked = judged.select("_row", named.alias(out))
    none = F.array().cast(marked.schema[out].dataType)
    return (some.drop(out).join(marked, "_row")
            .unionByName(found.drop(out).where(F.size("_spans") == 0).withColumn(out, none)).drop("_row", "_spans"))


def mask_spans(text: Column, found: Column) -> Column:
    """``text`` with each run of overlapping spans, sorted by start, replaced by a mask."""
    masked = F.aggregate(
        found, F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at")),
        lambda acc, s: F.when(s["start"] < acc["at"], F.struct(acc["done"].alias("done"), F.greatest(acc["at"], s["end"]).alias("at")))
        .otherwise(F.struct(
            F.concat(acc["done"], F.substring(text, (acc["at"] + 1).cast("int"), (s["start"] - acc["at"]).cast("int")), F.lit(MASK)).alias("done"),
            s["end"].alias("at"))),
        lambda acc: F.concat(acc["done"], F.substring(text, (acc["at"] + 1).cast("int"), F.lit(2**31 - 1))))
    return F.when(F.size(found) > 0, masked).otherwise(text)
