"""Near-duplicate documents by SimHash fingerprints.

A fingerprint sums up a document's word shingles in 64 bits, and documents
whose fingerprints differ in few bits are linked.  The search works on an
embedding: the fingerprint is cut into 32 segments of two bits and mapped to
the number of set bits in each.  The Manhattan distance between two such
count vectors never exceeds the number of differing bits, so it serves as a
cheap bound before the exact test.

Candidates come from grids over the count vectors.  The segments form
``groups`` groups; vectors at distance ``d`` differ in at most ``d`` groups,
so they share a unit cell in one of the grids that leave ``d`` groups out.
More groups mean more grids with smaller cells, and the result is the same.

Tables of fingerprints meet in merge joins, so none is held whole on the driver.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from soundstar.llm.components import connected_components
from soundstar.llm.storage import materialized

SEED = 42
BLOCK = 1 << 16
LOW_BITS = 0x5555555555555555


def fingerprint_of(text: bytes | None, width: int) -> int:
    """The signed 64-bit fingerprint of one text's word shingles.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case.  A text of fewer than ``width`` words is one shingle; a null text
    or one without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - width + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, BLOCK):  # long texts: one block of hashes at a time
        part = words[at:min(at + BLOCK, count) + width - 1]
        shingles = zip(*(part[k:] for k in range(width))) if len(part) >= width else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def fingerprint(text: Column, width: int) -> Column:
    """Fingerprint of a text column, as a signed long."""

    @pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, width) for t in texts], dtype="int64")

    return simhash(text.cast("binary"))


def segment_counts(fp: Column) -> Column:
    """Set bits of each two-bit segment, packed as 32 two-bit numbers in a long."""
    high = F.shiftrightunsigned(fp, 1)
    one, two = fp.bitwiseXOR(high).bitwiseAND(F.lit(LOW_BITS)), fp.bitwiseAND(high).bitwiseAND(F.lit(LOW_BITS))
    return F.shiftleft(two, 1).bitwiseOR(one)


def manhattan(a: Column, b: Column) -> Column:
    """Manhattan distance of two packed count vectors."""
    x = a.bitwiseXOR(b)
    ones = x.bitwiseAND(F.lit(LOW_BITS))
    twos = F.shiftrightunsigned(x, 1).bitwiseAND(F.lit(LOW_BITS)).bitwiseAND(F.bitwise_not(ones))
    return F.bit_count(ones) + 2 * F.bit_count(twos)


def near(a: str, b: str, distance: int) -> Column:
    """The bound on the count vectors, then the exact number of differing bits."""
    return ((manhattan(segment_counts(F.col(a)), segment_counts(F.col(b))) <= distance)
            & (F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= distance))


def grid_cells(fp: Column, distance: int, groups: int) -> Column:
    """The fingerprint's cell in every grid, as an array of longs.

    Cells are named by a hash; two cells with one name only add candidates.
    """
    counts, cells = segment_counts(fp), []
    masks = [sum(3 << 2 * s for s in range(g, 32, groups)) for g in range(groups)]
    for grid, kept in enumerate(combinations(masks, groups - distance)):
        mask = sum(kept)
        signed = mask - (1 << 64) if mask >> 63 else mask
        cells.append(F.xxhash64(F.lit(grid), counts.bitwiseAND(F.lit(signed).cast("long"))))
    return F.array(*cells)


def fingerprint_components(prints: DataFrame, distance: int, groups: int) -> DataFrame:
    """(node, component) for distinct fingerprints ``fp`` that have any link.

    A dense group of near copies never forms all its pairs.  First each
    cell's members are compared with two members of the cell, which joins
    most of a dense group at once; then only pairs from different components
    are compared, which completes the components exactly.
    """
    cells = prints.select("fp", F.explode(grid_cells(F.col("fp"), distance, groups)).alias("cell"))
    hubs = (cells.groupBy("cell").agg(F.min("fp").alias("low"), F.max("fp").alias("high"))
            .where("low != high"))
    # The test stands in the join, which then emits linked rows only.
    linked = reduce(Column.__or__, ((F.col("fp") != F.col(hub)) & near("fp", hub, distance) for hub in ("low", "high")))
    spokes = (cells.withColumnRenamed("cell", "own").join(hubs.hint("merge"), (F.col("own") == F.col("cell")) & linked)
              .select("fp", F.explode(F.array("low", "high")).alias("hub"))
              .where((F.col("fp") != F.col("hub")) & near("fp", "hub", distance))
              .select(F.col("fp").alias("a"), F.col("hub").alias("b")))
    first = materialized(connected_components(spokes), "simhash-first")
    labelled = (prints.select("fp").join(first.hint("merge"), F.col("fp") == F.col("node"), "left")
                .select("fp", F.coalesce("component", "fp").alias("part"),
                        F.explode(grid_cells(F.col("fp"), distance, groups)).alias("cell")))
    left = labelled.select("cell", F.col("fp").alias("x"), F.col("part").alias("a"))
    right = labelled.select("cell", F.col("fp").alias("y"), F.col("part").alias("b"))
    bridges = (left.join(right.hint("merge"), (left["cell"] == right["cell"]) & (F.col("x") < F.col("y"))
                         & (F.col("a") != F.col("b")) & near("x", "y", distance))
               .select("a", "b"))
    merged = connected_components(bridges)
    parts = first.unionByName(merged.select("node", F.col("node").alias("component"))).groupBy("node").agg(
        F.min("component").alias("part"))
    return (parts.join(merged.withColumnRenamed("node", "part").hint("merge"), "part", "left")
            .select("node", F.coalesce("component", "part").alias("component")))


def near_duplicate_components(prints: DataFrame, distance: int = 4, groups: int = 7) -> DataFrame:
    """One row (fp, component_id, kept_fp) per distinct fingerprint of ``prints``.

    ``prints`` holds (id, fp) for every document.  ``component_id`` is the
    smallest id reachable over links, and ``kept_fp`` the fingerprint of
    the document that has it.  Null ids come last, so a component has a null
    id only when all its ids are null.
    """
    first = materialized(
        prints.groupBy("fp").agg(F.min("id").alias("first_id")), "fingerprints")
    linked = fingerprint_components(first, distance, groups)
    parts = (first.join(linked.hint("merge"), F.col("fp") == F.col("node"), "left")
             .select("fp", "first_id", F.coalesce("component", "fp").alias("part")))
    best = parts.groupBy("part").agg(
        F.min(F.struct(F.col("first_id").isNull().alias("missing"), "first_id", "fp")).alias("best"))
    return parts.join(best.hint("merge"), "part").select(
        "fp", F.col("best.first_id").alias("component_id"), F.col("best.fp").alias("kept_fp"))


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4,
                       distance: int = 4, groups: int = 7) -> DataFrame:
    """(id, fingerprint, component_id), one row for each row of ``docs``.

    Repeated rows and repeated ids each keep their row.  Texts without words
    share fingerprint zero and are linked like any others.  Other columns
    of ``docs`` play no part.
    """
    prints = materialized(
        docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), width).alias("fp")), "simhash")
    parts = near_duplicate_components(prints, distance, groups)
    return prints.join(parts.hint("merge"), "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4,
                       distance: int = 4, groups: int = 7) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest id.

    Rows that repeat the kept id and text count as copies too, so one of
    them stays.  A group without ids keeps one row.

    Decisions are made on ids and hashes, and only rows that go or have
    repeats are listed.  The planner sends a short list to the texts, so these
    stay where they are, and joins a long one by a shuffle.
    """
    text_hash = F.xxhash64(F.col(text_col))
    prints = materialized(docs.select(F.col(id_col).alias("id"), text_hash.alias("hash"),
                                      fingerprint(F.col(text_col), width).alias("fp")), "simhash")
    parts = near_duplicate_components(prints, distance, groups)
    rows = (prints.groupBy("id", "hash", "fp").agg(F.count("*").alias("n")).join(parts.hint("merge"), "fp")
            .withColumn("first", (F.col("fp") == F.col("kept_fp")) & F.col("id").eqNullSafe(F.col("component_id"))))
    # Different texts can share the kept id and fingerprint: the smallest hash stays.
    chosen = rows.where("first").groupBy(F.col("fp").alias("chosen_fp")).agg(F.min("hash").alias("chosen_hash"))
    judged = (rows.join(chosen.hint("merge"), F.col("first") & (F.col("fp") == F.col("chosen_fp")), "left")
              .withColumn("_stays", F.coalesce(F.col("hash") == F.col("chosen_hash"), F.lit(False))))
    listed = materialized(judged.where("NOT _stays OR n > 1").select(
        F.col("id").alias("_listed_id"), F.col("hash").alias("_listed_hash"), "_stays"), "copies")

    keyed = docs.withColumn("_text_hash", text_hash)
    same = F.col(id_col).eqNullSafe(F.col("_listed_id")) & (F.col("_text_hash") == F.col("_listed_hash"))
    alone = keyed.join(listed, same, "left_anti")
    repeated = keyed.join(listed.where("_stays"), same, "left_semi").dropDuplicates([id_col, "_text_hash"])
    return alone.unionByName(repeated).select(docs.columns)
