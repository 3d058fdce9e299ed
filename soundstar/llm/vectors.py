"""Near-duplicate embeddings by sorted projection passes.

Each pass hashes a vector to the signs of random projections and sorts all
vectors by that string of bits, so close vectors tend to stand close
together.  Vectors inside a window of neighbours are compared exactly, and
the components of all passes are united.  Where more vectors share the start
of their bits than a window reaches, those not yet in one component are
compared with the whole range, block by block.  Links are then counted inside each
component, in blocks, so a dense group gets its full counts although no pass
compares all of it and no pair of vectors is ever written out.
"""

from __future__ import annotations

from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from soundstar.llm.components import connected_components
from soundstar.llm.storage import materialized
from soundstar.operators.keys import ranged_keys

BITS = 63


def unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def projection_hashes(passes: int, seed: int):
    """Column function: one sign hash per pass; depends on the vector, its length and the seed only."""

    @pandas_udf("array<bigint>")
    def hashes(vectors: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vectors), index=vectors.index, dtype=object)
        for size, part in vectors.groupby(vectors.map(len)):
            planes = np.random.default_rng((seed, size)).standard_normal((size, passes * BITS))
            bits = (unit_rows(part) @ planes > 0).reshape(len(part), passes, BITS)
            out.loc[part.index] = list(bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64)))
        return out

    return hashes


def connect_ranges(hashed: DataFrame, usable: DataFrame, parts: DataFrame, reach: int, bits: int,
                   min_cosine: float, block: int) -> DataFrame:
    """Links (a, b) that join the components ``parts`` inside ranges of over ``reach`` vectors.

    A range holds the vectors of one pass, label and length whose hashes start
    with the same ``bits``.  Members of its largest component are compared only
    with the others.
    """
    key = ["pass", "label", "length", "start"]
    cells = (hashed.select("pass", "label", "length", F.shiftrightunsigned("hash", BITS - bits).alias("start"), "row")
             .join(parts.withColumnRenamed("node", "row"), "row", "left")
             .withColumn("component", F.coalesce("component", "row")))
    crowded = materialized(
        cells.groupBy(*key, "component").agg(F.count("*").alias("n"))
        .groupBy(*key).agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("most"))
        .where((F.col("n") > reach) & (F.col("most.n") < F.col("n")))
        .select(*key, F.col("most.component").alias("largest"), F.ceil(F.col("n") / block).alias("blocks"),
                F.ceil((F.col("n") - F.col("most.n")) / block).alias("other_blocks")), "crowded-ranges")
    members = cells.join(crowded, key).join(usable.select("row", "vector"), "row")

    def dealt(rows: DataFrame, own: str, own_blocks: str, every: str, every_blocks: str, other: bool) -> DataFrame:
        return rows.select(*key, "row", "vector", F.lit(other).alias("other"),
                           F.pmod(F.xxhash64("row"), F.col(own_blocks)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col(every_blocks) - 1)).alias(every))

    pairs = dealt(members, "i", "blocks", "j", "other_blocks", False).unionByName(
        dealt(members.where("component != largest"), "j", "other_blocks", "i", "blocks", True))

    def connect(part: pd.DataFrame) -> pd.DataFrame:
        left, right = part[part["other"]], part[~part["other"]]
        if left.empty or right.empty:
            return pd.DataFrame({"a": [], "b": []})
        near = unit_rows(left["vector"]) @ unit_rows(right["vector"]).T >= min_cosine
        ids, n = np.r_[left["row"], right["row"]], len(left)
        root, last = np.arange(len(ids)), None
        while last is None or (root != last).any():
            last, root = root, root.copy()
            root[:n] = np.minimum(root[:n], np.where(near, root[n:], len(ids)).min(1))
            root[n:] = np.minimum(root[n:], np.where(near, root[:n, None], len(ids)).min(0))
        return pd.DataFrame({"a": ids, "b": ids[root]})[root != np.arange(len(ids))]

    return pairs.groupBy(*key, "i", "j").applyInPandas(connect, "a bigint, b bigint")


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", min_cosine: float = 0.98, passes: int = 12, window: int = 256,
                    block: int = 512, seed: int = 7) -> DataFrame:
    """One row (id, n_links, component_id, kept) for each row of ``vectors``.

    Two rows link when their labels are equal, their vectors have one length
    and the cosine is at least ``min_cosine`` in double precision.  Rows with
    a null label, or a vector that is null, empty, zero or holds null or
    non-finite numbers, link with nothing.  Repeated rows link with each
    other.  A row is kept when its id is the smallest of its component;
    the component of a row without links is its own id.
    """
    value = F.col("vector")
    rows = materialized(
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                       F.col(vector_col).cast("array<double>").alias("vector"))
        .withColumn("row", F.monotonically_increasing_id()), "vectors")
    usable = rows.where(
        F.col("label").isNotNull() & (F.size(value) > 0)
        & F.coalesce(F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
        & F.exists(value, lambda x: x != 0))

    hashed = usable.select("row", "label", "vector",
                           F.posexplode(projection_hashes(passes, seed)(value)).alias("pass", "hash")
                           ).withColumn("length", F.size("vector"))
    order = [F.col(c) for c in ("pass", "label", "length", "hash", "row")]
    placed = ranged_keys(hashed, "place", order, key_type="bigint")
    half = window // 2
    windows = placed.withColumn("window", F.explode(F.array(
        F.floor(F.col("place") / half), F.floor(F.col("place") / half) + 1)))

    def connect(part: pd.DataFrame) -> pd.DataFrame:
        """Links that join what is connected inside one window."""
        found = []
        for _, same in part.groupby(["pass", "label", "length"]):
            units, ids = unit_rows(same["vector"]), same["row"].to_numpy()
            near = units @ units.T >= min_cosine
            np.fill_diagonal(near, True)
            root, last = np.arange(len(ids)), None
            while last is None or (root != last).any():
                last, root = root, np.where(near, root, len(ids)).min(1)
            found.append(pd.DataFrame({"a": ids, "b": ids[root]})[root != np.arange(len(ids))])
        return pd.concat(found)

    links = (windows.select("window", "pass", "label", "length", "row", "vector")
             .groupBy("window").applyInPandas(connect, "a bigint, b bigint"))
    parts = materialized(connected_components(links), "vector-components")
    # So many bits that scattered vectors leave about half of a window's reach in a range.
    bits = min(BITS, max(1, ceil(log2(2 * max(1, usable.count()) / half))))
    more = materialized(connect_ranges(hashed, usable, parts, half, bits, min_cosine, block), "range-links")
    if not more.isEmpty():
        joined = parts.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more)
        parts = materialized(connected_components(joined), "vector-components")

    # Count links inside components: members are dealt into blocks, and each pair of blocks is compared once.
    sizes = parts.groupBy("component").agg(F.ceil(F.count("*") / block).alias("blocks"))
    members = (parts.join(sizes, "component").join(usable, F.col("node") == F.col("row"))
               .select("component", "row", "vector", "blocks",
                       F.pmod(F.xxhash64("row"), F.col("blocks")).alias("own")))
    pairs = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", "row", "vector", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def count_links(part: pd.DataFrame) -> pd.DataFrame:
        i, j = part["i"].iloc[0], part["j"].iloc[0]
        left, right = part[part["own"] == i], part[part["own"] == j]
        if left.empty or right.empty:
            return pd.DataFrame({"row": [], "links": []})
        near = unit_rows(left["vector"]) @ unit_rows(right["vector"]).T >= min_cosine
        if i == j:
            np.fill_diagonal(near, False)
            return pd.DataFrame({"row": left["row"], "links": near.sum(1)})
        return pd.DataFrame({"row": np.r_[left["row"], right["row"]], "links": np.r_[near.sum(1), near.sum(0)]})

    counts = (pairs.groupBy("component", "i", "j").applyInPandas(count_links, "row bigint, links bigint")
              .groupBy("row").agg(F.sum("links").alias("n_links")))
    named = parts.join(rows.select(F.col("row").alias("node"), "id"), "node")
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    known = parts.join(smallest, "component").select(F.col("node").alias("row"), "component_id")
    return (rows.select("row", "id").join(counts, "row", "left").join(known, "row", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))
