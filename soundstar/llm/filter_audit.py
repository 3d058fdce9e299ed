"""How filters interact: what each removes, alone or after others, in every order of applying them.

Whether a filter fails a text doesn't depend on the order, so documents are
first counted by the set of filters that they fail (the mask), their part and
their labels.  There are at most 128 such cells in a part, however many
documents it has.  Each cell is then folded over all orders of the filters,
and the cells of a part are summed element by element.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soundstar.llm.storage import materialized

FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
ORDERS = ["".join(order) for order in permutations(FILTERS)]
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
WORD = r"[^ \t-\r]+"


def failed_filters(text: Column, words: Column) -> Column:
    """Bits of the filters A to D that a text fails, given its words.

    A: under 100 words.  B: distinct words are under 80 % of all.  C: capitals A-Z are
    over 10 % of the characters.  D: one of the characters ``#$%&*|`` occurs.
    """
    fails = [F.size(words) < 100,
             F.size(F.array_distinct(words)) * 100 < F.size(words) * 80,
             F.length(F.regexp_replace(text, "[^A-Z]+", "")) * 100 > F.length(text) * 10,
             text.rlike(r"[#$%&*|]")]
    return reduce(Column.bitwiseOR, (F.when(fail, 1 << k).otherwise(0) for k, fail in enumerate(fails)))


def mask_cells(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, part_col: str) -> DataFrame:
    """Documents counted by part, mask of failed filters and labels: (part, mask, good, toxic, n).

    Of the documents with one text all but the first fail filter E.  Counting
    all of them as failing, then moving the first one of each text, needs no
    group to be gathered: only one row per distinct text is shuffled.
    """
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                        F.coalesce(text_col, F.lit("")).alias("text"))
    judged = texts.select("id", "part", "text", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words")).select(
        "id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), failed_filters(F.col("text"), F.col("words")).alias("mask"))
    rows = materialized(
        judged.join(known, "id", "left").withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")}), "masks")

    cell = ["part", "mask", "good", "toxic"]
    every = rows.groupBy(*cell).agg(F.count("*").alias("n"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "part", "good", "toxic")).alias("first")
    firsts = (rows.groupBy("digest", "mask").agg(first).select("first.part", "mask", "first.good", "first.toxic")
              .groupBy(*cell).agg(F.count("*").alias("n")))
    repeated = F.col("mask").bitwiseOR(F.lit(REPEATED))
    return (every.withColumn("mask", repeated).unionByName(firsts)
            .unionByName(firsts.withColumns({"mask": repeated, "n": -F.col("n")}))
            .groupBy(*cell).agg(F.sum("n").alias("n")).where("n > 0"))


def order_effects(cell: Column) -> Column:
    """What a cell's documents count for at each step of each order, as one flat array of structs."""
    mask, n = cell["mask"], cell["n"]
    orders = F.lit([[1 << FILTERS.index(f) for f in order] for order in ORDERS])

    def step(order: Column, bit: Column, place: Column) -> Column:
        earlier = F.aggregate(F.slice(order, 1, place), F.lit(0), lambda seen, b: seen.bitwiseOR(b))
        gone, fails = mask.bitwiseAND(earlier) != 0, mask.bitwiseAND(bit) != 0
        counted = (~gone & ~fails, ~gone & fails, gone & fails, mask == bit,
                   ~gone & fails & cell["good"], ~gone & fails & cell["toxic"])
        return F.struct(*(F.when(c, n).otherwise(0).cast("bigint").alias(name) for name, c in zip(COUNTS, counted)))

    return F.flatten(F.transform(orders, lambda order: F.transform(order, lambda bit, place: step(order, bit, place))))


def filter_interactions(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        part_col: str = "lang") -> DataFrame:
    """One row for each part of ``docs``, order of the five filters and step in it.

    The filters are those of ``failed_filters`` and E: the text is that of a
    document with a smaller id.  Counts: ``kept`` after the step, ``removed``
    by it, ``redundant`` (it would fail them, but they are gone already),
    ``unique_fails`` (no other filter fails them), ``good_lost`` and
    ``toxic_lost`` (removed, with label quality or toxic 1) and ``shapley``
    (what the step's filter removes, summed over all orders).

    Null texts count as empty and a null part as the empty string.  Documents
    without an id come after all others.  Of rows that repeat both id and text,
    one counts as the first.  An empty table gives no rows.
    """
    cells = mask_cells(docs, labels, id_col, text_col, part_col).groupBy("part").agg(
        F.collect_list(F.struct("mask", "good", "toxic", "n")).alias("cells"))
    nothing = F.array_repeat(F.struct(*(F.lit(0).cast("bigint").alias(c) for c in COUNTS)), len(FILTERS) * len(ORDERS))
    summed = F.aggregate("cells", nothing, lambda sums, cell: F.zip_with(
        sums, order_effects(cell), lambda a, b: F.struct(*((a[c] + b[c]).alias(c) for c in COUNTS))))
    steps = cells.select("part", F.posexplode(summed).alias("place", "counts")).select(
        "part", F.get(F.lit(ORDERS), F.floor(F.col("place") / len(FILTERS)).cast("int")).alias("filter_order"),
        (F.col("place") % len(FILTERS) + 1).alias("step"), "counts.*")
    of_filter = Window.partitionBy("part", F.substr("filter_order", F.col("step"), F.lit(1)))
    return steps.withColumn("shapley", F.sum("removed").over(of_filter))
