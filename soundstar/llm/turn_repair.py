"""Repair the structure of conversations with the cheapest edits.

A sound conversation is ``(system? (user assistant)+)?``, judged by the first
letters of the roles.  Each turn becomes one symbol for its role and fault, so
a conversation is a short text and many conversations share their parts.
Frequent pairs of symbols are replaced by rules, again and again.  What the best
edits of a part cost depends only on the state of the pattern before and after
it: a small matrix.  Each rule's matrix is the min-plus product of its two
halves and is computed once.  A conversation's edits are the product of the few
symbols it is left with.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from soundstar.llm.storage import materialized
from soundstar.operators.keys import ranged_keys

#: Symbols by first letter of the role (system, user, assistant, other): sound, cut short, to be deleted.
SOUND, CUT_SHORT, USELESS = "suao", "SUAO", "0123"
LEGAL_PAIRS = ("su", "ua", "au")
SPACES = " \t\n\v\f\r"
#: The pattern's states: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {"s": [(START, SYSTEM)], "u": [(START, USER), (SYSTEM, USER), (ASSISTANT, USER)], "a": [(USER, ASSISTANT)]}
KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2
FIRST_RULE = 0xE000  # rules are named by private-use characters

# An edit script is a rope: a string or a pair of ropes, so that rules share their halves' scripts.


def script_text(rope) -> str:
    parts, open_ends = [], [rope]
    while open_ends:
        part = open_ends.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            open_ends += (part[1], part[0])
    return "".join(parts)


def cheaper(a, b):
    """The cheaper of two (cost, script), or the one with the smaller script text; None is no way at all."""
    if a is None or b is None:
        return a or b
    if a[0] != b[0]:
        return min(a, b, key=lambda way: way[0])
    return min(a, b, key=lambda way: script_text(way[1]))


def after(left, right):
    """The min-plus product: the best edits of one part followed by another, by state before and after.

    Scripts of one cost never start with each other, as only a costly insert
    makes a script longer.  So the least text of both halves gives the least whole.
    """
    product = [[None] * 4 for _ in range(4)]
    for i in range(4):
        for k in range(4):
            for j in range(4):
                if left[i][k] and right[k][j]:
                    way = left[i][k][0] + right[k][j][0], (left[i][k][1], right[k][j][1])
                    product[i][j] = cheaper(product[i][j], way)
    return product


def ways(edits) -> list[list]:
    matrix = [[None] * 4 for _ in range(4)]
    for i, j, cost, script in edits:
        matrix[i][j] = cheaper(matrix[i][j], (cost, script))
    return matrix


def insertions() -> list[list]:
    """Empty turns that may be put in at any place."""
    none = ways((i, i, 0, "") for i in range(4))
    one = ways([*((i, i, 0, "") for i in range(4)), *((i, j, INSERT, "I") for c in "ua" for i, j in STEPS[c])])
    return after(after(none, one), one)


def turn_matrix(symbol: str) -> list[list]:
    """Ways to edit one turn, with insertions before it."""
    edits = [(i, i, DELETE, "D") for i in range(4)]
    if symbol not in USELESS:
        cut = symbol in CUT_SHORT
        edits += [(i, j, KEEP + cut, "K") for i, j in STEPS.get(symbol.lower(), ())]
        edits += [(i, j, REROLE + cut, "R") for c in "ua" for i, j in STEPS[c]]
    return after(insertions(), ways(edits))


def neighbouring(symbols: Column) -> Column:
    """All pairs of neighbouring characters of a text."""
    each = F.split(symbols, "")
    pairs = F.zip_with(each, F.slice(each, 2, F.greatest(F.size(each), F.lit(1))), lambda a, b: F.concat(a, b))
    return F.filter(pairs, lambda p: p.isNotNull())


def replaced(symbols: Column, rules: list[str]) -> Column:
    """``symbols`` with the pair of each rule replaced by the rule's name, in order."""
    for k, pair in enumerate(rules):
        symbols = F.replace(symbols, F.lit(pair), F.lit(chr(FIRST_RULE + k)))
    return symbols


def learn_rules(parts: DataFrame, rounds: int = 12, rules_a_round: int = 16) -> list[str]:
    """The pairs of symbols worth a rule, in order of replacement.

    ``parts`` holds texts ``symbols`` and how often each occurs, ``n``.  Every
    round takes the most frequent pairs that share no symbol, counted over all
    rows.  Rules only save work: any rules lead to the same edits.
    """
    rules: list[str] = []
    for _ in range(rounds):
        frequent = (parts.select("n", F.explode(neighbouring(replaced(F.col("symbols"), rules))).alias("pair"))
                    .groupBy("pair").agg(F.sum("n").alias("n")).where("n > 1")
                    .orderBy(F.desc("n"), "pair").limit(4 * rules_a_round).collect())
        taken: list[str] = []
        for row in frequent:
            if len(taken) < rules_a_round and set("".join(taken)).isdisjoint(row["pair"]):
                taken.append(row["pair"])
        if not taken:
            break
        rules += taken
    return rules


def cheapest_edits(rules: list[str]):
    """Column function: cost and script of the best edits, from a conversation's symbols after ``replaced``."""
    matrices = {symbol: turn_matrix(symbol) for symbol in SOUND + CUT_SHORT + USELESS}
    for k, (left, right) in enumerate(rules):
        matrices[chr(FIRST_RULE + k)] = after(matrices[left], matrices[right])

    @pandas_udf("cost bigint, audit string")
    def plan(conversations: pd.Series) -> pd.DataFrame:
        @lru_cache(maxsize=None)
        def best(symbols: str) -> tuple[int, str]:
            parts = [*(matrices[s] for s in symbols), insertions()]
            while len(parts) > 1:
                parts = [after(*parts[k:k + 2]) if k + 1 < len(parts) else parts[k] for k in range(0, len(parts), 2)]
            cost, script = cheaper(parts[0][START][START], parts[0][START][ASSISTANT])
            return cost, script_text(script)

        return pd.DataFrame([best(symbols) for symbols in conversations], columns=["cost", "audit"])

    return plan


def turns_left(script: str, symbols: str) -> list[dict]:
    """The turns that a script leaves: number of the source turn (none if inserted), and the role if it is new."""
    left, source, before = [], 0, ""
    for edit in script:
        if edit == "K":
            new, before = None, symbols[source].lower()
        elif edit != "D":
            new = "assistant" if before == "u" else "user"
            before = new[0]
        if edit != "D":
            left.append({"source": None if edit == "I" else source, "role": new})
        source += edit != "I"
    return left


def edited_turns():
    """Column function: ``turns_left`` of scripts and the symbols of their conversations."""

    @pandas_udf("array<struct<source: bigint, role: string>>")
    def edited(scripts: pd.Series, conversations: pd.Series) -> pd.Series:
        return pd.Series([turns_left(*pair) for pair in zip(scripts, conversations)], dtype=object)

    return edited


def in_order(place: str, text: str) -> Column:
    """Aggregate: the texts of a group joined in order of ``place``."""
    return F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(place, text))), lambda s: s[text]), "")


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """What is wrong in each conversation with the edits that repair it, and the repaired turns.

    Turns count in order of ``turn``, nulls first, then of role and text hash.
    A turn's fault is the first that applies: ``blank`` (white space only),
    ``duplicate`` (its role and text came before) or ``truncated`` (doesn't end
    in ``.``, ``!`` or ``?``).  Edits are K keep (cost 0), R give the role user or
    assistant (2), D delete (3; blank turns and duplicates must go) and I insert an
    empty user or assistant turn (2); a truncated turn that stays costs 1 more.

    The first table has a row per conversation: conv_id, gaps (turn numbers
    missing between the first and last), blank, duplicate, truncated, illegal
    (neighbours whose roles can't follow each other), cost and audit, the
    cheapest edits in order (of equal ones the first in ASCII order).  The second has
    conv_id, position, role and text.  Null roles and texts count as one space;
    rows without a conversation are left out, and an empty table gives empty ones.
    Per conversation only a character per turn is gathered, never its texts.
    """
    rows = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit(" ")).alias("role"), F.coalesce(text_col, F.lit(" ")).alias("text"))
    rows = rows.withColumn("hash", F.unhex(F.sha2("text", 256)))
    placed = ranged_keys(rows, "place", [F.col(c) for c in ("conv_id", "turn", "role", "hash")], key_type="bigint")

    first = placed.groupBy("conv_id", "role", "hash").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    end = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    fault = (F.when(F.col("end") == "", "blank").when(F.col("new").isNull(), "duplicate")
             .when(~F.col("end").isin(".", "!", "?"), "truncated").otherwise("none"))
    letters = F.when(F.col("fault") == "none", SOUND).when(F.col("fault") == "truncated", CUT_SHORT).otherwise(USELESS)
    kind = F.when(F.col("initial").isin("s", "u", "a"), F.instr(F.lit(SOUND), F.col("initial"))).otherwise(len(SOUND))
    judged = materialized(
        placed.select("place", "conv_id", "turn", F.substring("role", 1, 1).alias("initial"), end.alias("end"))
        .join(first, "place", "left").withColumn("fault", fault)
        .select("place", "conv_id", "turn", "fault", F.substr(letters, kind, F.lit(1)).alias("symbol")), "turns")

    # A long conversation is put together from pieces, so its turns aren't sorted in one task.
    symbols = (judged.groupBy("conv_id", F.floor(F.col("place") / 4096).alias("piece"))
               .agg(in_order("place", "symbol").alias("symbols"), F.min("place").alias("start"))
               .groupBy("conv_id").agg(in_order("piece", "symbols").alias("symbols"), F.min("start").alias("start")))
    faults = judged.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")))
    conversations = materialized(symbols.join(faults, "conv_id"), "conversations")

    rules = learn_rules(conversations.groupBy("symbols").agg(F.count("*").alias("n")))
    roles = F.translate(F.lower("symbols"), USELESS, SOUND)
    illegal = F.size(F.filter(neighbouring(roles), lambda p: ~p.isin(*LEGAL_PAIRS))).cast("bigint")
    planned = materialized(
        conversations.withColumn("edits", cheapest_edits(rules)(replaced(F.col("symbols"), rules)))
        .select("conv_id", "gaps", "blank", "duplicate", "truncated", illegal.alias("illegal"), "edits.*", "symbols", "start"),
        "repairs")

    edited = planned.select("conv_id", "start", F.posexplode(edited_turns()("audit", "symbols")).alias("position", "to"))
    kept = (edited.where("to.source IS NOT NULL").withColumn("place", F.col("start") + F.col("to.source"))
            .join(placed.select("place", "role", "text"), "place")
            .select("conv_id", "position", F.coalesce("to.role", "role").alias("role"), "text"))
    inserted = edited.where("to.source IS NULL").select("conv_id", "position", "to.role", F.lit("").alias("text"))
    return planned.drop("symbols", "start"), kept.unionByName(inserted)


def conversation_hashes(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` turns, joined by newlines, in order of ``position``.

    Turns are streamed, so a conversation of any length needs the memory of one batch.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, state = None, None
        for batch in batches:
            done = []
            for conv, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
                if state is not None and conv == now:
                    state.update(b"\n")
                else:
                    if state is not None:
                        done.append((now, state.hexdigest()))
                    now, state = conv, hashlib.sha256()
                state.update(f"{role}:{text}".encode())
            yield pd.DataFrame(done, columns=["conv_id", "sha256"])
        if state is not None:
            yield pd.DataFrame([(now, state.hexdigest())], columns=["conv_id", "sha256"])

    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "role", "text")
            .mapInPandas(digest, "conv_id bigint, sha256 string"))
