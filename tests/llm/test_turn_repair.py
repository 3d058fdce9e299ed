"""Conversation repairs against a plain search over all edits."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from functools import lru_cache

from soundstar.llm import queries, turn_repair

AFTER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}
SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(turns: list[tuple[str, str]], faults: list[str]) -> tuple[int, str, tuple[str, ...]]:
    """Cost, edits and repaired turns of the best repair, by trying every edit at every turn."""

    @lru_cache(maxsize=None)
    def best(k: int, state: str, inserts: int = 0):
        found = []

        def add(cost: int, edit: str, state: str | None, out: tuple[str, ...], step: int = 1, inserts: int = 0) -> None:
            if state is not None and (rest := best(k + step, state, inserts)):
                found.append((cost + rest[0], edit + rest[1], out + rest[2]))

        if k == len(turns):
            if state in ("", "a"):
                found.append((0, "", ()))
        else:
            role, text = turns[k]
            cut = faults[k] == "truncated"
            add(3, "D", state, ())
            if faults[k] not in ("blank", "duplicate"):
                add(cut, "K", AFTER.get((state, role[:1])), (f"{role}:{text}",))
                for new in ("user", "assistant"):
                    add(2 + cut, "R", AFTER.get((state, new[0])), (f"{new}:{text}",))
        if inserts < 2:
            for new in ("user", "assistant"):
                add(2, "I", AFTER.get((state, new[0])), (f"{new}:",), 0, inserts + 1)
        return min(found, default=None)

    return best(0, "")


def expected(turns: list[tuple[int | None, str, str]]) -> tuple:
    faults, seen = [], set()
    for _, role, text in turns:
        end = text.strip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    numbers = {t for t, _, _ in turns if t is not None}
    cost, audit, left = cheapest([t[1:] for t in turns], faults)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(left).encode()).hexdigest())


def reports(spark, rows: list[tuple]) -> dict[int, tuple]:
    turns = spark.createDataFrame(rows, SCHEMA)
    return {r[0]: tuple(r)[1:] for r in queries.conversation_repairs(turns, turns).collect()}


def test_random_conversations_equal_a_plain_search(spark):
    """The turns are made up: roles and texts are drawn at random, many of them faulty."""
    rng = random.Random(1)
    rows, n = [], 0
    for conv in range(150):
        for turn in range(rng.randrange(1, 9)):
            n += 1
            text = rng.choice([f"said {n}.", f"asked {n}?", f"cut {n}", " \n", "again.", f"wide {n}. "])
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""])
            rows.append((conv, turn * rng.choice([1, 1, 2]) + 10 * turn, role, text))
    convs = defaultdict(list)
    for conv, *turn in sorted(rows, key=lambda r: r[:2]):
        convs[conv].append(tuple(turn))
    assert reports(spark, rows) == {conv: expected(turns) for conv, turns in convs.items()}


def test_nulls_repeats_and_a_long_conversation(spark):
    """Made-up turns; the long conversation spans several of the pieces that are put together."""
    long = [(7, k, "user" if k % 2 == 0 else "assistant", f"turn {k}.") for k in range(9000) if k != 5001]
    rows = [(1, None, "user", "first."), (1, 0, "assistant", None), (1, 0, "assistant", "ok."), (1, 0, "assistant", "ok."),
            (2, None, None, None), (None, 1, "user", "nobody's."), *long]
    got = reports(spark, rows)
    assert got[1][:-1] == (0, 1, 1, 0, 2, 6, "KDKD")
    assert got[2][:-1] == (0, 1, 0, 0, 0, 3, "D")
    assert got[7][:-1] == (1, 0, 0, 0, 1, 2, "K" * 5001 + "I" + "K" * 3998)
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    empty = spark.createDataFrame([], SCHEMA)
    assert tuple(queries.conversation_repairs(empty, spark.createDataFrame([(4,)], "conv_id long")).first()) == (4, *nothing)


def test_rules_do_not_change_the_edits(spark):
    texts = spark.createDataFrame([("uauauaua", 5), ("suaua2uaUa", 3), ("oouSaasu", 1), ("", 1)], "symbols string, n long")
    rules = turn_repair.learn_rules(texts)
    assert len(rules) > 2

    def edits(rules):
        symbols = turn_repair.replaced(texts["symbols"], rules)
        return [tuple(r) for r in texts.select("symbols", turn_repair.cheapest_edits(rules)(symbols).alias("e"))
                .select("symbols", "e.*").orderBy("symbols").collect()]

    assert edits(rules) == edits([])
