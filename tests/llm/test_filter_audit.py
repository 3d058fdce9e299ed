"""Filter interactions against applying the filters to every document in every order."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from soundstar.llm.filter_audit import filter_interactions

DOCS = "doc_id long, lang string, text string, part string, good boolean"
LABELS = "doc_id long, quality int, toxic int"


def failing(text: str, earlier: set[str]) -> str:
    words = re.findall(r"[^ \t-\r]+", text)
    fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
             "E": text in earlier}
    return "".join(f for f, fail in fails.items() if fail)


def test_equals_applying_every_order(spark):
    rng = random.Random(2)
    words = [f"w{k}" for k in range(150)]

    def text():
        kind = rng.randrange(5)
        body = " ".join(rng.sample(words, rng.choice([20, 100, 140])) * (1 + (kind == 1)))
        return {2: body.upper(), 3: body + " |", 4: "the same text"}.get(kind, body)

    docs = [(k, rng.choice(["en", "de", None]), text(), "x", True) for k in range(300)] + [
        (300, "en", None, "x", True), (301, "en", "", "x", True), (302, "fr", "\n", "x", True)]
    labels = [(k, rng.randrange(2), rng.choice([0, 1, None])) for k in range(0, 320, 2)] + [(0, 1, 1)]
    known = {i: (q == 1, t == 1) for i, q, t in labels[:-1]} | {0: (True, True)}
    seen: set[str] = set()
    expected, of_filter = Counter(), Counter()
    parts = {lang or "" for _, lang, *_ in docs}
    for doc_id, lang, body, *_ in docs:
        fails = failing(body or "", seen)
        seen.add(body or "")
        good, toxic = known.get(doc_id, (False, False))
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, f in enumerate(order, 1):
                key, hit = (lang or "", order, step), f in fails
                removed = hit and not gone
                for name, count in {"kept": not gone and not hit, "removed": removed, "redundant": hit and gone,
                                    "unique_fails": fails == f, "good_lost": removed and good,
                                    "toxic_lost": removed and toxic}.items():
                    expected[*key, name] += count
                of_filter[lang or "", f] += removed
                gone |= hit
    got = filter_interactions(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    assert len(got) == 600 * len(parts)
    for r in got:
        key = r["part"], r["filter_order"], r["step"]
        assert all(r[name] == expected[*key, name] for name in r.asDict() if (*key, name) in expected)
        assert r["shapley"] == of_filter[r["part"], r["filter_order"][r["step"] - 1]]


def test_empty_tables(spark):
    docs, labels = spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)
    assert filter_interactions(docs, labels).count() == 0
    one = filter_interactions(spark.createDataFrame([(1, "en", "one", "x", True)], DOCS), labels)
    assert one.where("removed = 1 AND step = 1").count() == 24 and one.count() == 600
