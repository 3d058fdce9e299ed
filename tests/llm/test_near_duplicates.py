"""Near-duplicate texts and vectors against brute force over all pairs."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from soundstar.llm import simhash, vectors
from soundstar.llm.components import connected_components


def smallest_reachable(n, linked):
    """Component of each of ``n`` places, by repeated passes over all pairs."""
    root = list(range(n))
    changed = True
    while changed:
        changed = False
        for i in range(n):
            for j in range(n):
                if linked(i, j) and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_components_of_a_chain_a_star_and_loops(spark):
    pairs = [(k, k + 1) for k in range(1, 60)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 200), (None, 5)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()))
    assert got == {**{k: 1 for k in range(1, 61)}, **{k: 100 for k in range(100, 130)}, 200: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_the_driver_holds_no_table_of_links_or_fingerprints(spark):
    links = spark.range(50).selectExpr("id AS a", "id + 1 AS b")
    prints = spark.range(50).selectExpr("id", "id * 3 AS fp")
    for df in (connected_components(links), simhash.near_duplicate_components(prints)):
        assert df.count() == len(df.collect()) > 0
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_count_vectors_bound_the_differing_bits(spark):
    rng = random.Random(3)
    rows = [(rng.getrandbits(64) - 2**63, rng.getrandbits(64) - 2**63) for _ in range(200)] + [(-1, 0), (0, 0)]
    counts = lambda x: [bin((x >> s) & 3).count("1") for s in range(0, 64, 2)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = df.select("a", "b", simhash.manhattan(*(simhash.segment_counts(F.col(c)) for c in "ab")).alias("d")).collect()
    for a, b, d in got:
        assert d == sum(abs(x - y) for x, y in zip(counts(a), counts(b))) <= bin((a ^ b) % 2**64).count("1")


def test_fingerprint_components_equal_brute_force(spark):
    rng = random.Random(5)
    seeds = [rng.getrandbits(64) for _ in range(30)]
    prints = sorted({s ^ sum(1 << k for k in rng.sample(range(64), rng.randrange(6))) for s in seeds for _ in range(12)})
    rows = [(k, x - 2**64 if x >= 2**63 else x) for k, x in enumerate(prints)]
    got = simhash.near_duplicate_components(spark.createDataFrame(rows, "id long, fp long"))
    expected = smallest_reachable(len(prints), lambda i, j: bin(prints[i] ^ prints[j]).count("1") <= 4)
    assert {r["fp"]: r["component_id"] for r in got.collect()} == {fp: expected[k] for k, fp in rows}


def test_near_duplicate_documents_with_odd_rows(spark):
    text = " ".join(f"word{k}" for k in range(300))
    rows = [(5, text, "x"), (3, text + " more", "x"), (3, text + " more", "x"), (9, None, "x"), (8, " \n", "x"),
            (None, text.upper(), "x"), (4, "one TWO", None), (2, "one two", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    got = [tuple(r) for r in simhash.simhash_components(docs).collect()]
    assert len(got) == len(rows)
    assert sorted(c for i, _, c in got if i in (3, 5, None)) == [3, 3, 3, 3]
    assert {(i, f, c) for i, f, c in got if i in (8, 9)} == {(8, "0" * 16, 8), (9, "0" * 16, 8)}
    assert {c for i, _, c in got if i in (2, 4)} == {2}
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 8]
    assert simhash.keep_one_per_group(docs.limit(0)).count() == 0


def test_one_row_stays_where_texts_share_id_and_fingerprint(spark):
    """Upper case and spacing leave a fingerprint as it is, so these texts differ and share one."""
    text = " ".join(f"word{k}" for k in range(50))
    rows = [(1, text), (1, text.upper()), (1, text.upper()), (2, text), (None, text), (7, "alone"), (None, "no id"), (None, "no id")]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r["doc_id"] or 0, r["text"].lower()) for r in kept.collect()) == [(0, "no id"), (1, text), (7, "alone")]


def test_similar_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((12, 16))
    data = [(int(k), (centres[k % 12] + rng.standard_normal(16) * 0.07).tolist(), int(k % 2)) for k in range(240)]
    odd = [(500, None, 1), (501, [0.0] * 16, 1), (502, [float("nan")] * 16, 1), (503, data[0][1], None), (504, [], 1),
           (505, [1.0, None], 1), (0, data[0][1], 0), (None, [x * 3 for x in data[0][1]], 0), (506, [1.0, 2.0], 1)]
    df = spark.createDataFrame(data + odd, "vec_id long, embedding array<double>, label int")
    got = {}
    for r in vectors.similar_vectors(df, window=64, block=16).collect():
        got.setdefault(r["vec_id"], []).append((r["n_links"], r["component_id"], r["kept"]))
    usable = data + [odd[6], (10**6, odd[7][1], 0)]
    unit = np.array([v for _, v, _ in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & np.equal.outer([x[2] for x in usable], [x[2] for x in usable])
    root = smallest_reachable(len(usable), lambda i, j: near[i, j])
    for k in range(1, 240):
        assert got[k] == [(near[k].sum() - 1, root[k], root[k] == k)]
    assert got[0] == [(near[0].sum() - 1, 0, True)] * 2 and got[None] == [(near[-1].sum() - 1, 0, False)]
    assert all(got[k] == [(0, k, True)] for k in range(500, 507))
    assert vectors.similar_vectors(df.limit(0)).count() == 0


def test_copies_around_one_vector_stay_together_beyond_all_windows(spark):
    """Each copy is near the first vector only, and there are more copies than all windows reach."""
    rng = np.random.default_rng(4)
    centre = rng.standard_normal(384)
    centre /= np.linalg.norm(centre)
    noise = rng.standard_normal((600, 384))
    noise -= np.outer(noise @ centre, centre)
    copies = 0.985 * centre + np.sqrt(1 - 0.985**2) * noise / np.linalg.norm(noise, axis=1, keepdims=True)
    rows = [(k, v.tolist(), 1) for k, v in enumerate([centre, *copies])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vectors.similar_vectors(df, window=16, block=64).collect()}
    assert got == {0: (600, 0), **{k: (1, 0) for k in range(1, 601)}}
