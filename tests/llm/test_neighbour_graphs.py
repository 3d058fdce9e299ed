"""Graph search against all distances."""

from __future__ import annotations

import numpy as np

from soundstar.llm import neighbour_graphs

SCHEMA = "vec_id long, embedding array<float>"


def search(rows, queries, **options):
    index = neighbour_graphs.build_index(rows, **options).cache()
    found = {}
    for r in neighbour_graphs.nearest_neighbours(index, queries).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(found[r["query_id"]])
    return found


def test_recall_in_several_shards_with_large_groups_of_copies(spark):
    """A third of the rows are copies of one vector, another third lie close around one."""
    rng = np.random.default_rng(1)
    data = rng.standard_normal((3000, 24)).astype(np.float32)
    data[1::3] = data[1]
    data[2::3] = data[2] + rng.standard_normal((1000, 24)).astype(np.float32) * 0.01
    df = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(data)], SCHEMA)
    got = search(df, df.where("vec_id % 20 = 0"), shard_rows=800)
    wide, hits = data.astype(float), 0
    assert len(got) == 150
    for q, found in got.items():
        gaps = np.sqrt(((wide - wide[q]) ** 2).sum(1))
        gaps[q] = np.inf
        nearest = np.lexsort((np.arange(len(gaps)), gaps))[:10]
        hits += len({int(k) for k in nearest} & {k for k, _ in found})
        assert found == sorted(found, key=lambda f: (f[1], f[0])) and len(found) == 10
        assert np.allclose([s for _, s in found], [gaps[k] for k, _ in found], rtol=1e-12)
    assert hits >= 0.95 * 1500


def test_odd_vectors_ties_and_few_candidates(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 1.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]),
            (6, [None, 1.0]), (7, []), (8, [1.0, 2.0, 3.0]), (None, [1.0, 0.0]), (9, [2.0, 1.0]), (10, [float("inf"), 0.0])]
    df = spark.createDataFrame(rows, SCHEMA)
    got = search(df, df)
    assert got == {0: [(1, 2**0.5), (2, 2**0.5), (9, 2**0.5)], 1: [(2, 0.0), (0, 2**0.5), (9, 2.0)],
                   2: [(1, 0.0), (0, 2**0.5), (9, 2.0)], 9: [(0, 2**0.5), (1, 2.0), (2, 2.0)]}
    assert search(df.limit(0), df) == {} and search(df, df.limit(0)) == {}
