"""The filtering stages on made-up documents whose further columns have the names that operators use themselves."""

from __future__ import annotations

import pytest

from soundstar.llm import queries

LONG = " ".join(f"word{k}" for k in range(60))
PASSAGE = "what is the tallest mountain that can be seen from the harbour town"
# Made up for the test: no real credential.
SECRET = "password = Zx81kQp0aTt27yLm"
ROWS = [(1, LONG, "a"), (2, LONG, "b"), (3, f"{LONG} {PASSAGE}?", "a"), (4, f"note\n{SECRET}", "a"), (5, None, None), (5, None, None), (6, "", "b")]
CLASHING = ["_text_hash", "_row", "_spans", "_scan", "hits", "secrets", "others", "masked", "c0", "a.b"]


@pytest.fixture()
def docs(spark):
    schema = "doc_id long, text string, source string, " + ", ".join(f"`{c}` string" for c in CLASHING)
    return spark.createDataFrame([(*row, *(f"{c}{row[0]}" for c in CLASHING)) for row in ROWS], schema)


@pytest.fixture()
def folder(spark, tmp_root):
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{tmp_root}/benchmark.parquet")
    return tmp_root


@pytest.mark.parametrize("stage, ids", [("drop_near_duplicates", [1, 3, 4, 5]), ("drop_benchmark_leaks", [1, 2, 4, 5, 5, 6]),
                                        ("mask_secrets", [1, 2, 3, 4, 5, 5, 6])])
def test_stages_decide_on_texts_and_leave_other_columns(spark, docs, folder, stage, ids):
    kept = getattr(queries, stage)(spark, docs, folder)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert sorted(r["doc_id"] for r in rows) == ids
    texts = {i: text for i, text, _ in ROWS}
    for r in rows:
        assert all(r[c] == f"{c}{r['doc_id']}" for c in CLASHING)
        if stage == "mask_secrets" and r["doc_id"] == 4:
            assert r["text"].startswith("note\n") and "Zx81" not in r["text"]
        else:
            assert r["text"] == texts[r["doc_id"]]
    assert getattr(queries, stage)(spark, docs.limit(0), folder).count() == 0


def test_masked_texts_are_counted_anew(spark, docs, folder):
    from pyspark.sql import functions as F

    counted = queries.mask_secrets(spark, docs.withColumn("n_chars", F.length("text")), folder)
    assert counted.where("n_chars != length(text)").count() == 0 and counted.where("n_chars IS NULL").count() == 2
