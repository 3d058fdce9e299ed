"""Behaviour scores: held-out ranking quality and fuzzy matching on made-up rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from soundstar.plans import models
from soundstar.sources import tables


def _auc(pairs):
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_churn_model_ranks_held_out_users(spark, data_dir):
    log = tables.listen_log(spark, os.path.join(data_dir, "sf0.1"))
    behaviour, users = models.churn_inputs(log)
    feats = models.training_features(behaviour, users, "churned", models.log_period(log)).persist()
    fold = F.pmod(F.xxhash64("userId"), F.lit(3))
    pairs = []
    for k in range(3):  # every user is scored by a model that has not seen them
        model = models.fit_model(feats.where(fold != k), "churned")
        held = models.apply_model(model, feats.where(fold == k), "s")
        pairs += [(r["s"], r["churned"]) for r in held.select("s", "churned").collect()]
    assert any(y for _, y in pairs) and not all(y for _, y in pairs)
    assert _auc(pairs) > 0.6
    scored = models.churn_scores(log)
    assert scored.count() == users.count()
    assert scored.where((F.col("churn_score") < 0) | (F.col("churn_score") > 1)).count() == 0


def test_scores_are_the_models_probabilities_as_a_plain_expression(spark):
    # Made-up features; one of them never varies.
    feats = spark.range(60).select(
        (F.col("id") % 3 == 0).alias("left"),
        *(F.lit(2.0).alias(c) if k == 4 else (F.col("id") * (k + 3) % 17 / 5.0).alias(c) for k, c in enumerate(models.FEATURES)))
    model = models.fit_model(feats, "left")
    scored = models.apply_model(model, feats, "s")
    want = [r["probability"][1] for r in model.transform(feats).select("probability").collect()]
    assert [r["s"] for r in scored.collect()] == pytest.approx(want, abs=1e-9)
    assert "UDF" not in scored._jdf.queryExecution().optimizedPlan().toString()


def test_features_cover_one_window_for_everyone(spark):
    # Made-up listeners: one leaves on day 20, one stays to day 90, one is silent at the end.
    day = models.DAY_MS
    rows = [("a", d * day, "NextSong") for d in range(20)] + [("a", 20 * day, "Cancellation Confirmation")]
    rows += [("b", d * day, "NextSong") for d in range(91)] + [("c", 3 * day, "NextSong")]
    log = spark.createDataFrame(rows, "userId string, ts bigint, page string").selectExpr(
        "*", "1 AS sessionId", "'free' AS level", "200.0D AS length", "0L AS registration", "'F' AS gender")
    behaviour, users = models.churn_inputs(log)
    got = models.user_features(behaviour, users, F.coalesce("outcome_ts", F.lit(90 * day)), 10 * day)
    assert {r["userId"]: (r["plays"], r["active_days"]) for r in got.collect()} == {"a": (10, 10), "b": (10, 10), "c": (0, 0)}
    train = models.training_features(behaviour, users, "churned", models.log_period(log))
    assert {r["userId"]: r["churned"] for r in train.collect()} == {"b": False, "c": False}


def test_upgrade_scores_cover_free_users(spark, data_dir):
    log = tables.listen_log(spark, os.path.join(data_dir, "sf0.01"))
    out = models.upgrade_scores(log)
    free_users = log.where((F.col("level") == "free") & (F.col("userId") != "")).select("userId").distinct()
    assert out.count() == free_users.count()
    assert out.where(F.col("upgraded")).count() > 0
