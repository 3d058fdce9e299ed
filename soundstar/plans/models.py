"""Behavioural scores per user: churn risk and upgrade propensity.

Features are per-user aggregates of the log (counts per page, plays,
sessions, active days, paid share, tenure) over a window of one length for
everyone, so no score can come from how long a user was observed.  A logistic
regression from ``pyspark.ml`` learns from the first third of the log's time
which users have the outcome later.  It then scores every user by the window
before the outcome or, without one, before the end of the log.  Training and
scoring are distributed, and class weights balance the rare positive class.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soundstar.plans.log_reports import has_user, level_run_starts
from soundstar.sources import tables

# Pages whose visit counts (per event) describe behaviour.
PAGES = ["Like", "Dislike", "Add to Playlist", "Follow Friend", "Advert", "Error", "Help",
         "Settings", "Logout", "Home", "Upgrade", "Downgrade"]
DAY_MS = 86_400_000


def _page_col(page: str) -> str:
    return "n_" + page.lower().replace(" ", "_")


def log_period(log: DataFrame) -> tuple[int, int]:
    """First and last ``ts`` of the log's users; zeros for a log without any."""
    first, last = log.where(has_user()).agg(F.min("ts"), F.max("ts")).first()
    return first or 0, last or 0


def user_features(log: DataFrame, users: DataFrame, end: Column, length: int) -> DataFrame:
    """``users`` with behaviour features from their rows in the ``length`` ms before ``end``.

    Users without rows in that window have zeros.
    """
    windows = users.withColumn("_end", end)
    rows = log.join(windows.select("userId", "_end"), "userId").where(
        (F.col("ts") < F.col("_end")) & (F.col("ts") >= F.col("_end") - length))
    play = F.col("page") == "NextSong"
    aggs: list[Column] = [
        F.count(F.lit(1)).alias("events"),
        F.count_if(play).alias("plays"),
        F.countDistinct("sessionId").alias("sessions"),
        F.countDistinct(F.floor(F.col("ts") / DAY_MS)).alias("active_days"),
        F.count_if(play & (F.col("level") == "paid")).alias("paid_plays"),
        F.avg(F.when(play, F.col("length"))).alias("avg_length"),
        F.max(F.col("_end") - F.col("registration")).alias("tenure"),
        F.max(F.when(F.col("gender") == "M", 1).otherwise(0)).alias("male"),
    ] + [F.count_if(F.col("page") == p).alias(_page_col(p)) for p in PAGES]
    values = {
        **{c: F.col(c) for c in ["events", "plays", "sessions", "active_days", "avg_length", "male"]},
        "paid_share": F.col("paid_plays") / F.greatest("plays", F.lit(1)),
        "tenure_days": F.col("tenure") / DAY_MS,
        "plays_per_session": F.col("plays") / F.greatest("sessions", F.lit(1)),
        **{_page_col(p) + "_rate": F.col(_page_col(p)) / F.greatest("plays", F.lit(1)) for p in PAGES}}
    found = rows.groupBy("userId").agg(*aggs).select("userId", *(v.cast("double").alias(c) for c, v in values.items()))
    return users.join(found, "userId", "left").fillna(0.0, FEATURES)


FEATURES = (["events", "plays", "sessions", "active_days", "paid_share", "avg_length",
             "tenure_days", "plays_per_session", "male"] + [_page_col(p) + "_rate" for p in PAGES])


def labelled(features: DataFrame, label: str) -> DataFrame:
    """Add the numeric label and class weights that balance the two classes."""
    stats = features.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label).cast("int")).alias("pos")).first()
    n, pos = stats["n"], stats["pos"] or 0
    w_pos = n / (2.0 * pos) if pos else 1.0
    w_neg = n / (2.0 * (n - pos)) if n > pos else 1.0
    return features.withColumn("_label", F.col(label).cast("double")).withColumn(
        "_w", F.when(F.col(label), w_pos).otherwise(w_neg))


def fit_model(features: DataFrame, label: str) -> PipelineModel:
    """Fit the scaler and class-weighted logistic regression on ``label``."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_x", labelCol="_label", weightCol="_w", maxIter=200,
                           regParam=0.01, elasticNetParam=0.0),
    ]).fit(labelled(features, label))


def apply_model(model: PipelineModel, features: DataFrame, score: str) -> DataFrame:
    """Add ``score``, the model's probability of the positive class.

    The fitted numbers become a plain column expression, which needs no vectors and no functions outside Spark SQL.
    """
    _, scaler, regression = model.stages
    terms = [(F.col(c) - float(mean)) * float(weight / std)
             for c, mean, std, weight in zip(FEATURES, scaler.mean, scaler.std, regression.coefficients) if std > 0]
    return features.withColumn(score, 1 / (1 + F.exp(-sum(terms, F.lit(float(regression.intercept))))))


def training_features(behaviour: DataFrame, users: DataFrame, label: str, period: tuple[int, int]) -> DataFrame:
    """Users active in the first third of the period, with that third's features and whether the outcome came later.

    ``users`` has userId and ``outcome_ts``; users with an earlier outcome are left out.
    """
    length = (period[1] - period[0]) // 3
    cut = period[0] + length
    open_users = users.where(F.col("outcome_ts").isNull() | (F.col("outcome_ts") >= cut))
    return (user_features(behaviour, open_users, F.lit(cut), length).where(F.col("events") > 0)
            .withColumn(label, F.col("outcome_ts").isNotNull()))


def outcome_scores(behaviour: DataFrame, users: DataFrame, label: str, score: str, period: tuple[int, int]) -> DataFrame:
    """``users`` with current features, ``label`` and ``score``; a constant score when one class is missing."""
    train = training_features(behaviour, users, label, period).persist()
    seen = {row[label]: row["count"] for row in train.groupBy(label).count().collect()}
    now = user_features(behaviour, users, F.coalesce("outcome_ts", F.lit(period[1] + 1)), (period[1] - period[0]) // 3
                        ).withColumn(label, F.col("outcome_ts").isNotNull())
    scored = (apply_model(fit_model(train, label), now, score) if len(seen) == 2
              else now.withColumn(score, F.lit(float(True in seen))))
    train.unpersist()
    return scored


def churn_inputs(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Behaviour rows without the cancellation pages, and users with their level and cancellation time."""
    cancelled = F.min(F.when(F.col("page") == "Cancellation Confirmation", F.col("ts")))
    users = log.where(has_user()).groupBy("userId").agg(
        cancelled.alias("outcome_ts"), F.max_by("level", "ts").alias("last_level"))
    return log.where(~F.col("page").isin("Cancel", "Cancellation Confirmation")), users


def churn_scores(log: DataFrame) -> DataFrame:
    """Churn risk per user, trained on users who reached the cancellation confirmation."""
    scored = outcome_scores(*churn_inputs(log), "churned", "churn_score", log_period(log))
    return scored.select(F.col("userId").alias("user_id"), F.col("last_level").alias("level"),
                         "churned", "churn_score", "plays", "active_days")


def upgrade_scores(log: DataFrame) -> DataFrame:
    """Propensity of free users to move to paid, trained on users who upgraded.

    Features come from free-level rows; the upgrade pages themselves are left out.
    """
    upgrades = (level_run_starts(log).where((F.col("level") == "paid") & (F.col("prev.level") == "free"))
                .groupBy("userId").agg(F.min("ts").alias("outcome_ts")))
    users = (log.where(has_user()).groupBy("userId")
             .agg(F.max_by("level", "ts").alias("current_level"), F.count_if(F.col("level") == "free").alias("free_rows"))
             .where("free_rows > 0").join(upgrades, "userId", "left"))
    free_rows = log.where((F.col("level") == "free") & (F.col("page") != "Submit Upgrade"))
    scored = outcome_scores(free_rows, users, "upgraded", "upgrade_score", log_period(log))
    return scored.select(F.col("userId").alias("user_id"), "upgraded", "upgrade_score",
                         (F.col("current_level") == "free").alias("currently_free"), "plays")


def churn_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Churn risk score for every user of the log."""
    return churn_scores(tables.listen_log(spark, folder))


def upgrade_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Upgrade propensity for every user who played at the free level."""
    return upgrade_scores(tables.listen_log(spark, folder))
