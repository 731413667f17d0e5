"""Propensity models for user lapse (churn) and subscription upgrades over a two-week horizon.

Two feature snapshots are built from the same daily aggregates: one at the cutoff for scoring, and
one two weeks earlier for training, so that training labels use only data from before the cutoff.
If the history is short, the training snapshot is taken at its median date instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.concurrency import run_concurrently
from playmart.functions.dates import day_of
from playmart.functions.events import ADVERT, CHECKOUT, PLANS, SUBSCRIBE, is_page
from playmart.models.evaluation import ModelOutput, area_under_roc, get_holdout_start
from playmart.operators.filters import filter_not_null
from playmart.storage.scratch import materialize

HORIZON_DAYS = 14
# Candidate L2 prior strengths. Their effect diminishes as the training set grows.
_PRIOR_STRENGTHS = (10, 100, 1000)

_LAPSE_FEATURES = (
    "idle_days",
    "days_of_7",
    "days_of_14",
    "days_of_28",
    "recent_events",
)
_UPGRADE_FEATURES = ("idle_days", "days_of_14", "plan_views", "checkouts", "adverts")


def lapse_scores(events: DataFrame) -> ModelOutput:
    """Return each user's probability of inactivity in the two-week holdout, with the true label."""
    scored_df = _fit_and_score(_build_user_features(events), _LAPSE_FEATURES, "lapsed")
    return ModelOutput(
        scored_df.select("user_id", "idle_days", "lapsed", "probability"),
        partial(area_under_roc, label="lapsed", scores=["probability", "idle_days"]),
    )


def upgrade_scores(events: DataFrame) -> ModelOutput:
    """Return each free user's probability of subscribing in the holdout, with the true label."""
    free_users_df = _build_user_features(events).filter("level = 'free'")
    scored_df = _fit_and_score(free_users_df, _UPGRADE_FEATURES, "subscribed")
    return ModelOutput(
        scored_df.select("user_id", "plan_views", "subscribed", "probability"),
        partial(
            area_under_roc, label="subscribed", scores=["probability", "plan_views"]
        ),
    )


def _build_user_features(events: DataFrame) -> DataFrame:
    """Build features and labels per user for the training and scoring snapshots."""
    daily_df = materialize(
        filter_not_null(events, "user_id", "ts")
        .groupBy("user_id", day_of("ts").alias("day"))
        .agg(
            F.count("*").alias("events"),
            F.count_distinct(F.when(is_page(PLANS), F.col("ts"))).alias("plan_views"),
            F.count_if(is_page(CHECKOUT)).alias("checkouts"),
            F.count_if(is_page(ADVERT)).alias("adverts"),
            F.count_if(is_page(SUBSCRIBE)).alias("subscriptions"),
            F.expr("max(if(level IS NULL, NULL, struct(ts, level))) AS latest"),
        )
    )
    cutoff = F.lit(get_holdout_start(daily_df, "day", HORIZON_DAYS))
    median_age = (
        daily_df.filter(F.col("day") < cutoff)
        .agg(F.median(F.datediff(cutoff, "day")))
        .first()[0]
    )
    lookback_days = min(HORIZON_DAYS, int(median_age or 1))
    age = F.datediff(cutoff, "day") - F.expr(f"if(is_training, {lookback_days}, 0)")
    sum_cols = ("plan_views", "checkouts", "adverts")
    return (
        daily_df.withColumn("is_training", F.explode(F.lit([True, False])))
        .withColumn("age", age)
        .filter((F.col("day") < cutoff) | ~F.col("is_training"))
        .groupBy("user_id", "is_training")
        .agg(
            F.expr("min(age) FILTER (WHERE age > 0) AS idle_days"),
            F.expr("(max(latest) FILTER (WHERE age > 0)).level AS level"),
            *[
                F.expr(f"count_if(age BETWEEN 1 AND {n}) AS days_of_{n}")
                for n in (7, 14, 28)
            ],
            F.expr("sum(if(age BETWEEN 1 AND 28, events, 0)) AS recent_events"),
            *[F.expr(f"sum(if(age > 0, {name}, 0)) AS {name}") for name in sum_cols],
            F.expr("count_if(age <= 0) = 0 AS lapsed"),
            F.expr("count_if(age <= 0 AND subscriptions > 0) > 0 AS subscribed"),
        )
        .filter("idle_days IS NOT NULL")
    )


def _fit_and_score(
    features_df: DataFrame, feature_cols: Sequence[str], label: str
) -> DataFrame:
    """Fit a logistic regression and return the scoring snapshot with a ``probability`` column."""
    log_features = {f"log_{name}": F.log1p(name) for name in feature_cols}
    features_df = materialize(
        features_df.withColumns({**log_features, "label": F.col(label).cast("double")})
    )
    train_df = features_df.filter("is_training")
    scoring_df = features_df.filter("NOT is_training")
    num_examples, num_positives = train_df.agg(F.count("*"), F.count_if(label)).first()
    if num_positives in (0, num_examples):
        # With fewer than two classes to train on, fall back to the Laplace-smoothed base rate.
        return scoring_df.withColumn(
            "probability", F.lit((num_positives + 1) / (num_examples + 2))
        )
    strength = _tune_prior_strength(train_df, list(log_features))
    return _fit_predict(
        train_df, scoring_df, list(log_features), strength / num_examples
    )


def _tune_prior_strength(train_df: DataFrame, feature_cols: list[str]) -> float:
    """Return the prior strength with the lowest Brier score on a one-third validation split."""
    is_validation = F.pmod(F.xxhash64("user_id"), F.lit(3)) == 0
    fit_df = train_df.filter(~is_validation)
    validation_df = train_df.filter(is_validation)
    num_examples, num_positives = fit_df.agg(
        F.count("*"), F.count_if(F.col("label") > 0)
    ).first()
    if num_positives in (0, num_examples):
        return max(_PRIOR_STRENGTHS)

    def compute_brier_score(strength: float) -> float:
        scored_df = _fit_predict(
            fit_df, validation_df, feature_cols, strength / num_examples
        )
        return (
            scored_df.agg(F.avg((F.col("probability") - F.col("label")) ** 2)).first()[
                0
            ]
            or 0
        )

    brier_scores = run_concurrently(
        train_df.sparkSession,
        *[partial(compute_brier_score, s) for s in _PRIOR_STRENGTHS],
    )
    return min(zip(brier_scores, _PRIOR_STRENGTHS))[1]


def _fit_predict(
    train_df: DataFrame,
    scoring_df: DataFrame,
    feature_cols: list[str],
    reg_param: float,
) -> DataFrame:
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        LogisticRegression(regParam=reg_param, family="binomial"),
    ]
    scored_df = Pipeline(stages=stages).fit(train_df).transform(scoring_df)
    return scored_df.withColumn("probability", vector_to_array(F.col("probability"))[1])
