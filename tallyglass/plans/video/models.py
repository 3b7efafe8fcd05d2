"""View and sentiment classifiers, trained on videos posted before a cutoff date."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.dates import start_of_day_literal
from tallyglass.functions.numbers import or_zero
from tallyglass.operators.classification import fit_text_classifier
from tallyglass.operators.percentiles import percentile
from tallyglass.operators.skew import Lookup
from tallyglass.plans.video.metrics import (
    HIGH_PERCENTILE,
    LENGTH_CATEGORY,
    VIEWS,
    length_category,
)
from tallyglass.session import cut_lineage
from tallyglass.sources.tables import stage

TRAINING_END = date(2023, 10, 1)
SENTIMENTS = ("neutral", "positive", "negative")
PREDICTION_COLUMN = "predicted_sentiment"

POSTING_ATTRIBUTES = ("content_type", "verified_status", LENGTH_CATEGORY)
# Prior weight, in videos, for smoothing a creator's top-quartile rate towards the base rate.
CREATOR_PRIOR_VIDEOS = 10


def predict_high_views(
    videos: DataFrame, training_end: date = TRAINING_END
) -> DataFrame:
    """Return each holdout video's label and probability of exceeding the training set's p75 views.

    The model is a logistic regression on features known at posting time: content type,
    verification status, length category and the creator's history before ``training_end``.
    """
    is_before_cutoff = (F.col("posted_at") < start_of_day_literal(training_end)).alias(
        "is_earlier"
    )
    valid = videos.dropna(subset=["posted_at"]).withColumn(
        LENGTH_CATEGORY, length_category()
    )
    deduped = stage(
        valid.select(
            "video_id", "creator_id", *POSTING_ATTRIBUTES, VIEWS, is_before_cutoff
        ).distinct()
    )
    threshold = percentile(deduped.filter("is_earlier"), VIEWS, HIGH_PERCENTILE)
    labelled = deduped.withColumn("high_views", F.col(VIEWS) > threshold)
    holdout = labelled.filter(~F.col("is_earlier"))
    if threshold is None:
        predictions = holdout.withColumn("probability", F.lit(1 - HIGH_PERCENTILE))
    else:
        predictions = _with_probability(
            holdout, labelled.filter("is_earlier").dropna(subset=[VIEWS])
        )
    return predictions.select("video_id", "high_views", "probability")


def classify_sentiment(
    videos: DataFrame, training_end: date = TRAINING_END
) -> DataFrame:
    """Train on labelled captions before ``training_end`` and classify all other distinct videos.

    The model is naive Bayes over caption tokens. With no training data it predicts 'neutral'.
    """
    is_before_cutoff = F.col("posted_at") < start_of_day_literal(training_end)
    is_training = (is_before_cutoff & F.col("sentiment").isin(*SENTIMENTS)).eqNullSafe(
        True
    )
    columns = ["video_id", "caption", "sentiment"]
    train_df = videos.filter(is_training).select(columns)
    return (
        fit_text_classifier(train_df, "video_id", "caption", "sentiment", SENTIMENTS)
        .predict(
            videos.filter(~is_training).select(columns),
            "video_id",
            "caption",
            PREDICTION_COLUMN,
        )
        .fillna("neutral", [PREDICTION_COLUMN])
    )


def _with_probability(videos: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add the predicted probability of ``high_views`` from a model fit only on ``train_df``."""
    label = F.col("high_views").cast("int")
    positives = F.col("hits")
    total = F.col("posted")
    creator_aggs = F.sum(label).alias("hits"), F.count("*").alias("posted")
    creator_stats = Lookup.of(
        train_df.groupBy("creator_id").agg(*creator_aggs), ["creator_id"]
    )
    feature_columns = [*POSTING_ATTRIBUTES, "creator_odds"]
    # Collapse identical examples into weighted rows so solver cost does not grow with video count.
    weighted_examples = cut_lineage(
        creator_stats.join_to(train_df, "left")
        .withColumn("creator_odds", _creator_log_odds(positives - label, total - 1))
        .groupBy(*feature_columns, label.alias("label"))
        .count()
    )
    stages = [
        FeatureHasher(
            inputCols=feature_columns, outputCol="features", numFeatures=1024
        ),
        LogisticRegression(
            weightCol="count", regParam=0.001, tol=1e-4, family="binomial"
        ),
    ]
    features = creator_stats.join_to(videos, "left")
    features = features.withColumn("creator_odds", _creator_log_odds(positives, total))
    predictions = Pipeline(stages=stages).fit(weighted_examples).transform(features)
    return predictions.withColumn(
        "probability", vector_to_array(F.col("probability"))[1]
    )


def _creator_log_odds(positives: Column, total: Column) -> Column:
    """Return a creator's smoothed log-odds of high views. Training uses leave-one-out counts."""
    prior_positives = CREATOR_PRIOR_VIDEOS * (1 - HIGH_PERCENTILE)
    rate = (or_zero(positives) + prior_positives) / (
        or_zero(total) + CREATOR_PRIOR_VIDEOS
    )
    return F.floor(20 * F.log(rate / (1 - rate))) / 20
