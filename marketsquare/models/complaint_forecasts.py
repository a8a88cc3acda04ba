"""Per-request prediction models. Each holds out the last three months for scoring and trains on earlier data."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketsquare.complaints.cleaning import (
    get_latest_exports,
    with_resolution_time,
    with_created_at,
)
from marketsquare.functions.calendar import day_of
from marketsquare.functions.text import is_missing
from marketsquare.models.linear import HELD_OUT_MONTHS
from marketsquare.models.naive_bayes import WordModel
from marketsquare.operators.frequency import count_by, sum_counts_by
from marketsquare.operators.joins import salted_join
from marketsquare.storage.scratch import checkpoint, materialize

SLOW_THRESHOLD_DAYS = 7


def _latest_day_and_cutoff(requests: DataFrame) -> tuple[Column, Column]:
    latest_day = F.lit(requests.agg(F.max("created_on")).first()[0]).cast("date")
    return latest_day, F.add_months(latest_day, -HELD_OUT_MONTHS)


def score_slow_requests(requests: DataFrame) -> DataFrame:
    """Predict ``p_slow``, the probability that a holdout request is not closed within a week, from intake features.

    ``requests`` holds current requests with ``closed_date`` and ``agency``. The final week is excluded because its
    outcomes are not yet known. Requests with identical features and label are aggregated into one weighted example.
    """
    created_on = day_of(F.col("created_at"))
    features = {
        "matter": F.lower(F.trim("complaint_type")),
        "office": F.col("agency"),
        "area": F.upper(F.trim("borough")),
        "weekend": F.weekday(created_on) >= 5,
    }
    is_slow = F.coalesce(F.col("hours") > 24 * SLOW_THRESHOLD_DAYS, F.lit(True))
    df = materialize(
        with_resolution_time(requests)
        .withColumns({**features, "created_on": created_on, "is_slow": is_slow})
        .select("request_id", "created_on", "is_slow", *features)
    )
    latest_day, cutoff = _latest_day_and_cutoff(df)
    holdout_df = df.filter(
        (F.col("created_on") > cutoff)
        & (F.col("created_on") < latest_day - SLOW_THRESHOLD_DAYS)
    )
    label = F.col("is_slow").cast("double").alias("label")
    train_df = checkpoint(
        count_by(df.filter(F.col("created_on") <= cutoff), *features, label)
    )

    label_counts = dict(sum_counts_by(train_df, "label").collect())
    if len(label_counts) < 2:
        return holdout_df.select(
            "request_id",
            "is_slow",
            F.lit(next(iter(label_counts), 0.5)).alias("p_slow"),
        )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=2**14
    )
    lr = LogisticRegression(
        weightCol="n",
        regParam=2 / sum(label_counts.values()),
        standardization=False,
        maxIter=25,
    )
    scored_df = lr.fit(hasher.transform(train_df)).transform(
        hasher.transform(holdout_df)
    )
    return scored_df.select(
        "request_id",
        "is_slow",
        vector_to_array(F.col("probability"))[1].alias("p_slow"),
    )


def predict_complaint_types(export_log: DataFrame) -> DataFrame:
    """Predict the complaint type of each holdout or unlabelled request from its ``details`` text, ignoring case."""
    requests = materialize(
        with_created_at(
            get_latest_exports(export_log, "created_date", "complaint_type", "details")
        )
        .filter(F.isnotnull("created_at") & ~is_missing(F.col("details")))
        .select(
            "request_id",
            day_of(F.col("created_at")).alias("created_on"),
            F.when(~is_missing(F.col("complaint_type")), F.col("complaint_type")).alias(
                "label"
            ),
            F.upper("details").alias("text"),
        )
    )
    _, cutoff = _latest_day_and_cutoff(requests)
    is_training = F.isnotnull("label") & (F.col("created_on") <= cutoff)
    model = WordModel.fit(requests.filter(is_training))
    inference_df = requests.filter(~is_training)
    scored_df = salted_join(
        inference_df, model.guess(inference_df), ["text"], "request_id", "left"
    )
    prediction = F.coalesce("guess", F.lit(model.usual_label))
    return scored_df.select(
        "request_id",
        F.col("label").alias("actual_type"),
        prediction.alias("predicted_type"),
    )
