"""Evaluate the complaint models against simple baselines on held-out months. Requests created here are synthetic."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketsquare.complaints.cleaning import current_requests
from marketsquare.complaints.inputs import read_counts
from marketsquare.definitions import build_sql
from marketsquare.functions.text import MISSING_MARKERS
from marketsquare.models import queries
from marketsquare.models.complaint_forecasts import (
    predict_complaint_types,
    score_slow_requests,
)
from marketsquare.models.volumes import forecast_volumes
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_service_request_row,
    make_df,
)


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def test_volume_forecast_error_is_within_tolerance_of_best_baseline(spark, sample_data):
    rows = connect_duckdb(sample_data).sql(build_sql("clean_rows")).df()
    counts = pd.crosstab(
        [rows.borough, rows.complaint_type], rows.created_at.dt.to_period("M")
    )
    counts = counts[counts.iloc[:, :-3].sum(axis=1) > 0]
    result = queries.request_volume_forecast(spark, sample_data).toPandas()
    result = result.pivot(index=["borough", "complaint_type"], columns="month_start")

    assert list(result.index) == list(counts.index) and (result.forecast >= 0).all(
        axis=None
    )
    history = counts.to_numpy()[:, :-3]
    actual = counts.to_numpy()[:, -3:]
    np.testing.assert_array_equal(result.actual, actual)
    baselines = (history[:, -12:-9], history.mean(axis=1, keepdims=True))
    assert ((result.forecast.to_numpy() - actual) ** 2).sum() <= 1.1 * min(
        ((b - actual) ** 2).sum() for b in baselines
    )


def test_held_out_months_do_not_leak_into_forecast(spark, awkward_data):
    counts_df = read_counts(
        spark, awkward_data, "borough", "complaint_type", "month_start"
    )
    inflated_df = counts_df.withColumn(
        "n", F.expr("IF(month_start >= '2024-10-01', n * 50, n)")
    )
    assert_same_rows(
        forecast_volumes(inflated_df).drop("actual"),
        forecast_volumes(counts_df).drop("actual"),
    )


def test_forecast_captures_trend_and_seasonal_spikes_in_large_counts(spark):
    def expected_count(month: int) -> float:
        return 10**6 * 1.01**month * (3 if month % 12 == 10 else 1)

    rows = [
        ("EAST", "Leaves", date(2022 + m // 12, m % 12 + 1, 1), int(expected_count(m)))
        for m in range(36)
    ]
    counts_df = make_df(
        spark, "borough string, complaint_type string, month_start date, n bigint", rows
    )
    result = forecast_volumes(counts_df).orderBy("month_start").toPandas()
    np.testing.assert_allclose(
        result.forecast, [expected_count(month) for month in (33, 34, 35)], rtol=1e-3
    )
    assert (
        forecast_volumes(counts_df.where("month_start >= '2024-11-01'")).collect() == []
    )


def test_slow_request_auc_is_within_tolerance_of_complaint_type_baseline(
    spark, sample_data
):
    requests = (
        connect_duckdb(sample_data)
        .sql(build_sql("current_requests"))
        .df()
        .set_index("request_id")
        .sort_index()
    )
    requests["is_slow"], day = (
        ~(requests.duration <= 168),
        requests.created_at.dt.normalize(),
    )
    cutoff = day.max() - pd.DateOffset(months=3)
    training = requests[day <= cutoff]
    held_out = requests[(day > cutoff) & (day < day.max() - pd.Timedelta(days=7))]
    baseline_scores = held_out.complaint_type.map(
        training.groupby("complaint_type").is_slow.mean()
    )

    result = (
        queries.slow_request_classifier(spark, sample_data)
        .toPandas()
        .set_index("request_id")
        .sort_index()
    )
    assert result.is_slow.equals(held_out.is_slow) and result.p_slow.between(0, 1).all()
    baseline_auc = compute_roc_auc(
        baseline_scores.fillna(training.is_slow.mean()), held_out.is_slow
    )
    assert compute_roc_auc(result.p_slow, result.is_slow) >= baseline_auc - 0.03


@pytest.mark.parametrize(
    "history, p_slow",
    [
        ([], 0.5),
        ([make_service_request_row(9, 1, created_date="2020-01-01 00:00:00")], 1.0),
    ],
)
def test_scores_slow_requests_with_empty_or_single_class_training_set(
    spark, history, p_slow
):
    log_df = make_df(
        spark,
        "service_requests",
        [
            *history,
            make_service_request_row(1, 1),
            make_service_request_row(2, 1, created_date="2024-01-09 00:00:00"),
        ],
    )
    assert_same_rows(
        score_slow_requests(current_requests(log_df, "closed_date", "agency")),
        [(1, True, p_slow)],
    )


def test_complaint_type_prediction_is_accurate_on_held_out_requests(spark, sample_data):
    log = (
        connect_duckdb(sample_data)
        .sql(f"WITH log AS (FROM service_requests) FROM ({build_sql('timed_log')})")
        .df()
    )
    latest = (
        log.sort_values("exported_at")
        .drop_duplicates("request_id", keep="last")
        .set_index("request_id")
    )
    texts = latest[["details", "complaint_type"]]
    latest = (
        texts.mask(texts.isin(MISSING_MARKERS))
        .join(latest.created_at)
        .dropna(subset=["created_at", "details"])
    )
    day = latest.created_at.dt.normalize()
    is_training = latest.complaint_type.notna() & (
        day <= day.max() - pd.DateOffset(months=3)
    )

    result = (
        queries.complaint_type_recovery(spark, sample_data)
        .toPandas()
        .set_index("request_id")
        .sort_index()
    )
    assert result.actual_type.fillna("").equals(
        latest.complaint_type[~is_training].sort_index().fillna("")
    )
    assert set(result.predicted_type) <= set(latest.complaint_type[is_training])
    assert (result.actual_type == result.predicted_type)[
        result.actual_type.notna()
    ].mean() >= 0.7


def test_predicted_type_depends_only_on_normalized_words(spark):
    labelled_examples = [
        ("Rats", "rats in the café"),
        ("Noise", "loud music"),
        ("Noise", "loud party in the yard"),
    ]
    unlabelled_texts = ["CAFÉ, Rats!", "café, rats!", "LOUD", "unheard of", "?"]
    unlabelled = [
        make_service_request_row(10 + n, 1, complaint_type="N/A", details=text)
        for n, text in enumerate(unlabelled_texts)
    ]
    training = [
        make_service_request_row(
            n, 1, created_date="2023-01-01 00:00:00", complaint_type=label, details=text
        )
        for n, (label, text) in enumerate(labelled_examples)
    ]
    result = predict_complaint_types(
        make_df(spark, "service_requests", training + unlabelled)
    )
    assert_same_rows(
        result,
        [(10 + n, None, label) for n, label in enumerate(["Rats"] * 2 + ["Noise"] * 3)],
    )
    assert_same_rows(
        predict_complaint_types(make_df(spark, "service_requests", unlabelled[:1])),
        [(10, None, None)],
    )
