"""Seasonal forecast of monthly complaint counts, with the last three months held out for evaluation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketsquare.models.linear import HELD_OUT_MONTHS
from marketsquare.operators.frequency import sum_counts_by
from marketsquare.operators.joins import salted_join
from marketsquare.storage.scratch import checkpoint

# Exponential decay of a month's weight in the level estimate, with a two-year half-life.
MONTHLY_DECAY = 0.5 ** (1 / 24)

# Prior strengths as pseudo-counts: the number of requests at which the data and the prior have equal weight.
GROWTH_PRIOR = 500
SEASON_PRIOR = 10
MONTH_PRIOR = 100


def forecast_volumes(counts: DataFrame) -> DataFrame:
    """Forecast the held-out months from counts by ``borough``, ``complaint_type`` and ``month_start``.

    Each forecast is the product of the (borough, type) level, the type's seasonal index and the citywide growth.
    Seasonal indices are pooled across boroughs. Only citywide monthly totals are collected to the driver.
    """
    series_keys = ["borough", "complaint_type"]
    month_no = F.col("month_no")
    monthly_df = checkpoint(
        counts.withColumn(
            "month_no", F.year("month_start") * 12 + F.month("month_start") - 1
        )
    )
    city_totals = dict(sum_counts_by(monthly_df, "month_no").collect())
    train_end = max(city_totals, default=0) - HELD_OUT_MONTHS
    train_months = range(min(city_totals, default=train_end), train_end + 1)
    growth = _estimate_monthly_growth(
        [city_totals.get(month, 0) for month in train_months]
    )

    decayed_total = F.sum(
        F.when(
            month_no <= train_end,
            F.col("n") * F.pow(MONTHLY_DECAY, train_end - month_no),
        )
    )
    actuals = (
        F.sum(F.when(month_no == train_end + 1 + offset, F.col("n")).otherwise(0))
        for offset in range(HELD_OUT_MONTHS)
    )
    series_df = monthly_df.groupBy(*series_keys).agg(
        decayed_total.alias("faded_total"), F.array(*actuals).alias("actuals")
    )
    seasonal_df = _compute_seasonal_indices(
        monthly_df.filter(month_no <= train_end),
        _compute_monthly_exposure(train_months, growth),
    )

    decayed_exposure = _compute_monthly_exposure(train_months, growth / MONTHLY_DECAY)
    level = F.col("faded_total") / sum(
        F.col("indices")[month] * weight
        for month, weight in enumerate(decayed_exposure)
    )
    target_month = F.col("ahead") + train_end + 1
    return (
        salted_join(
            series_df.filter(F.isnotnull("faded_total")),
            seasonal_df,
            ["complaint_type"],
            "borough",
        )
        .select("*", F.posexplode("actuals").alias("ahead", "actual"))
        .select(
            *series_keys,
            F.make_date(
                F.floor(target_month / 12), target_month % 12 + 1, F.lit(1)
            ).alias("month_start"),
            "actual",
            (
                level
                * F.col("indices")[target_month % 12]
                * F.pow(growth, target_month - train_end)
            ).alias("forecast"),
        )
    )


def _estimate_monthly_growth(monthly_totals: Sequence[int]) -> float:
    """Estimate the citywide monthly growth factor from the last 24 months, or return 1 if there are fewer."""
    if len(monthly_totals) < 24:
        return 1.0
    return (
        (sum(monthly_totals[-12:]) + GROWTH_PRIOR)
        / (sum(monthly_totals[-24:-12]) + GROWTH_PRIOR)
    ) ** (1 / 12)


def _compute_monthly_exposure(train_months: range, growth: float) -> list[float]:
    """Sum the non-seasonal growth trend by month of year, normalized to 1 in the last training month."""
    return [
        sum(
            (
                growth ** (month - train_months[-1])
                for month in train_months
                if month % 12 == month_of_year
            ),
            0.0,
        )
        for month_of_year in range(12)
    ]


def _compute_seasonal_indices(
    monthly_df: DataFrame, exposure: list[float]
) -> DataFrame:
    """Compute each complaint type's twelve seasonal ``indices``: observed over expected requests by month of year.

    A low-count month is shrunk toward the ratio over its three-month window, which is in turn shrunk toward 1.
    """
    observed = F.col("observed")
    expected = F.col("expected")

    def sum_with_neighbors(values: Column, month: Column) -> Column:
        return (
            values[month] + (values[(month + 11) % 12] + values[(month + 1) % 12]) / 2
        )

    def compute_index(request_count: Column, month: Column) -> Column:
        prior_index = (sum_with_neighbors(observed, month) + SEASON_PRIOR) / (
            sum_with_neighbors(expected, month) + SEASON_PRIOR
        )
        return (request_count + MONTH_PRIOR * prior_index) / (
            expected[month] + MONTH_PRIOR
        )

    counts_by_month = F.array(
        *(F.expr(f"sum(IF(month_no % 12 = {month}, n, 0))") for month in range(12))
    )
    return (
        monthly_df.groupBy("complaint_type")
        .agg(counts_by_month.alias("observed"), F.sum("n").alias("n"))
        .withColumn(
            "expected",
            F.transform(
                F.lit(exposure), lambda weight: weight * F.col("n") / sum(exposure)
            ),
        )
        .select("complaint_type", F.transform(observed, compute_index).alias("indices"))
    )
