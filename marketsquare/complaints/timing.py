"""Time-based analyses of complaints: seasonality, surges, resolution times, backlog and episodes.

Requests are pre-aggregated to one row per group and day before any window function runs, so window partition
size is bounded by the number of days regardless of skew in borough, category or address.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketsquare.complaints.cleaning import (
    filter_with_address,
    is_closed,
    with_resolution_time,
)
from marketsquare.functions.calendar import day_of, month_start
from marketsquare.operators.frequency import count_by
from marketsquare.operators.ordering import exact_quantiles
from marketsquare.operators.sketches import approximate_quantiles
from marketsquare.storage.scratch import checkpoint

SUMMER_MONTHS = (6, 7, 8)


def compute_seasonality(requests: DataFrame) -> DataFrame:
    """Compute each complaint type's summer share and lift, and its peak month, weekday and hour."""
    day = day_of(F.col("created_at"))
    time_units = {
        "month": F.month(day),
        "weekday": F.weekday(day) + 1,
        "hour": F.hour("created_at"),
    }
    slots = requests.withColumns(time_units).unpivot(
        "complaint_type", list(time_units), "unit", "slot"
    )

    def peak_slot(unit: str) -> Column:
        busiest = F.min(F.when(F.col("unit") == unit, F.struct(-F.col("n"), "slot")))
        return busiest["slot"].alias(f"peak_{unit}")

    month_count = F.when(F.col("unit") == "month", F.col("n")).otherwise(0)
    summer_count = F.when(F.col("slot").isin(*SUMMER_MONTHS), month_count).otherwise(0)
    type_stats = checkpoint(
        count_by(slots, "complaint_type", "unit", "slot")
        .groupBy("complaint_type")
        .agg(
            F.sum(month_count).alias("n"),
            F.sum(summer_count).alias("n_summer"),
            *map(peak_slot, time_units),
        )
    )
    share = F.col("n_summer") / F.col("n")
    lift = F.try_divide(share, type_stats.agg(F.sum("n_summer") / F.sum("n")).scalar())
    peak_cols = (f"peak_{unit}" for unit in time_units)
    return type_stats.select(
        "complaint_type",
        "n",
        share.alias("summer_share"),
        lift.alias("summer_lift"),
        *peak_cols,
    )


def detect_surges(
    requests: DataFrame, days: int = 30, z_threshold: float = 3.0, min_count: int = 3
) -> DataFrame:
    """Detect days when a borough's count for a complaint type has a trailing z-score above ``z_threshold``.

    Days with no requests have no rows, so the mean and variance formulas account for their zeros explicitly.
    """
    calendar_date = day_of(F.col("created_at")).alias("calendar_date")
    daily = checkpoint(count_by(requests, "borough", "complaint_type", calendar_date))
    trailing_window = (
        Window.partitionBy("borough", "complaint_type")
        .orderBy(F.unix_date("calendar_date"))
        .rangeBetween(-days, -1)
    )
    nonzero_days = F.count("n").over(trailing_window)
    nonzero_mean, nonzero_variance = (
        F.zeroifnull(stat("n").over(trailing_window)) for stat in (F.avg, F.var_pop)
    )
    sum_sq_dev = nonzero_days * (
        nonzero_variance + nonzero_mean * nonzero_mean * (days - nonzero_days) / days
    )
    excess = F.col("n") - (F.col("prior_mean") + z_threshold * F.col("prior_sd"))
    has_history = (
        F.col("calendar_date") >= daily.agg(F.min("calendar_date") + days).scalar()
    )
    return daily.withColumns(
        {
            "prior_mean": F.zeroifnull(F.sum("n").over(trailing_window)) / days,
            "prior_sd": F.sqrt(sum_sq_dev / (days - 1)),
        }
    ).filter(has_history & (F.col("n") >= min_count) & (excess > 1e-9))


def compute_resolution_times(requests: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact p90 of hours to close, by borough and complaint type."""
    keys = ["borough", "complaint_type"]
    aggs = [
        F.count("*").alias("n_requests"),
        F.count("hours").alias("n_timed"),
        F.avg("hours").alias("mean_hours"),
    ]
    durations = with_resolution_time(requests).select(*keys, "hours")
    return exact_quantiles(
        durations, keys, "hours", {"median_hours": 0.5, "p90_hours": 0.9}, also=aggs
    )


def estimate_resolution_times(requests: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 hours to close, by complaint type and creation month."""
    resolved = with_resolution_time(requests).filter(F.isnotnull("hours"))
    return approximate_quantiles(
        resolved.withColumn("month_start", month_start(F.col("created_at"))),
        ["complaint_type", "month_start"],
        "hours",
        {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99},
    )


def compute_daily_backlog(requests: DataFrame) -> DataFrame:
    """Compute daily opened, closed and backlog counts per borough, including days with no activity.

    Closed requests without a valid close time are excluded because their close date is unknown.
    """

    def build_event(time_col: str, opened: int) -> Column:
        return F.struct(
            day_of(F.col(time_col)).alias("calendar_date"),
            F.lit(opened).alias("opened"),
        )

    daily = checkpoint(
        with_resolution_time(requests)
        .filter(F.isnotnull("closed_at") | ~is_closed())
        .select(
            "borough",
            F.inline(
                F.array(build_event("created_at", 1), build_event("closed_at", 0))
            ),
        )
        .filter(F.isnotnull("calendar_date"))
        .groupBy("borough", "calendar_date")
        .agg(
            F.sum("opened").alias("n_opened"),
            F.sum(1 - F.col("opened")).alias("n_closed"),
        )
    )
    date_bounds = (
        daily.filter("n_opened > 0")
        .agg(F.min("calendar_date"), F.max("calendar_date"))
        .first()
    )
    date_spine = F.sequence(*(F.lit(day).cast("date") for day in date_bounds))
    cumulative_window = Window.partitionBy("borough").orderBy("calendar_date")
    return (
        daily.select("borough")
        .distinct()
        .withColumn("calendar_date", F.explode(date_spine))
        .join(daily, ["borough", "calendar_date"], "left")
        .fillna(0, ["n_opened", "n_closed"])
        .withColumn(
            "backlog",
            F.sum(F.col("n_opened") - F.col("n_closed")).over(cumulative_window),
        )
    )


def sessionize_requests(requests: DataFrame) -> DataFrame:
    """Group requests by borough, address and type into episodes of two or more, with gaps of at most 24 hours.

    Requests on the same day always belong to the same episode, so only gaps between days need to be checked.
    """
    keys = ["borough", "address", "complaint_type"]
    day_window = Window.partitionBy(*keys).orderBy("day")
    gap = F.col("first.created_at") - F.lag("last_at").over(day_window)
    return (
        filter_with_address(requests)
        .groupBy(*keys, day_of(F.col("created_at")).alias("day"))
        .agg(
            F.min(F.struct("created_at", "request_id")).alias("first"),
            F.max("created_at").alias("last_at"),
            F.count("*").alias("n"),
        )
        .withColumn("after_pause", gap > F.expr("INTERVAL 24 HOURS"))
        .withColumn("episode", F.count_if("after_pause").over(day_window))
        .groupBy(*keys, "episode")
        .agg(
            F.min_by("first.request_id", "day").alias("first_request_id"),
            F.min("first.created_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n").alias("n_requests"),
        )
        .filter("n_requests >= 2")
        .select("first_request_id", *keys, "first_at", "last_at", "n_requests")
    )
