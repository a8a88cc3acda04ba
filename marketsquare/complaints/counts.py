"""Complaint counts by type, borough and month.

Every function takes pre-aggregated counts ``n``, grouped by at least the columns it reports on, so a single
scan of the log can feed all of them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketsquare.complaints.cleaning import LABEL_COLUMNS
from marketsquare.functions.calendar import month_label
from marketsquare.functions.numeric import simple_return
from marketsquare.functions.text import normalize_label
from marketsquare.operators.frequency import (
    top_k_by_count,
    rank_with_share,
    top_per_group,
    sum_counts_by,
)
from marketsquare.operators.joins import salted_join
from marketsquare.operators.ordering import add_group_row_number
from marketsquare.storage.scratch import checkpoint, materialize

TOP_CATEGORIES = 5
TOP_CATEGORIES_PER_BOROUGH = 3


def get_top_categories(counts: DataFrame, k: int = TOP_CATEGORIES) -> DataFrame:
    """Return the ``k`` most frequent complaint types."""
    return top_k_by_count(sum_counts_by(counts, "complaint_type"), "complaint_type", k)


def get_top_categories_by_group(
    counts: DataFrame, *keys: str, k: int = TOP_CATEGORIES_PER_BOROUGH
) -> DataFrame:
    """Return at most ``k`` of the most frequent complaint types per group, breaking ties by name."""
    totals = sum_counts_by(counts, *keys, "complaint_type")
    top_k = top_per_group(totals, keys, [F.desc("n"), "complaint_type"], k)
    return top_k.select(*keys, "place", "complaint_type", "n")


def compute_borough_shares(counts: DataFrame) -> DataFrame:
    """Compute each borough's count, share of all requests and rank."""
    return rank_with_share(sum_counts_by(counts, "borough"), "borough")


def find_spelling_variants(counts: DataFrame) -> DataFrame:
    """Find labels that differ from a more frequent one only in case or surrounding whitespace, splitting its count."""
    labels = counts.unpivot("n", list(LABEL_COLUMNS), "column_name", "label")
    spellings = checkpoint(
        sum_counts_by(labels, "column_name", "label").withColumn(
            "key", normalize_label(F.col("label"))
        )
    )
    canonical_labels = spellings.groupBy("column_name", "key").agg(
        F.min_by("label", F.struct(-F.col("n"), "label")).alias("usual_label"),
        F.sum("n").alias("n_all_spellings"),
    )
    joined = salted_join(spellings, canonical_labels, ["column_name", "key"], "label")
    return joined.filter("label != usual_label").drop("key")


def compute_monthly_totals(counts: DataFrame) -> DataFrame:
    """Compute monthly counts, numbered chronologically in ``place``. Months with no rows are omitted."""
    # An unpartitioned window is safe here because there is only one row per month.
    row_number = F.row_number().over(Window.orderBy("month_label")).cast("long")
    return sum_counts_by(
        counts, month_label(F.col("month_start")).alias("month_label")
    ).withColumn("place", row_number)


def compute_monthly_trend(counts: DataFrame) -> DataFrame:
    """Compute monthly counts with month-over-month and year-over-year change.

    Each count is also exploded to the months 1 and 12 months later, where it serves as the lagged value.
    """

    def count_at_lag(months_back: int) -> Column:
        return F.sum(F.when(F.col("months_back") == months_back, F.col("n")))

    return (
        counts.withColumn("months_back", F.explode(F.lit([0, 1, 12])))
        .groupBy(F.add_months("month_start", "months_back").alias("month_start"))
        .agg(
            count_at_lag(0).alias("n"),
            simple_return(count_at_lag(0), count_at_lag(1)).alias("month_change"),
            simple_return(count_at_lag(0), count_at_lag(12)).alias("year_change"),
        )
        .filter(F.isnotnull("n"))
        .withColumn("month_label", month_label(F.col("month_start")))
        .select("month_start", "month_label", "n", "month_change", "year_change")
    )


def build_drill_down_cube(counts: DataFrame) -> DataFrame:
    """Build a cube of counts over borough, complaint type and month. Null marks a rolled-up dimension."""
    labelled = counts.withColumn("month_label", month_label(F.col("month_start")))
    return labelled.cube("borough", "complaint_type", "month_label").agg(
        F.sum("n").alias("n")
    )


def compute_concentration(counts: DataFrame) -> DataFrame:
    """Compute each borough's share of a complaint type and its lift over the borough's share of all requests."""
    pair_counts = materialize(sum_counts_by(counts, "complaint_type", "borough"))
    type_totals = sum_counts_by(pair_counts, "complaint_type").withColumnRenamed(
        "n", "type_n"
    )
    borough_totals = sum_counts_by(pair_counts, "borough").withColumnRenamed(
        "n", "borough_n"
    )
    with_type_totals = salted_join(
        pair_counts, type_totals, ["complaint_type"], "borough", "left"
    )
    with_all_totals = salted_join(
        with_type_totals, borough_totals, ["borough"], "complaint_type", "left"
    )
    share = F.col("n") / F.col("type_n")
    lift = share / (F.col("borough_n") / pair_counts.agg(F.sum("n")).scalar())
    metrics = with_all_totals.select(
        "complaint_type", "borough", "n", share.alias("share"), lift.alias("lift")
    )
    return add_group_row_number(
        metrics, ["complaint_type"], [F.desc("n"), "borough"], "place"
    )
