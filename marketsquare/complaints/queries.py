"""Named queries over the ``service_requests`` table and the ``request_files`` CSV directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsquare.complaints import counts, files, places, timing
from marketsquare.complaints.cleaning import LABEL_COLUMNS
from marketsquare.complaints.inputs import (
    read_clean_rows,
    read_counts,
    read_current_requests,
)
from marketsquare.sources.csv_folder import read_folder
from marketsquare.sources.tables import table_path


def request_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing columns and valid and rejected record counts for each CSV download."""
    return files.audit_files(read_folder(spark, table_path(data_dir, "request_files")))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List spelling variants of complaint types, boroughs and statuses with their most common spelling."""
    return counts.find_spelling_variants(read_counts(spark, data_dir, *LABEL_COLUMNS))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints by type, sorted by descending count."""
    return read_counts(spark, data_dir, "complaint_type").orderBy(
        F.desc("n"), "complaint_type"
    )


def borough_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints by borough and type, sorted by borough and then descending count."""
    return read_counts(spark, data_dir, "borough", "complaint_type").orderBy(
        "borough", F.desc("n"), "complaint_type"
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent complaint types."""
    return counts.get_top_categories(read_counts(spark, data_dir, "complaint_type"))


def borough_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each borough's complaint count and share of the total, as shown in the pie chart."""
    return counts.compute_borough_shares(read_counts(spark, data_dir, "borough"))


def top_categories_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent complaint types in each borough."""
    return counts.get_top_categories_by_group(
        read_counts(spark, data_dir, "borough", "complaint_type"), "borough"
    )


def request_count_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of complaint counts over borough, complaint type and month."""
    return counts.build_drill_down_cube(
        read_counts(spark, data_dir, "borough", "complaint_type", "month_start")
    )


def monthly_request_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly complaint counts with month-over-month and year-over-year change."""
    return counts.compute_monthly_trend(read_counts(spark, data_dir, "month_start"))


def category_borough_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank boroughs by count for each complaint type, with share and lift over the borough's overall share."""
    return counts.compute_concentration(
        read_counts(spark, data_dir, "complaint_type", "borough")
    )


def category_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each complaint type's summer share and peak month, weekday and hour."""
    return timing.compute_seasonality(read_clean_rows(spark, data_dir))


def request_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a complaint type spikes above its trailing 30-day average in a borough."""
    return timing.detect_surges(read_clean_rows(spark, data_dir))


def response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute resolution time statistics by borough and complaint type."""
    return timing.compute_resolution_times(
        read_current_requests(spark, data_dir, "closed_date")
    )


def approx_response_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 resolution times by complaint type and month."""
    return timing.estimate_resolution_times(
        read_current_requests(spark, data_dir, "closed_date")
    )


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily backlog of open requests per borough."""
    return timing.compute_daily_backlog(
        read_current_requests(spark, data_dir, "closed_date")
    )


def repeat_complaint_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize repeat complaints with the same type and address into episodes."""
    return timing.sessionize_requests(read_current_requests(spark, data_dir, "address"))


def complaint_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous high-density areas for each complaint type."""
    return places.find_hotspots(read_clean_rows(spark, data_dir))


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct complaint addresses per borough by month, by year and overall."""
    return places.estimate_distinct_addresses(read_clean_rows(spark, data_dir))


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter addresses that account for a large share of each borough's complaints."""
    return places.find_frequent_addresses(read_clean_rows(spark, data_dir))
