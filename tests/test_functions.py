"""Test column expressions on individual values. The malformed inputs are synthetic."""

from datetime import date

from pyspark.sql import functions as F

from marketsquare.functions.calendar import (
    bar_start,
    clock_micros,
    month_label,
    period_start,
    window_start,
)
from marketsquare.functions.display import (
    format_percent,
    format_price,
    scale_color,
    scale_position,
)
from marketsquare.functions.parsing import read_date, read_number, read_time
from marketsquare.functions.text import MISSING_MARKERS, is_missing, split_symbols
from tests.support import parse_timestamp, make_df


def assert_maps_values(spark, column_fn, data_type: str, cases: dict) -> None:
    df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
    assert dict(df.select("value", column_fn(F.col("value"))).collect()) == cases


def test_read_date_parses_without_timezone_conversion(spark):
    valid = (
        "2024-03-01",
        "3/1/2024",
        "\r\n03/01/2024 ",
        "\n 2024-03-01\t",
        "2024-03-01 23:30:00-05:00\r",
    )
    invalid = (
        "2024-02-30",
        "2024-03-01 junk",
        "2024-3-1",
        "2024",
        "13/1/2024",
        "3/1/24",
        "0000-01-01",
        "",
        None,
    )
    assert_maps_values(
        spark,
        read_date,
        "string",
        dict.fromkeys(valid, date(2024, 3, 1)) | dict.fromkeys(invalid),
    )


def test_read_number_accepts_only_finite_decimals(spark):
    valid = {
        "1.5": 1.5,
        "\t 2 \r\n": 2.0,
        "1e3": 1000.0,
        "0": 0.0,
        "-4": -4.0,
        "+.5": 0.5,
    }
    invalid = ("1,000", "$3", "1d", "2f", "NaN", "inf", "1e999", "0x10", ".", "", None)
    assert_maps_values(spark, read_number, "string", valid | dict.fromkeys(invalid))


def test_read_time_preserves_wall_clock_time(spark):
    valid = {
        "01/02/2024 12:00:01 AM": parse_timestamp("2024-01-02 00:00:01"),
        "01/02/2024 12:30:00 PM": parse_timestamp("2024-01-02 12:30"),
        " 12/31/2024 11:59:59 PM\n": parse_timestamp("2024-12-31 23:59:59"),
        "03/10/2024 02:30:00 AM": parse_timestamp("2024-03-10 02:30"),
        "\t2024-03-10T02:30:00\r\n": parse_timestamp("2024-03-10 02:30"),
    }
    invalid = (
        "02/30/2024 01:00:00 AM",
        "01/02/2024 13:00:00 PM",
        "2024-01-02",
        "2024-01-02 10:00:60",
        None,
    )
    assert_maps_values(spark, read_time, "string", valid | dict.fromkeys(invalid))


def test_missing_markers_match_exactly(spark):
    non_missing = dict.fromkeys(("none", " ", " NA", "Unspecified"), False)
    assert_maps_values(
        spark,
        is_missing,
        "string",
        dict.fromkeys((*MISSING_MARKERS, None), True) | non_missing,
    )


def test_split_symbols_trims_and_uppercases(spark):
    cases = {
        " aaa, ,Bbb,\taaa\r\n,007,øre": ["AAA", "BBB", "AAA", "007", "ØRE"],
        "a b": ["A B"],
        " , ": [],
        "": [],
    }
    assert_maps_values(spark, split_symbols, "string", cases)


def test_period_start_is_day_after_lookback_date(spark):
    cases = {
        "3mo": date(2024, 3, 1),
        "1mo": date(2024, 5, 1),
        "2y": date(2022, 6, 1),
        "max": date.min,
        "3m": None,
    }
    assert_maps_values(
        spark,
        lambda lookback: period_start(F.lit(date(2024, 5, 31)), lookback),
        "string",
        cases,
    )


def test_bar_start_maps_sunday_to_week_starting_previous_monday(spark):
    cases = {
        "1d": date(2024, 1, 14),
        "1wk": date(2024, 1, 8),
        "1mo": date(2024, 1, 1),
        "1h": None,
    }
    assert_maps_values(
        spark,
        lambda interval: bar_start(F.lit(date(2024, 1, 14)), interval),
        "string",
        cases,
    )


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    new_york_dst_gap_time = parse_timestamp("2024-03-10 02:34:59.5")
    assert_maps_values(
        spark,
        clock_micros,
        "timestamp_ntz",
        {new_york_dst_gap_time: 1_710_038_099_500_000},
    )
    assert_maps_values(
        spark, month_label, "timestamp_ntz", {new_york_dst_gap_time: "2024-03"}
    )
    window_cases = {new_york_dst_gap_time: parse_timestamp("2024-03-10 02:30")}
    assert_maps_values(
        spark,
        lambda timestamp: window_start(timestamp, 5),
        "timestamp_ntz",
        window_cases,
    )


def test_formatting_rounds_half_away_from_zero_without_negative_zero(spark):
    percent_cases = {
        0.1234: "12.34%",
        -0.01005: "-1.01%",
        -0.00001: "0.00%",
        123.0: "12300.00%",
        None: None,
    }
    assert_maps_values(spark, format_percent, "double", percent_cases)
    assert_maps_values(
        spark,
        format_price,
        "double",
        {1234.5: "1,234.50", 2.675: "2.68", -0.0: "0.00", None: None},
    )


def test_color_scale_is_piecewise_linear_around_midpoint(spark):
    position_cases = {-0.1: 0.0, 0.0: 0.25, 0.1: 0.5, 0.3: 0.75, 0.5: 1.0, None: None}
    assert_maps_values(
        spark,
        lambda value: scale_position(value, F.lit(-0.1), F.lit(0.1), F.lit(0.5)),
        "double",
        position_cases,
    )
    assert_maps_values(
        spark,
        scale_color,
        "double",
        {0.0: "F8696B", 0.25: "FCAA78", 0.5: "FFEB84", 1.0: "63BE7B", None: None},
    )
