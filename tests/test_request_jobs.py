"""Test the service request log batch jobs. All files and requests are synthetic."""

from datetime import date

import pytest

from marketsquare.errors import InputError
from marketsquare.plans.request_log import (
    RequestStore,
    build_request_report,
    load_request_log,
)
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    make_service_request_row,
    make_df,
    write_text_files,
)

HEADER = "Created Date,Complaint Type,Notes,Borough,Status\n"
VALID_FILES = {
    "good.csv": HEADER
    + '01/05/2024 01:00:00 PM,"Say ""no"",\nloudly",,Unspecified,Open\nsoon,A,,N/A,Open\n'
}
INVALID_TIMESTAMP_FILES = {"time.csv": HEADER + "soon,A,,EAST,Open\n"}
MISSING_STATUS_FILES = {
    "old/short.csv": "Created Date,Complaint Type,Borough\n2024-01-01 00:00:00,A,EAST\n"
}


def test_report_breaks_ties_by_name_and_skips_empty_months(spark, tmp_path):
    east_csv = "".join(
        f"2024-01-09 10:00:00,{category},,EAST,Open\n"
        for category in "FFEEDDDCCCBBBBAAAAA"
    )
    west_csv = "2023-01-01T00:00:00,Z,,WEST,Closed\n03/31/2024 11:59:59 PM,Y,,WEST,Open\n2024-02-01 00:00:00,Y,,WEST,\n"
    input_dir = write_text_files(
        tmp_path / "in", {"east.csv": HEADER + east_csv, "west.csv": HEADER + west_csv}
    )
    report = build_request_report(spark, input_dir, tmp_path / "out", strict=True)
    assert_same_rows(
        report.read("TopCategories"),
        [(1, "A", 5), (2, "B", 4), (3, "C", 3), (4, "D", 3), (5, "E", 2)],
    )
    assert_same_rows(
        report.read("MonthlyTrend"),
        [("2023-01", 1, 1), ("2024-01", 19, 2), ("2024-03", 1, 3)],
    )
    assert_same_rows(
        report.read("Boroughs"), [("EAST", 19, 19 / 21, 1), ("WEST", 2, 2 / 21, 2)]
    )
    assert_same_rows(
        report.read("BoroughCategories"),
        [
            ("EAST", 1, "A", 5),
            ("EAST", 2, "B", 4),
            ("EAST", 3, "C", 3),
            ("WEST", 1, "Y", 1),
            ("WEST", 2, "Z", 1),
        ],
    )


def test_load_quarantines_invalid_rows_and_files(spark, tmp_path):
    output = load_request_log(
        spark,
        write_text_files(
            tmp_path / "in",
            VALID_FILES | INVALID_TIMESTAMP_FILES | MISSING_STATUS_FILES,
        ),
        tmp_path / "out",
    )
    valid_row = (
        parse_timestamp("2024-01-05 13:00"),
        'Say "no",\nloudly',
        "Unspecified",
        "Open",
        date(2024, 1, 1),
    )
    assert_same_rows(output.read("Requests"), [valid_row])
    assert_same_rows(output.read("SkippedFiles"), [("old/short.csv", "Status")])
    assert_same_rows(
        output.read("UnreadableTimes"), [("time.csv", 1, "soon", "A", "EAST", "Open")]
    )


@pytest.mark.parametrize(
    "faulty, message",
    [
        (INVALID_TIMESTAMP_FILES, "has the time 'soon'"),
        (MISSING_STATUS_FILES, "lacks the column"),
    ],
)
def test_strict_load_raises_on_invalid_input(spark, tmp_path, faulty, message):
    with pytest.raises(InputError, match=message):
        load_request_log(
            spark,
            write_text_files(tmp_path / "in", VALID_FILES | faulty),
            tmp_path / "out",
            strict=True,
        )


def test_load_accepts_single_file_path(spark, tmp_path):
    input_dir = write_text_files(tmp_path / "in", VALID_FILES | INVALID_TIMESTAMP_FILES)
    output = load_request_log(spark, f"{input_dir}/time.csv", tmp_path / "out")
    assert (
        output.read("Requests").count() == 0
        and output.read("UnreadableTimes").first().file_path == "time.csv"
    )


def test_custom_date_formats_take_precedence_over_defaults(spark, tmp_path):
    # The first timestamp falls in the daylight saving gap of the session time zone.
    timestamps = (
        " 2024-03-10 02:30",
        "02/01/2024 01:00:00 PM",
        "2024-05-06 07:08:09",
        "2024-02-30 10:00",
    )
    input_dir = write_text_files(
        tmp_path / "in",
        {"log.csv": HEADER + "".join(f"{ts},A,,EAST,Open\n" for ts in timestamps)},
    )
    output = load_request_log(
        spark,
        input_dir,
        tmp_path / "out",
        date_formats=["y-MM-dd HH:mm", "dd/MM/y hh:mm:ss a"],
    )
    expected = [
        (parse_timestamp(ts),)
        for ts in ("2024-03-10 02:30", "2024-01-02 13:00", "2024-05-06 07:08:09")
    ]
    assert_same_rows(output.read("Requests").select("created_at"), expected)


def test_merge_is_idempotent_and_handles_out_of_order_exports(spark, tmp_path):
    earlier_df = make_df(
        spark,
        "service_requests",
        [
            make_service_request_row(1, 1),
            make_service_request_row(2, 1),
            make_service_request_row(3, 1),
        ],
    )
    later_df = make_df(
        spark,
        "service_requests",
        [
            make_service_request_row(1, 2, status="Closed"),
            make_service_request_row(2, 2, borough="N/A"),
        ],
    )
    store = RequestStore(spark, tmp_path)
    for export_df in (later_df, earlier_df, earlier_df):
        store.merge(export_df)
    assert_same_rows(
        store.read().select("request_id", "status", "n_exports"),
        [(1, "Closed", 2), (3, "Open", 1)],
    )
