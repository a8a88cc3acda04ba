"""Complaint log jobs: load the log, report on it, quarantine invalid rows and maintain its current state."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsquare.complaints import cleaning, counts, files
from marketsquare.errors import InputError
from marketsquare.functions.parsing import read_time
from marketsquare.operators.frequency import count_by
from marketsquare.session import run_concurrently
from marketsquare.sources.csv_folder import read_folder
from marketsquare.storage.layouts import partition_by_id_range
from marketsquare.storage.publication import Publication
from marketsquare.storage.scratch import checkpoint, materialize
from marketsquare.storage.table import PartitionedTable


def _read_request_log(
    spark: SparkSession, folder: str, strict: bool, date_formats: Sequence[str]
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the folder's typed requests and the tables of rejected files and records, keyed by table name."""
    records_df = materialize(
        files.parse_request_records(read_folder(spark, folder), date_formats)
    )
    skipped_df = files.skipped_files(records_df)
    unparseable_df = files.unreadable_times(records_df)
    if strict and (file := skipped_df.first()):
        raise InputError(f"{file.file_path} lacks the column(s) {file.absent_columns}")
    if strict and (record := unparseable_df.first()):
        raise InputError(
            f"Record {record.record_no} of {record.file_path} has the time {record.created_date!r}"
        )
    return files.to_typed_requests(records_df), {
        "SkippedFiles": skipped_df,
        "UnreadableTimes": unparseable_df,
    }


def load_request_log(
    spark: SparkSession,
    folder: str,
    output: str,
    strict: bool = False,
    date_formats: Sequence[str] = (),
) -> Publication:
    """Publish a folder of CSV downloads as the cleaned table ``Requests``.

    Files missing a required column go to ``SkippedFiles`` and records with an unparseable timestamp to
    ``UnreadableTimes``; with ``strict``, either fails the job. See ``read_time`` for ``date_formats``.
    """
    requests_df, reject_tables = _read_request_log(spark, folder, strict, date_formats)
    publication = Publication(spark, output)
    with publication.new_version("Loaded requests") as draft:
        draft.write_all({"Requests": requests_df, **reject_tables})
    return publication


def build_request_report(
    spark: SparkSession,
    folder: str,
    output: str,
    strict: bool = False,
    date_formats: Sequence[str] = (),
) -> Publication:
    """Publish ``TopCategories``, ``MonthlyTrend``, ``Boroughs`` and ``BoroughCategories`` for a folder.

    Invalid input is handled as in ``load_request_log``. The log is aggregated once at the finest grain, and all
    four tables are rolled up from those counts.
    """
    requests_df, reject_tables = _read_request_log(spark, folder, strict, date_formats)
    base_counts_df = checkpoint(
        count_by(requests_df, "month_start", "borough", "complaint_type")
    )
    tables = {
        "TopCategories": counts.get_top_categories(base_counts_df),
        "MonthlyTrend": counts.compute_monthly_totals(base_counts_df),
        "BoroughCategories": counts.get_top_categories_by_group(
            base_counts_df, "borough"
        ),
    }
    report = Publication(spark, output)
    with report.new_version("Complaint report") as draft:
        run_concurrently(
            spark,
            partial(draft.write_all, tables | reject_tables),
            lambda: draft.write(
                "Boroughs", counts.compute_borough_shares(base_counts_df)
            ),
        )
    return report


def union_report_sections(report: Publication) -> DataFrame:
    """Union the four tables of a complaint report, with one row per section, scope and label."""

    def to_section(
        name: str, df: DataFrame, label_col: str, scope: Column
    ) -> DataFrame:
        return df.select(F.lit(name), scope, label_col, "n", "place")

    citywide_scope = F.lit("all")
    sections = [
        to_section(
            "category", report.read("TopCategories"), "complaint_type", citywide_scope
        ),
        to_section("month", report.read("MonthlyTrend"), "month_label", citywide_scope),
        to_section("borough", report.read("Boroughs"), "borough", citywide_scope),
        to_section(
            "borough_category",
            report.read("BoroughCategories"),
            "complaint_type",
            F.col("borough"),
        ),
    ]
    return reduce(DataFrame.union, sections).toDF(
        "section", "scope", "label", "n", "place"
    )


def quarantine_requests(log_df: DataFrame, output: str) -> Publication:
    """Publish the log rows dropped during cleaning as ``Rejects``."""
    quarantine = Publication(log_df.sparkSession, output)
    with quarantine.new_version("Rejected requests") as draft:
        draft.write("Rejects", cleaning.rejected_requests(log_df))
    return quarantine


class RequestStore:
    """The latest exported state of every request. Merges are idempotent and may be applied in any order.

    An invalid state is stored too, with a null ``created_at``, so that an older valid state cannot replace it. A
    ledger of the exports seen per request keeps ``n_exports`` correct when an export is replayed. The ledger is
    written first, so an interrupted merge can be completed by rerunning it.
    """

    _STATE = ("created_at", "closed_at", *cleaning.LABEL_COLUMNS)

    def __init__(self, spark: SparkSession, root: str):
        ledger_schema = "request_id bigint, exported_at timestamp_ntz"
        state_schema = (
            "request_id bigint, created_at timestamp_ntz, closed_at timestamp_ntz, complaint_type string,"
            " borough string, status string, exported_at timestamp_ntz, n_exports bigint"
        )
        self.ledger = PartitionedTable(
            spark, f"{root}/ledger", ledger_schema, partition_by_id_range("request_id")
        )
        self.states = PartitionedTable(
            spark, f"{root}/states", state_schema, partition_by_id_range("request_id")
        )

    def merge(self, exports: DataFrame) -> None:
        """Upsert exported log rows into the store, keeping the latest state of each request."""
        self.ledger.merge(
            exports.select("request_id", "exported_at"), DataFrame.distinct
        )
        counts_df = (
            self.ledger.read_around(exports)
            .groupBy("request_id")
            .agg(F.count("*").alias("n_exports"))
        )
        timestamps = {
            "created_at": F.when(
                cleaning.has_labels(), read_time(F.col("created_date"))
            ),
            "closed_at": read_time(F.col("closed_date")),
        }
        updates = cleaning.get_latest_exports(
            exports.withColumns(timestamps), *self._STATE
        ).join(counts_df, "request_id")

        def merge_states(existing: DataFrame) -> DataFrame:
            latest = F.max(F.struct("exported_at", *self._STATE)).alias("last")
            merged = (
                existing.unionByName(updates)
                .groupBy("request_id")
                .agg(latest, F.max("n_exports").alias("n_exports"))
            )
            return merged.select("request_id", "last.*", "n_exports")

        self.states.update(exports.select("request_id"), merge_states)

    def read(self) -> DataFrame:
        """Return the requests whose latest export is valid."""
        return self.states.read().filter(F.isnotnull("created_at"))
