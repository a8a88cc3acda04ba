"""Incrementally update complaint counts from downloads and nightly exports. Late data is never dropped."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsquare.complaints import cleaning, files
from marketsquare.complaints.counts import get_top_categories_by_group
from marketsquare.functions.calendar import day_of
from marketsquare.operators.frequency import count_by, sum_counts_by
from marketsquare.session import run_concurrently
from marketsquare.sources.tables import SCHEMAS
from marketsquare.storage.layouts import (
    SINGLE_PARTITION,
    partition_by_days,
    partition_by_hash,
    partition_by_id_range,
)
from marketsquare.storage.scratch import materialize
from marketsquare.streaming.job import CsvStreamJob, StreamJob

_GROUP_KEY_SCHEMA = "borough string, complaint_type string"


class RequestCounts(CsvStreamJob):
    """Aggregates incoming CSV downloads into ``counts`` by month, borough and complaint type.

    Files with missing columns go to ``skipped_files``, and records with invalid timestamps to ``unreadable_times``.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        raw_schema = ", ".join(
            f"{name} string" for name in files.REQUEST_FILE_COLUMNS.values()
        )
        self.counts = self.table(
            "counts",
            f"month_start date, {_GROUP_KEY_SCHEMA}, n bigint",
            "year(month_start)",
        )
        self.skipped_files = self.table(
            "skipped_files", "file_path string, absent_columns string", SINGLE_PARTITION
        )
        self.unreadable_times = self.table(
            "unreadable_times",
            f"file_path string, record_no bigint, {raw_schema}",
            SINGLE_PARTITION,
        )

    def apply_blocks(self, blocks: DataFrame, batch_id: int) -> None:
        records_df = materialize(files.parse_request_records(blocks))
        keys = ("month_start", "borough", "complaint_type")
        batch_counts_df = count_by(files.to_typed_requests(records_df), *keys)
        run_concurrently(
            self.spark,
            partial(
                self.counts.merge,
                batch_counts_df,
                lambda counts_df: sum_counts_by(counts_df, *keys),
                batch_id,
            ),
            partial(
                self.skipped_files.append, files.skipped_files(records_df), batch_id
            ),
            partial(
                self.unreadable_times.append,
                files.unreadable_times(records_df),
                batch_id,
            ),
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class OpenRequests(StreamJob):
    """Maintains ``open_counts`` by borough and complaint type as later exports close or relabel requests.

    ``states`` stores the latest export per request ID; ``open_since`` is null unless that export is valid and open.
    A group's oldest creation time cannot be updated incrementally when a request leaves, so ``open_requests`` also
    stores the open requests by group, and each batch recomputes only the groups that its requests enter or leave.
    """

    input_schema = SCHEMAS["service_requests"]
    _KEYS = ("borough", "complaint_type")
    _STATE = (*_KEYS, "open_since")

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        state_schema = f"request_id bigint, exported_at timestamp_ntz, {_GROUP_KEY_SCHEMA}, open_since timestamp_ntz"
        counts_schema = (
            f"{_GROUP_KEY_SCHEMA}, n_open bigint, oldest_created_at timestamp_ntz"
        )
        self.states = self.table(
            "states", state_schema, partition_by_id_range("request_id")
        )
        self.open_requests = self.table(
            "open_requests", state_schema, partition_by_hash(*self._KEYS)
        )
        self.open_counts = self.table(
            "open_counts", counts_schema, partition_by_hash(*self._KEYS)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        open_since = F.when(
            cleaning.has_labels() & ~cleaning.is_closed(), F.col("created_at")
        )
        exports_df = (
            cleaning.with_created_at(batch_df)
            .withColumn("open_since", open_since)
            .select(self.states.schema.names)
        )
        old_states_df = self.states.read_around(batch_df).join(
            batch_df.select("request_id").distinct(), "request_id", "left_semi"
        )
        new_states_df = materialize(
            cleaning.get_latest_exports(
                old_states_df.unionByName(exports_df), *self._STATE
            )
        )
        affected_groups_df = materialize(
            old_states_df.unionByName(new_states_df)
            .filter(F.isnotnull("open_since"))
            .select(*self._KEYS)
            .distinct()
        )

        open_df = new_states_df.filter(F.isnotnull("open_since"))
        self.open_requests.update(
            affected_groups_df.union(open_df.select(*self._KEYS)),
            lambda existing_df: existing_df.join(
                new_states_df, "request_id", "left_anti"
            ).unionByName(open_df),
        )
        counts = self.open_requests.read_around(affected_groups_df).groupBy(*self._KEYS)
        counts = counts.agg(
            F.count("*").alias("n_open"), F.min("open_since").alias("oldest_created_at")
        )
        self.open_counts.replace(
            affected_groups_df,
            counts.join(affected_groups_df, list(self._KEYS), "left_semi"),
        )
        # Write the states last, so that a replayed batch still finds the groups that its requests have left.
        self.states.replace(new_states_df.select("request_id"), new_states_df)

    def result(self) -> DataFrame:
        return self.open_counts.read()


class TrendingCategories(StreamJob):
    """Maintains ``leaders``, the top three complaint types per borough in each sliding window (7 days by default).

    Each batch is pre-aggregated by day, then added to ``window_counts`` for every window that contains that
    day. Only the affected date partitions are re-ranked.
    """

    input_schema = SCHEMAS["service_requests"]

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window_days: int = 7,
        partition_days: int = 91,
    ):
        super().__init__(spark, output)
        self.window_days = window_days
        layout = partition_by_days("last_day", partition_days)
        leaders_schema = "last_day date, borough string, place bigint, complaint_type string, n bigint"
        self.window_counts = self.table(
            "window_counts", f"last_day date, {_GROUP_KEY_SCHEMA}, n bigint", layout
        )
        self.leaders = self.table("leaders", leaders_schema, layout)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        day = day_of(F.col("created_at")).alias("day")
        keys = ("last_day", "borough", "complaint_type")
        batch_counts_df = (
            materialize(
                count_by(
                    cleaning.clean_requests(batch_df), day, "borough", "complaint_type"
                )
            )
            .withColumn(
                "days_later",
                F.explode(F.sequence(F.lit(0), F.lit(self.window_days - 1))),
            )
            .withColumn("last_day", F.date_add("day", "days_later"))
            .select(*keys, "n")
        )
        self.window_counts.merge(
            batch_counts_df, lambda counts_df: sum_counts_by(counts_df, *keys), batch_id
        )
        ranked_df = get_top_categories_by_group(
            self.window_counts.read_around(batch_counts_df), "last_day", "borough"
        )
        self.leaders.update(batch_counts_df, lambda _: ranked_df)

    def result(self) -> DataFrame:
        return self.leaders.read()
