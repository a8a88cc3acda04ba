"""Base classes for streaming jobs with an inbox folder, a checkpoint and idempotent micro-batches."""

import hashlib
import threading
import time
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketsquare.sources.csv_folder import (
    ALL_FILES,
    split_texts_into_blocks,
    is_packed,
    read_unpacked_files,
)
from marketsquare.sources.real_files import list_hidden_files, relative_path
from marketsquare.sources.tables import PACKED_FOLDER_SCHEMA
from marketsquare.storage.files import Folder, escape_glob, exact_path_glob
from marketsquare.storage.layouts import PartitionStrategy
from marketsquare.storage.scratch import scratch_scope
from marketsquare.storage.table import PartitionedTable

MAX_FILES_PER_BATCH = 10_000
# By default, Spark ignores new files whose modification time is over a week older than the newest file's.
MAX_FILE_AGE = "36500d"
HIDDEN_FILE_POLL_SECONDS = 10


class StreamJob(ABC):
    """Incrementally processes the Parquet files that land in an inbox folder into the tables under ``output``.

    After a failure, Spark replays the last micro-batch. ``apply`` must be idempotent, reaching the same state
    regardless of which tables were committed before the failure.
    """

    input_schema: str

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = str(output)

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def stream(self, inbox: str, **options) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``apply``."""
        return self.spark.readStream.load(
            exact_path_glob(inbox), "parquet", self.input_schema, **options
        )

    def start(
        self,
        inbox: str,
        every: str | None = None,
        max_files: int | None = MAX_FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"1 minute"``). If unset, stop once caught up.

        If ``max_files`` is None, all pending files are processed in a single micro-batch.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        rate_limit = {"maxFilesPerTrigger": max_files} if max_files else {}
        # Without recursiveFileLookup, Spark reads a batch's files several times if a path contains a bracket or asterisk.
        return (
            self.stream(
                str(inbox),
                maxFileAge=MAX_FILE_AGE,
                recursiveFileLookup=True,
                **rate_limit,
            )
            .writeStream.foreachBatch(self._apply_and_tidy)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def run(self, inbox: str, max_files: int | None = MAX_FILES_PER_BATCH) -> None:
        """Process the files that have arrived since the last run, then stop. This is the entry point for schedulers."""
        self.start(inbox, max_files=max_files).awaitTermination()

    def _apply_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.apply(batch_df, batch_id)

    def table(
        self, name: str, schema: str, layout: PartitionStrategy
    ) -> PartitionedTable:
        """Return the named table under the job's output folder."""
        return PartitionedTable(self.spark, f"{self.output}/{name}", schema, layout)


class CsvStreamJob(StreamJob):
    """A streaming job whose inbox is a packed or unpacked folder of CSV files. Each file is read once, on arrival.

    For an unpacked folder, only the file names are streamed, so the folder reader can still split large files. Spark
    does not list hidden files, so the job writes a marker file for each one and streams those markers too.
    """

    input_schema = PACKED_FOLDER_SCHEMA
    file_pattern = ALL_FILES

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._notes = Folder(spark, f"{self.output}/announced")

    @abstractmethod
    def apply_blocks(self, blocks: DataFrame, batch_id: int) -> None:
        """Update the job's tables with the blocks read from the new files."""

    def stream(self, inbox: str, **options) -> DataFrame:
        if is_packed(inbox):
            return super().stream(inbox, **options)
        self._announce_hidden_files(inbox)
        schema = "path string, modificationTime timestamp, length long, content binary"
        files_df = self.spark.readStream.load(
            escape_glob(inbox), "binaryFile", schema, **options
        )
        visible_names_df = files_df.select(
            relative_path(
                Folder(self.spark, inbox), F.col("_metadata.file_path")
            ).alias("name")
        )
        hidden_names_df = self.spark.readStream.load(
            escape_glob(self._notes.root), "text", wholetext=True, **options
        )
        return visible_names_df.union(hidden_names_df).withColumn("inbox", F.lit(inbox))

    def start(
        self,
        inbox: str,
        every: str | None = None,
        max_files: int | None = MAX_FILES_PER_BATCH,
    ) -> StreamingQuery:
        query = super().start(inbox, every, max_files)

        def poll_hidden_files() -> None:
            while query.isActive:
                self._announce_hidden_files(inbox)
                time.sleep(HIDDEN_FILE_POLL_SECONDS)

        if every and not is_packed(inbox):
            threading.Thread(target=poll_hidden_files, daemon=True).start()
        return query

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if "file_text" in batch_df.columns:
            self.apply_blocks(
                split_texts_into_blocks(batch_df, self.file_pattern), batch_id
            )
        elif new_files := batch_df.collect():
            # The collect is bounded: each of the two sources yields at most ``max_files`` names.
            names = [file.name for file in new_files]
            self.apply_blocks(
                read_unpacked_files(
                    self.spark, new_files[0].inbox, self.file_pattern, names
                ),
                batch_id,
            )

    def _announce_hidden_files(self, inbox: str) -> None:
        self._notes.make_folder()
        for name in list_hidden_files(Folder(self.spark, inbox)):
            marker_name = hashlib.sha256(name.encode()).hexdigest()
            if not self._notes.last_name(marker_name):
                self._notes.add_text(marker_name, name)
