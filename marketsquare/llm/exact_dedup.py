"""Exact deduplication with stateful Structured Streaming, using only DataFrame operations.

For each digest, the RocksDB state store holds the row count, the smallest id, and the locator (file and row index)
of the first row seen, called the ``witness``. There is no watermark, so state never expires. Texts are never stored
in the state. When a row matches an existing digest, both texts are fetched by locator and compared in full to
detect hash collisions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketsquare.llm.frames import (
    salted_group_join,
    add_surrogate_key,
    unwrap_with_results,
)
from marketsquare.operators.joins import broadcast_if_small, salted_join
from marketsquare.session import clone_session
from marketsquare.storage.files import (
    Folder,
    RunScopedFolder,
    escape_glob,
    exact_path_glob,
)
from marketsquare.storage.formats import write_files
from marketsquare.storage.scratch import materialize, scratch_scope, get_shared_folder

# Skip file pruning by path when the texts to fetch span more than this many files.
MAX_NAMED_FILES = 10_000

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Otherwise each state store preallocates megabytes of disk, regardless of how many keys it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Micro-batches are few and large, so state stores can release their memory after each commit.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
_LOCATOR_TYPE = "struct<file: string, row: long>"
_CANONICAL_ROW_TYPE = (
    f"struct<unnamed: boolean, doc_id: long, locator: {_LOCATOR_TYPE}>"
)
_LEDGER_SCHEMAS = {
    "rows/kind=arrival": f"digest string, doc_id long, locator {_LOCATOR_TYPE}",
    "rows/kind=state": f"digest string, group_size long, keeper {_CANONICAL_ROW_TYPE}, witness {_LOCATOR_TYPE}",
    "collisions": f"digest string, locator {_LOCATOR_TYPE}, content string",
}


def normalize_whitespace(text: Column) -> Column:
    """Collapse each whitespace run to one space and treat null as empty. The regex skips single spaces."""
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )


def sha256(content: Column) -> Column:
    """Return the SHA-256 hash as lowercase hex. This is the default digest function."""
    return F.sha2(content, 256)


class ExactDeduplicator:
    """Incrementally deduplicates the Parquet documents in ``inbox``, storing its state and results in ``folder``.

    Input files must not change once written. Texts are compared after ``normalize_whitespace``, so null and empty
    texts form one group. The row with the smallest id is kept; null ids sort last, and ties are broken by file and
    row index. ``digest`` may be a weak hash function: different texts with colliding digests are never merged.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        schema: StructType | str = "doc_id long, text string",
        digest: Callable[[Column], Column] = sha256,
        files_per_batch: int = 10_000,
    ):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.schema = schema
        self.digest = digest
        self.files_per_batch = files_per_batch
        self._pattern = exact_path_glob(str(inbox))

    def update(self) -> "ExactDeduplicator":
        """Ingest the files added since the last call, whether it ran in this Spark application or an earlier one."""
        reader = clone_session(self.spark, _ROCKSDB_STATE_CONF).readStream.schema(
            self.schema
        )
        source = reader.option("maxFilesPerTrigger", self.files_per_batch).option(
            "maxFileAge", "36500d"
        )
        # Without recursiveFileLookup, Spark reads a batch's files repeatedly if a path contains a bracket or asterisk.
        source = source.parquet(self._pattern, recursiveFileLookup=True)
        hashed_rows = source.select(
            self.digest(normalize_whitespace(F.col("text")))
            .cast("string")
            .alias("digest"),
            F.col("doc_id").cast("long"),
            _row_locator(source),
        )
        # Order by batch time first, so that a digest's first-seen row is unchanged when a smaller id arrives later.
        first_seen = F.min(F.struct("batch_time", "locator"))["locator"].alias(
            "witness"
        )
        state = (
            hashed_rows.withColumn("batch_time", F.current_timestamp())
            .groupBy("digest")
            .agg(*_group_aggregates(), first_seen)
        )
        streams = hashed_rows.withColumn("kind", F.lit("arrival")), state.withColumn(
            "kind", F.lit("state")
        )
        writer = (
            streams[0]
            .unionByName(streams[1], allowMissingColumns=True)
            .writeStream.outputMode("update")
        )
        writer = writer.option(
            "checkpointLocation", self.folder.path("checkpoint")
        ).trigger(availableNow=True)
        writer.foreachBatch(self._record).start().awaitTermination()
        return self

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator`` per ingested row."""
        hashed_rows, states, collisions = (
            self._ledger(name) for name in _LEDGER_SCHEMAS
        )
        latest_state = F.max(F.struct("group_size", "keeper")).alias("state")
        duplicate_groups = (
            states.filter("group_size > 1").groupBy("digest").agg(latest_state)
        )
        singleton_state = F.struct(
            F.lit(1).cast("long").alias("group_size"),
            _candidate_struct().alias("keeper"),
        )
        result = salted_group_join(
            hashed_rows, duplicate_groups, "digest", "left", "locator"
        )
        result = result.withColumn(
            "state", F.coalesce("state", singleton_state)
        ).select(*hashed_rows.columns, "state.*")
        if not collisions.isEmpty():
            colliding_digests = broadcast_if_small(
                collisions.select("digest").distinct()
            )
            colliding_rows = hashed_rows.join(colliding_digests, "digest").join(
                collisions.drop("digest"), "locator", "left"
            )
            colliding_rows = colliding_rows.withColumn(
                "variant", F.struct("content")
            ).drop("content")
            content_groups = colliding_rows.groupBy("digest", "variant").agg(
                *_group_aggregates()
            )
            regrouped = salted_join(
                colliding_rows, content_groups, ["digest", "variant"], "locator"
            ).drop("variant")
            result = result.join(colliding_digests, "digest", "left_anti").unionByName(
                regrouped
            )
        is_kept = F.col("locator") == F.col("keeper.locator")
        keep_id = F.col("keeper.doc_id").alias("keep_id")
        return result.select(
            "doc_id", keep_id, "group_size", is_kept.alias("kept"), "digest", "locator"
        )

    def survivors(self) -> DataFrame:
        """Return the deduplicated rows with all input columns."""
        source = self._stored()
        records = source.select(F.struct("*").alias("record"), _row_locator(source))
        return records.join(
            self.decisions().filter("kept"), "locator", "left_semi"
        ).select("record.*")

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            self._pattern, recursiveFileLookup=True
        )

    def _ledger(self, name: str, batch_glob: str = "batch-*") -> DataFrame:
        if self.folder.last_name(f"{batch_glob}/{name}") is None:
            return self.spark.sql(
                f"SELECT inline(CAST(array() AS array<struct<{_LEDGER_SCHEMAS[name]}>>))"
            )
        return self.spark.read.schema(_LEDGER_SCHEMAS[name]).parquet(
            f"{escape_glob(self.folder.root)}/{batch_glob}/{name}"
        )

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Stage a micro-batch's results and commit them by renaming. A replayed batch only restores the state."""
        staging = RunScopedFolder(self.spark, self.folder.root, "draft")
        write_files(batch_df, staging.path("rows"), "parquet", ["kind"])
        hashed_rows = self._ledger("rows/kind=arrival", staging.name)
        states = self._ledger("rows/kind=state", staging.name)
        with scratch_scope():
            duplicate_groups = states.filter("group_size > 1").select(
                "digest", "witness"
            )
            matches = salted_join(
                hashed_rows.drop("doc_id"), duplicate_groups, ["digest"], "locator"
            ).filter("locator != witness")
            write_files(
                self._collisions(materialize(matches)),
                staging.path("collisions"),
                "parquet",
            )
        if not self.folder.move(staging.name, f"batch-{batch_id}"):
            staging.remove()

    def _collisions(self, matches: DataFrame) -> DataFrame:
        """Return the hash collisions: matches whose content differs from the first row seen with the same digest."""
        locators = broadcast_if_small(
            matches.select(
                F.explode(F.array("locator", "witness")).alias("locator")
            ).distinct()
        )
        files = [
            row.file
            for row in locators.select("locator.file")
            .distinct()
            .limit(MAX_NAMED_FILES + 1)
            .collect()
        ]
        source = self._stored()
        if len(files) <= MAX_NAMED_FILES:
            source = source.filter(
                source.metadataColumn("_metadata")["file_path"].isin(files)
            )
        texts = source.select(_row_locator(source), "text").join(
            locators, "locator", "left_semi"
        )
        contents = materialize(
            texts.select(
                "locator", normalize_whitespace(F.col("text")).alias("content")
            )
        )
        pairs = matches.join(contents, "locator", "left")
        pairs = salted_join(
            pairs, contents.toDF("witness", "known"), ["witness"], "locator", "left"
        )
        missing_row_error = F.raise_error(
            "A file that the deduplication state refers to has changed or gone"
        )
        return pairs.filter(
            F.coalesce(F.col("content") != F.col("known"), missing_row_error)
        ).select("digest", "locator", "content")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """Remove exact duplicates from a DataFrame using ``ExactDeduplicator``.

    The texts are first written to a temporary directory so that each has a locator. That directory and the
    streaming state are deleted afterwards.
    """
    spark = docs.sparkSession
    records = add_surrogate_key(docs)
    work_dir = RunScopedFolder(spark, get_shared_folder(spark), "exact-dedup")
    write_files(
        records.selectExpr("key AS doc_id", "record.text"),
        work_dir.path("inbox"),
        "parquet",
    )
    decisions = (
        ExactDeduplicator(spark, work_dir.path("inbox"), work_dir.path("state"))
        .update()
        .decisions()
    )
    duplicate_keys = broadcast_if_small(
        decisions.filter("NOT kept").selectExpr("doc_id AS key")
    )
    work_dir.remove()
    return unwrap_with_results(records.join(duplicate_keys, "key", "left_anti"))


def _row_locator(df: DataFrame) -> Column:
    metadata = df.metadataColumn("_metadata")
    return F.struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    ).alias("locator")


def _candidate_struct() -> Column:
    """Build a row's sort key as a struct. The row with the smallest key in each group is kept."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "locator")


def _group_aggregates() -> tuple[Column, Column]:
    return F.count("*").alias("group_size"), F.min(_candidate_struct()).alias("keeper")
