"""A mutable table that is updated by replacing the affected partitions in a single commit."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketsquare.errors import CommitConflict
from marketsquare.operators.joins import null_safe_join
from marketsquare.storage.formats import read_files, write_files
from marketsquare.storage.layouts import (
    SINGLE_PARTITION,
    PartitionStrategy,
    Partitioning,
)
from marketsquare.storage.versions import Version, VersionedFolder

UpdateFn = Callable[[DataFrame], DataFrame]


class PartitionedTable(VersionedFolder):
    """A Parquet or CSV table. Commits record its partitioning and format, so any later job can read or update it.

    Writes that pass the ``batch_id`` of a streaming micro-batch are idempotent: they take effect once, even if
    Spark replays the batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        layout: PartitionStrategy,
        file_format: str = "parquet",
    ):
        super().__init__(spark, root)
        self.schema = StructType.fromDDL(schema)
        self._layout = layout
        self._first_details = {
            "schema": schema,
            "format": file_format,
            "batch_id": None,
        }

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        version = self.current()
        return self._read(version, version.folders)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read only the partitions of the current version that the rows of ``df`` map to."""
        version = self.current()
        return self._read(
            version, _get_partition_folders(version, _count_by_partition(version, df))
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        base_version = self.current()
        self._swap(base_version, base_version.folders, df, self._choose(df))

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows without rewriting existing data."""
        base_version = self.current()
        if not self._has_batch(base_version, batch_id):
            self._swap(
                base_version,
                [],
                df,
                _get_partitioning(base_version) or self._choose(df),
                batch_id,
            )

    def update(
        self, changes_df: DataFrame, update_fn: UpdateFn, batch_id: int | None = None
    ) -> None:
        """Rewrite the partitions that ``changes_df`` maps to by applying ``update_fn`` to their existing rows.

        ``changes_df`` must have a row for every added row. Once these exceed the headroom, the partitioning is
        recomputed. If it changes, which requires the table to grow severalfold, all partitions are rewritten.
        """
        base_version = self.current()
        if self._has_batch(base_version, batch_id):
            return
        counts = _count_by_partition(base_version, changes_df)
        affected_folders = _get_partition_folders(base_version, counts)
        partitioning = _get_partitioning(base_version) or self._choose(changes_df)
        if partitioning.headroom is not None:
            partitioning = partitioning._replace(
                headroom=partitioning.headroom - sum(counts.values())
            )
            if partitioning.headroom < 0:
                partitioning = self._choose(
                    self._read(base_version, base_version.folders)
                    .select(changes_df.columns)
                    .union(changes_df)
                )
                affected_folders = (
                    affected_folders
                    if partitioning.expression
                    == _get_partitioning(base_version).expression
                    else base_version.folders
                )
        self._swap(
            base_version,
            affected_folders,
            update_fn(self._read(base_version, affected_folders)),
            partitioning,
            batch_id,
        )

    def merge(
        self,
        df: DataFrame,
        merge_fn: UpdateFn,
        batch_id: int | None = None,
        around: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` into the table; ``merge_fn`` reduces the existing and new rows to one row per key.

        Finding the affected partitions requires a scan of ``df``. If the layout is a fixed expression, pass ``around``
        to scan instead a smaller DataFrame that maps to the same partitions.
        """
        self.update(
            df if around is None else around,
            lambda existing_df: merge_fn(existing_df.unionByName(df)),
            batch_id,
        )

    def replace(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete the existing rows that match ``keys_df`` and insert ``df``."""

        def delete_and_insert(existing_df: DataFrame) -> DataFrame:
            unmatched_df = null_safe_join(
                existing_df, keys_df, keys_df.columns, "left_anti"
            )
            return unmatched_df.unionByName(df.select(self.schema.names))

        self.update(keys_df.union(df.select(keys_df.columns)), delete_and_insert)

    def _choose(self, df: DataFrame) -> Partitioning:
        return (
            self._layout(df) if callable(self._layout) else Partitioning(self._layout)
        )

    def _has_batch(self, base_version: Version, batch_id: int | None) -> bool:
        last_batch_id = base_version.details.get("batch_id")
        if batch_id is None or last_batch_id is None:
            return False
        if batch_id < last_batch_id:
            raise CommitConflict(
                f"{self.root} holds batch {last_batch_id}, but the stream is back at {batch_id}"
            )
        return batch_id == last_batch_id

    def _read(self, version: Version, folders: list[str]) -> DataFrame:
        file_format = (self._first_details | version.details)["format"]
        return read_files(
            self.spark,
            [self.path(folder) for folder in folders],
            file_format,
            self.schema,
        )

    def _swap(
        self,
        base_version: Version,
        old_folders: list[str],
        df: DataFrame,
        partitioning: Partitioning,
        batch_id: int | None = None,
    ) -> None:
        """Write ``df`` and commit a version in which it replaces ``old_folders``."""
        details = (
            self._first_details | base_version.details | {"partitioning": partitioning}
        )
        if batch_id is not None:
            details["batch_id"] = batch_id
        partitioned_df = df.select(
            *self.schema.names, F.expr(partitioning.expression).alias("part")
        )
        if partitioning.expression != SINGLE_PARTITION:
            # Rebalance to write few files per partition while still splitting large partitions across tasks.
            partitioned_df = partitioned_df.hint("rebalance", "part")
        target = self.new_data_folder("rows")
        write_files(partitioned_df, target.root, details["format"], ["part"])
        new_folders = {f"data/{target.name}/{name}" for name in target.names("part=*")}
        self.commit(
            base_version,
            details,
            set(base_version.folders).difference(old_folders) | new_folders,
            [target],
        )


def read_partitioned_table(spark: SparkSession, root: str) -> DataFrame | None:
    """Read the ``PartitionedTable`` at ``root`` using its committed schema, or return None if there is none."""
    schema = VersionedFolder(spark, root).current().details.get("schema")
    return (
        None
        if schema is None
        else PartitionedTable(spark, root, schema, SINGLE_PARTITION).read()
    )


def _get_partitioning(version: Version) -> Partitioning | None:
    return Partitioning(*version.details["partitioning"]) if version.folders else None


def _count_by_partition(version: Version, df: DataFrame) -> dict[str, int]:
    if not version.folders:
        return {}
    return dict(
        df.groupBy(F.expr(_get_partitioning(version).expression).cast("string"))
        .count()
        .collect()
    )


def _get_partition_folders(version: Version, partitions: Collection[str]) -> list[str]:
    return [
        folder
        for folder in version.folders
        if folder.rpartition("part=")[2] in partitions
    ]
