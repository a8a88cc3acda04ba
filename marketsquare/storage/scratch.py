"""Intermediate data in the shared folder named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from marketsquare.storage.files import Folder, RunScopedFolder
from marketsquare.storage.formats import read_files, write_files

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[RunScopedFolder] | None] = ContextVar(
    "made_in_scope", default=None
)
_folder_by_df: WeakKeyDictionary[DataFrame, RunScopedFolder] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory, on storage shared by all executors.

    The setting is optional only in local mode, which falls back to a temporary folder that is deleted on exit.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or not current_dir.startswith(
            f"{Folder(spark, configured_dir).qualified()}/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors share"
            )
        temp_folder = RunScopedFolder(
            spark, f"file:{tempfile.gettempdir()}", "marketsquare"
        )
        sc.setCheckpointDir(temp_folder.root)
        temp_folder.remove_on_exit()
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame, eager: bool = True) -> DataFrame:
    """Checkpoint a DataFrame, preserving its partitioning and order. Best for aggregates and packed rows.

    If ``eager`` is False, the next action on the result writes the checkpoint, which saves a Spark job.
    """
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint(eager)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a Parquet table that is deleted when the application or ``scratch_scope`` ends.

    Best for large tables that several steps read: unlike a checkpoint, it supports column pruning and gives
    the optimiser size statistics.
    """
    spark = rows.sparkSession
    folder = RunScopedFolder(spark, get_shared_folder(spark), "table")
    write_files(rows, folder.root, "parquet")
    if (scope_folders := _scoped_folders.get()) is None:
        folder.remove_on_exit()
    else:
        scope_folders.append(folder)
    materialized_df = read_files(spark, [folder.root], "parquet", rows.schema)
    _folder_by_df[materialized_df] = folder
    return materialized_df


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete results of ``materialize`` early. No later action may depend on them."""
    for df in dfs:
        _folder_by_df.pop(df).remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized inside the block on exit. Long-running jobs need this to free storage."""
    scope_folders: list[RunScopedFolder] = []
    token = _scoped_folders.set(scope_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in scope_folders:
            folder.remove()
