"""Test atomic publication, partitioned tables and scratch space."""

from collections import defaultdict
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketsquare.errors import CommitConflict, InputError
from marketsquare.operators.frequency import sum_counts_by
from marketsquare.session import changed_settings, run_concurrently
from marketsquare.storage import versions
from marketsquare.storage.layouts import partition_by_hash, partition_by_id_range
from marketsquare.storage.publication import Publication
from marketsquare.storage.scratch import materialize, scratch_scope, get_shared_folder
from marketsquare.storage.table import PartitionedTable
from tests.awkward_data import EDGE_CASE_TICKERS
from tests.support import assert_same_rows, make_df, count_rewritten_rows

COUNTS_SCHEMA = "key int, n bigint"


@pytest.fixture
def counts(spark, tmp_path):
    table = PartitionedTable(
        spark, tmp_path / "counts [1]", COUNTS_SCHEMA, "pmod(coalesce(key, 0), 3)"
    )
    table.overwrite(make_df(spark, COUNTS_SCHEMA, [(None, 1), (1, 1), (2, 1), (4, 1)]))
    return table


def read_around_key(table: PartitionedTable, key: int) -> DataFrame:
    return table.read_around(make_df(table.spark, "key int", [(key,)]))


def test_new_version_replaces_all_tables_with_snapshot_isolation(spark, tmp_path):
    output = Publication(spark, tmp_path)
    with output.new_version("First") as draft:
        draft.write_all({"kept": spark.range(2), "dropped": spark.range(1)})
    snapshot_df = output.read("kept")
    with output.new_version("Second", datetime(2024, 5, 6, 7, 8, 9)) as draft:
        draft.write("kept", spark.range(3), "csv")

    assert output.table_names() == ["kept"]
    assert (output.read("kept").count(), snapshot_df.count()) == (3, 2)
    assert [output.current().details[key] for key in ("title", "generated_at")] == [
        "Second",
        "2024-05-06 07:08",
    ]
    assert (
        len(output.unused_paths()) == 3
        and output.location("kept") not in output.unused_paths()
    )
    with pytest.raises(InputError, match="no table 'dropped'"):
        output.read("dropped")


def test_failed_version_is_rolled_back(spark, tmp_path):
    output = Publication(spark, tmp_path)
    with output.new_version("Good") as draft:
        draft.write("rows", spark.range(2))
    with pytest.raises(ZeroDivisionError), output.new_version("Bad") as draft:
        draft.write("rows", spark.range(5))
        raise ZeroDivisionError
    assert output.read("rows").count() == 2 and output.unused_paths() == []


def test_concurrent_write_raises_conflict_on_second_commit(spark, tmp_path):
    output = Publication(spark, tmp_path)
    with pytest.raises(CommitConflict), output.new_version("Slow"), output.new_version(
        "Fast"
    ):
        pass
    assert output.current().details["title"] == "Fast"


def test_csv_round_trip_preserves_strings_and_doubles(spark, tmp_path):
    rows = [
        (text, 0.1 + 0.2 * index)
        for index, text in enumerate(
            (*EDGE_CASE_TICKERS, "#x", "a\\", "\r", " b\t", '""')
        )
    ]
    table = PartitionedTable(spark, tmp_path, "text string, number double", "0", "csv")
    table.overwrite(make_df(spark, "text string, number double", rows))
    assert_same_rows(table.read(), rows)


def test_replace_rewrites_only_affected_partitions(spark, counts):
    unaffected_files = read_around_key(counts, 2).inputFiles()
    counts.replace(
        make_df(spark, "key int", [(None,), (1,)]),
        make_df(spark, COUNTS_SCHEMA, [(1, 7), (1, 8)]),
    )
    assert_same_rows(counts.read(), [(1, 7), (1, 8), (2, 1), (4, 1)])
    assert read_around_key(counts, 2).inputFiles() == unaffected_files
    assert [Path(path).name for path in counts.unused_paths()] == [
        "000000000001.json",
        "part=0",
        "part=1",
    ]


def test_skewed_partition_is_written_by_multiple_tasks(spark, counts):
    with changed_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    ):
        counts.overwrite(
            spark.range(100_000, numPartitions=8).selectExpr(
                "int(least(id, 2)) AS key", "id AS n"
            )
        )
    assert (
        len(read_around_key(counts, 2).inputFiles()) >= 4
        and len(read_around_key(counts, 1).inputFiles()) == 1
    )


def test_merge_is_idempotent_per_batch_id(spark, counts):
    batch_df = make_df(spark, COUNTS_SCHEMA, [(1, 10)])
    for batch_id in (0, 0, 1, 1):
        counts.merge(batch_df, lambda df: sum_counts_by(df, "key"), batch_id)
    assert_same_rows(read_around_key(counts, 1), [(1, 21), (4, 1)])
    with pytest.raises(CommitConflict, match="back at 0"):
        counts.append(batch_df, 0)


def test_failed_merge_leaves_table_readable(spark, counts):
    with pytest.raises(PySparkException, match="disk full"):
        counts.merge(
            make_df(spark, COUNTS_SCHEMA, [(1, 10)]),
            lambda df: df.filter(F.raise_error("disk full").isNull()),
        )
    assert counts.read().count() == 4


def test_retention_only_removes_versions_from_current_run(spark, tmp_path, monkeypatch):
    def publish() -> Path:
        with Publication(spark, tmp_path).new_version("Report") as draft:
            draft.write("rows", spark.range(1, numPartitions=1))
        return Path(Publication(spark, tmp_path).location("rows"))

    previous_run_path = publish()
    monkeypatch.setattr(versions, "_written", defaultdict(dict))
    current_run_paths = [publish() for _ in range(versions.RETAINED_VERSIONS + 2)]
    assert set((tmp_path / "data").iterdir()) == {
        previous_run_path,
        *current_run_paths[2:],
    }
    assert len(list(tmp_path.glob("commits/*.json"))) == 1 + versions.RETAINED_VERSIONS


def test_reopened_table_keeps_original_partitioning_and_format(spark, counts):
    reopened_table = PartitionedTable(
        spark, counts.root, COUNTS_SCHEMA, "pmod(key, 100)", "csv"
    )
    reopened_table.merge(
        make_df(spark, COUNTS_SCHEMA, [(4, 10)]), lambda df: sum_counts_by(df, "key")
    )
    assert_same_rows(read_around_key(counts, 1), [(1, 1), (4, 11)])


def test_merging_new_ids_does_not_rewrite_older_range_partitions(spark, tmp_path):
    table = PartitionedTable(spark, tmp_path, "id bigint", partition_by_id_range("id"))
    table.merge(spark.range(0, 100_000, 5), DataFrame.distinct)
    assert (
        count_rewritten_rows(
            table,
            lambda: table.merge(spark.range(99_000, 105_000, 5), DataFrame.distinct),
        )
        < 2_000
    )
    assert table.read().count() == 21_000


def test_hash_partition_count_grows_with_table_size(spark, tmp_path):
    table = PartitionedTable(spark, tmp_path, "id bigint", partition_by_hash("id"))
    partition_counts = []
    for start, end in (
        (0, 100),
        (100, 150),
        (150, 4_000),
        (4_000, 5_000),
        (5_000, 16_000),
    ):
        table.merge(spark.range(start, end), DataFrame.distinct)
        partition_counts.append(len(table.current().folders))
    assert partition_counts == [1, 1, 4, 4, 8]
    assert_same_rows(table.read(), spark.range(16_000))


def test_shared_folder_uses_session_checkpoint_dir(spark, tmp_path):
    original_dir = get_shared_folder(spark)
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    try:
        assert get_shared_folder(session).startswith(f"file:{tmp_path}/")
        assert get_shared_folder(session) == get_shared_folder(session)
    finally:
        spark.sparkContext.setCheckpointDir(original_dir.rpartition("/")[0])


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        (scratch_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        file_path = Path(urlparse(scratch_df.inputFiles()[0]).path)
        assert (
            file_path.is_relative_to(urlparse(get_shared_folder(spark)).path)
            and file_path.exists()
        )
    assert not file_path.parent.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
