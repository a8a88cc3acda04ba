import pyarrow.parquet as pq
from pyspark.sql import functions as F

from marketsquare.llm.exact_dedup import ExactDeduplicator
from tests.support import make_arrow_table, assert_same_rows


def write_inbox_file(input_dir, *rows):
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table("doc_id long, text string", rows),
        input_dir / f"part {len(list(input_dir.iterdir()))}.parquet",
    )


def update_and_get_decisions(deduplicator):
    return (
        deduplicator.update()
        .decisions()
        .select("doc_id", "keep_id", "group_size", "kept")
    )


def test_handles_whitespace_nulls_and_duplicate_rows(spark, tmp_path):
    input_dir = tmp_path / "in, [box]"
    write_inbox_file(
        input_dir,
        (3, "a  b"),
        (2, "a\t\r\nb"),
        (4, "a b "),
        (5, "a b"),
        (7, None),
        (6, ""),
        (None, "a b"),
    )
    write_inbox_file(input_dir, (8, "twice"), (8, "twice"), (None, "alone"))
    deduplicator = ExactDeduplicator(spark, input_dir, str(tmp_path / "state"))
    expected = [
        (2, 2, 3, True),
        (3, 2, 3, False),
        (None, 2, 3, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
    ]
    expected += [
        (6, 6, 2, True),
        (7, 6, 2, False),
        (8, 8, 2, True),
        (8, 8, 2, False),
        (None, None, 1, True),
    ]
    assert_same_rows(update_and_get_decisions(deduplicator), expected)
    assert deduplicator.survivors().count() == 6


def test_state_persists_across_restart_and_batch_replay(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    state_dir = tmp_path / "state"
    write_inbox_file(input_dir, (5, "old"), (6, "other"))
    ExactDeduplicator(spark, input_dir, str(state_dir)).update()
    # Simulate a crash by deleting the commit marker, which forces the batch to be replayed.
    for marker in (state_dir / "checkpoint" / "commits").iterdir():
        marker.unlink()
    write_inbox_file(input_dir, (1, "old"), (9, "other"), (10, "new"))
    expected = [
        (1, 1, 2, True),
        (5, 1, 2, False),
        (6, 6, 2, True),
        (9, 6, 2, False),
        (10, 10, 1, True),
    ]
    assert_same_rows(
        update_and_get_decisions(ExactDeduplicator(spark, input_dir, str(state_dir))),
        expected,
    )
    assert "RocksDB" in (state_dir / "checkpoint" / "offsets" / "1").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, tmp_path):
    write_inbox_file(tmp_path / "inbox", (4, "aaa"), (5, "bbb"), (6, "cc"))
    write_inbox_file(tmp_path / "inbox", (1, "bbb"), (2, "ddd"), (7, "aaa"), (8, "cc"))
    deduplicator = ExactDeduplicator(
        spark,
        tmp_path / "inbox",
        str(tmp_path / "state"),
        digest=F.length,
        files_per_batch=1,
    )
    expected = [
        (1, 1, 2, True),
        (5, 1, 2, False),
        (2, 2, 1, True),
        (4, 4, 2, True),
        (7, 4, 2, False),
    ]
    assert_same_rows(
        update_and_get_decisions(deduplicator),
        [*expected, (6, 6, 2, True), (8, 6, 2, False)],
    )
