"""Test the CSV folder readers against Python's csv module. All test data is synthetic."""

import csv
import gzip
import io
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketsquare.session import changed_settings
from marketsquare.sources import record_bounds
from marketsquare.sources.csv_folder import (
    split_texts_into_blocks,
    read_columns,
    read_folder,
)
from tests.support import assert_same_rows, make_df, write_text_files

COLUMNS = {"a": "a", "b": "b"}


def parse_with_python(files: dict[str, str]) -> list[tuple]:
    rows = []
    for path, text in files.items():
        header, *records = [
            row
            for row in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
            if row
        ]
        for record_no, record in enumerate(records, 1):
            padded = record + [""] * len(header)
            rows.append(
                (
                    path,
                    record_no,
                    *(padded[header.index(name)] or None for name in COLUMNS),
                )
            )
    return rows


def parse_with_spark(blocks_df):
    records_df = read_columns(blocks_df, COLUMNS, exact_names=True).filter(
        "record_no IS NOT NULL"
    )
    return records_df.select("file_path", "record_no", *COLUMNS)


def generate_adversarial_csv(seed: int, num_records: int) -> str:
    """Generate CSV text with record-like quoted fields, stray quotes, blank lines and mixed LF/CRLF line endings."""
    rng = random.Random(seed)
    fields = (
        "",
        "x",
        '5" pipe',
        '""',
        '"\n"',
        '",\n,"',
        '"a\n\n""b"",\r\n""\n"',
        '"' + "long\n" * 40 + '"',
        "é😀",
    )
    lines = (
        ",".join(rng.choices(fields, k=rng.randrange(5))) for _ in range(num_records)
    )
    return (
        '\ufeff\n"c\nc",b,a\n'
        + "".join(line + rng.choice(("\n", "\r\n")) for line in lines)
        + "last,line"
    )


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.lists(st.text('x ,"\n\ré'), max_size=4), min_size=3), min_size=10
    ),
    st.sampled_from([0, 1]),
)
def test_csv_writer_output_round_trips(spark, tables, quoting):
    files = {}
    for index, rows in enumerate(tables):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows([["b", "other", "a"], *rows])
        files[f"{index}.csv"] = buffer.getvalue()
    blocks_df = split_texts_into_blocks(
        make_df(spark, "file_path string, file_text string", files.items())
    )
    assert_same_rows(parse_with_spark(blocks_df), parse_with_python(files))


def test_malformed_csv_record_boundaries_match_python(spark):
    rng = random.Random(0)
    tokens = ("x", " ", ",", ",", '"', '"', "\n", "\r\n")
    files = {
        f"{index}.csv": "a,b\n" + "".join(rng.choices(tokens, k=40))
        for index in range(1_000)
    }
    blocks_df = split_texts_into_blocks(
        make_df(spark, "file_path string, file_text string", files.items())
    )
    # Field values are not compared: Spark's parser decides how to interpret text after a closing quote.
    assert_same_rows(
        parse_with_spark(blocks_df).drop(*COLUMNS),
        [row[:2] for row in parse_with_python(files)],
    )
    for block in blocks_df.collect():
        expected = [
            row
            for row in csv.reader(io.StringIO(files[block.file_path], newline=""))
            if row
        ]
        assert [
            next(csv.reader([record])) for record in [block.header, *block.records]
        ] == expected


def test_large_field_does_not_overflow_stack(spark):
    files = [("big.csv", 'a,b\n"' + 'say ""x"",\n' * 100_000 + '",end\n')]
    (record,) = parse_with_spark(
        split_texts_into_blocks(
            make_df(spark, "file_path string, file_text string", files)
        )
    ).collect()
    assert (record.a, record.b) == ('say "x",\n' * 100_000, "end")


def test_read_folder_preserves_file_names_and_per_file_headers(spark, tmp_path):
    files = {
        "x (1)+%20.csv": "a,b\n1,2\n",
        "^Y=X[1].csv": "b,c,a\r\n3,4,5",
        "deep/er/z.csv": generate_adversarial_csv(1, 30),
    }
    files |= {
        name: f"a,b\n{name},7"
        for name in ("_b.csv", ".DJI Ø[1]%20.CSV", "deep/_c.csv", ".old/deep/d.csv")
    }
    ignored_files = dict.fromkeys(
        ("_SUCCESS", ".x.csv.swp", "_temporary/0/part-0.csv"), "a,b\n8,9"
    )
    folder = write_text_files(
        tmp_path / "in [box]",
        files | ignored_files | {"empty.csv": "", "_empty.csv": ""},
    )
    blocks_df = read_folder(spark, folder)
    assert_same_rows(parse_with_spark(blocks_df), parse_with_python(files))
    assert_same_rows(
        blocks_df.filter("header IS NULL").select("file_path"),
        [("empty.csv",), ("_empty.csv",)],
    )
    assert_same_rows(
        parse_with_spark(read_folder(spark, f"{folder}/_b.csv")),
        [("_b.csv", 1, "_b.csv", "7")],
    )


@pytest.mark.parametrize(
    "lines_per_chunk, split_bytes",
    [(20_000, "128m"), (2, "200")],
    ids=["small", "large"],
)
def test_decoding_and_decompression_are_independent_of_split_size(
    spark, tmp_path, monkeypatch, lines_per_chunk, split_bytes
):
    monkeypatch.setattr(record_bounds, "LINES_PER_CHUNK", lines_per_chunk)
    latin_1 = b"a,b\n" + b'1,"x\ncaf\xe9 closed"\n2,"caf\xe9"\n' * 20
    contents = {
        "log.csv": latin_1,
        "log.csv.gz": gzip.compress(latin_1),
        "_log.csv.gz": gzip.compress(latin_1),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        actual_df = parse_with_spark(read_folder(spark, tmp_path))
    assert_same_rows(
        actual_df,
        parse_with_python(dict.fromkeys(contents, latin_1.decode(errors="replace"))),
    )


def test_large_file_text_in_parquet_input_is_spread_across_partitions(spark, tmp_path):
    text_expr = "concat('a,b\n', repeat('1,2\n', if(id = 0, 200000, 10))) AS file_text"
    spark.range(64, numPartitions=32).selectExpr(
        "string(id) AS file_path", text_expr
    ).write.save(f"{tmp_path}/in.parquet")
    blocks_df = read_folder(spark, f"{tmp_path}/in.parquet")
    partition_sizes = dict(
        blocks_df.groupBy(F.spark_partition_id())
        .agg(F.sum(F.size("records")))
        .collect()
    )
    assert sum(partition_sizes.values()) == 200_630
    assert (
        max(partition_sizes.values())
        < 2 * 200_630 / spark.sparkContext.defaultParallelism + 20_000
    )


@pytest.mark.parametrize("lines_per_chunk", [1, 7])
def test_large_file_supports_splits_inside_quoted_fields(
    spark, tmp_path, monkeypatch, lines_per_chunk
):
    monkeypatch.setattr(record_bounds, "LINES_PER_CHUNK", lines_per_chunk)
    files = {
        "one.csv": generate_adversarial_csv(2, 300),
        "two.csv": generate_adversarial_csv(3, 100),
        "small.csv": "a,b\n1,2\n",
    }
    folder = write_text_files(tmp_path, files | {"blank.csv": "\n" * 200})
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        blocks_df = read_folder(spark, folder)
        assert_same_rows(parse_with_spark(blocks_df), parse_with_python(files))
        block_counts = dict(blocks_df.groupBy("file_path").count().collect())
    assert block_counts["one.csv"] > 50 and block_counts["blank.csv"] == 1


def test_lenient_header_matching_ignores_case_and_whitespace_and_uses_first_match(
    spark,
):
    files = [
        ("loose.csv", " B ,A,a\n1,2,3\n"),
        ("lacking.csv", "a;b\n1;2\n"),
        ("bare.csv", "a,b"),
    ]
    blocks_df = split_texts_into_blocks(
        make_df(spark, "file_path string, file_text string", files)
    )
    assert_same_rows(
        read_columns(blocks_df, COLUMNS, exact_names=False).drop("has_header"),
        [
            ("loose.csv", None, 1, "2", "1"),
            ("lacking.csv", "a,b", None, None, None),
            ("bare.csv", *[None] * 4),
        ],
    )
