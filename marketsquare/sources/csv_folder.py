"""Read a folder of CSV files, each with its own header.

A folder is either a file system directory or *packed*: a Parquet table, with a path that ends in ``.parquet``,
that has one row per file. Packing avoids the small files problem when there are millions of files. A single file
is treated as a folder containing only that file. All of these are read as *blocks*:

* ``file_path``: the path relative to the folder,
* ``header``: the file's first record, null if it has none,
* ``records``: a batch of consecutive data records,
* ``records_before``: the number of data records in the file before this block.

Every file has at least one block, and a large file has many, so that its records are parsed in parallel. Unpacked
files are decoded the same way regardless of size, and decompressed according to their extension.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsquare.errors import InputError
from marketsquare.functions import csv
from marketsquare.functions.text import null_if_empty, strip
from marketsquare.operators.joins import broadcast_if_small
from marketsquare.operators.projection import with_pushdown_barrier
from marketsquare.sources.real_files import FileScan
from marketsquare.sources.record_bounds import pack_lines, align_chunks_to_records
from marketsquare.sources.tables import PACKED_FOLDER_SCHEMA
from marketsquare.storage.files import Folder, escape_glob
from marketsquare.storage.scratch import materialize

ALL_FILES = ""
RECORDS_PER_BLOCK = 2_000
TEXT_BYTES_PER_TASK = 64 * 2**20

# Spark's CSV parser needs a fixed field count, so the ``header`` column stores an upper bound under this metadata key.
_MAX_FIELDS_COLUMN = "most_fields"
_SPARK_MAX_COLUMNS = 20_480


def is_packed(folder: str) -> bool:
    """Return whether the path refers to a packed folder."""
    return str(folder).rstrip("/").endswith(".parquet")


def read_folder(
    spark: SparkSession, folder: str, pattern: str = ALL_FILES
) -> DataFrame:
    """Recursively read, as blocks, the files whose relative path matches the regular expression ``pattern``."""
    if not is_packed(folder):
        return read_unpacked_files(spark, folder, pattern)
    if not Folder(spark, folder).exists():
        raise InputError(f"{folder} does not exist")
    return split_texts_into_blocks(
        spark.read.schema(PACKED_FOLDER_SCHEMA).parquet(escape_glob(str(folder))),
        pattern,
    )


def read_unpacked_files(
    spark: SparkSession,
    folder: str,
    pattern: str = ALL_FILES,
    paths: Sequence[str] | None = None,
) -> DataFrame:
    """Read an unpacked folder's files as blocks, optionally limited to the given relative ``paths``."""
    # Without ``lineSep``, a lone carriage return would also terminate a line.
    scan = FileScan(spark, folder, "text", paths, lineSep="\n")
    matches_pattern = F.col("file_path").rlike(pattern)
    chunks = align_chunks_to_records(
        materialize(scan.named(pack_lines(scan.rows())).filter(matches_pattern))
    )
    is_first_chunk = F.col("earlier_records") == 0
    text = F.col("text")
    headers = chunks.filter(is_first_chunk).select(
        "file_path", csv.first_record(text).alias("header")
    )
    headers = broadcast_if_small(
        scan.listing().filter(matches_pattern).join(headers, "file_path", "left")
    )
    (max_fields,) = headers.agg(_max_field_count(F.col("header"))).first()

    blocks = with_pushdown_barrier(
        chunks.join(headers, "file_path"), records=csv.split_records(text)
    ).select(
        "file_path",
        "header",
        F.greatest(F.col("earlier_records") - 1, F.lit(0)).alias("records_before"),
        F.slice(
            "records", F.when(is_first_chunk, 2).otherwise(1), F.size("records")
        ).alias("records"),
    )
    blocks = blocks.unionByName(
        headers.filter(F.isnull("header")), allowMissingColumns=True
    )
    return blocks.withMetadata("header", {_MAX_FIELDS_COLUMN: max_fields})


def split_texts_into_blocks(files: DataFrame, pattern: str = ALL_FILES) -> DataFrame:
    """Split files given as ``file_path`` and ``file_text`` into blocks, distributed evenly across partitions."""
    matching_files = files.filter(F.col("file_path").rlike(pattern))
    text = csv.strip_byte_order_mark(F.col("file_text"))
    max_fields, total_bytes = matching_files.agg(
        _max_field_count(csv.first_record(text)), F.sum(F.octet_length("file_text"))
    ).first()
    num_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        (total_bytes or 0) // TEXT_BYTES_PER_TASK,
    )

    def build_block(offset: Column) -> Column:
        records = F.slice("all_records", offset + 2, RECORDS_PER_BLOCK)
        return F.struct(
            offset.cast("long").alias("records_before"), records.alias("records")
        )

    last_record_index = F.greatest(F.size("all_records") - 2, F.lit(0))
    blocks = F.transform(
        F.sequence(F.lit(0), last_record_index, F.lit(RECORDS_PER_BLOCK)), build_block
    )
    return (
        with_pushdown_barrier(matching_files, all_records=csv.split_records(text))
        .select("file_path", F.get("all_records", 0).alias("header"), "all_records")
        .select("file_path", "header", F.inline(blocks))
        .repartition(num_partitions, "file_path", "records_before")
        .withMetadata("header", {_MAX_FIELDS_COLUMN: max_fields})
    )


def read_columns(
    blocks: DataFrame, columns: Mapping[str | tuple[str, ...], str], exact_names: bool
) -> DataFrame:
    """Return one row per record, with its ``file_path``, 1-based ``record_no`` and the requested fields as strings.

    ``columns`` maps header names to output columns; for a tuple of names, the first one present in the file is used.
    Unless ``exact_names`` is set, matching ignores case and surrounding whitespace. Empty and missing fields are null.

    ``absent_columns`` lists the requested names missing from the file, and is null if none are missing. Files
    with missing columns or no records appear only as rows with a null ``record_no``; ``has_header`` is
    false for an empty file. This lets a single pass over the text serve both loading and auditing.
    """
    max_fields = blocks.schema["header"].metadata[_MAX_FIELDS_COLUMN]
    header_candidates = {
        column: (names,) if isinstance(names, str) else names
        for names, column in columns.items()
    }

    def normalize_name(name: Column) -> Column:
        return name if exact_names else F.lower(strip(name))

    def find_header_position(names: tuple[str, ...]) -> Column:
        return F.coalesce(
            *(
                F.nullifzero(F.array_position("_fields", normalize_name(F.lit(name))))
                for name in names
            )
        )

    field_indexes = {
        f"_place_of_{column}": find_header_position(names).cast("int") - 1
        for column, names in header_candidates.items()
    }
    missing_names = (
        F.when(F.isnull(index_column), " or ".join(names))
        for index_column, names in zip(field_indexes, header_candidates.values())
    )
    records = (
        _with_fields(blocks, "header", max_fields)
        .withColumn("_fields", F.transform("_fields", normalize_name))
        .withColumns(field_indexes)
        .withColumns(
            {
                "absent_columns": null_if_empty(F.concat_ws(",", *missing_names)),
                "has_header": F.isnotnull("header"),
            }
        )
        .select(
            "file_path",
            "has_header",
            "absent_columns",
            "records_before",
            *field_indexes,
            F.posexplode_outer(
                F.when(F.isnull("absent_columns"), F.col("records"))
            ).alias("index", "record"),
        )
    )
    fields = {
        column: null_if_empty(F.get("_fields", index_column))
        for column, index_column in zip(header_candidates, field_indexes)
    }
    parsed = with_pushdown_barrier(
        _with_fields(records, "record", max_fields), **fields
    )
    record_no = (F.col("records_before") + F.col("index") + 1).alias("record_no")
    return parsed.select(
        "file_path", "has_header", "absent_columns", record_no, *fields
    )


def _max_field_count(header: Column) -> Column:
    return F.coalesce(F.max(F.array_size(F.split(header, ","))), F.lit(1))


def _with_fields(df: DataFrame, record_column: str, max_fields: int) -> DataFrame:
    """Add a record's first ``max_fields`` values as ``_fields``. Records without quotes are simply split on commas."""
    field_names = [f"_{index}" for index in range(max_fields)]
    options = {"escape": '"', "maxColumns": str(max_fields + _SPARK_MAX_COLUMNS)}
    parsed_struct = F.from_csv(
        record_column, ", ".join(f"{name} string" for name in field_names), options
    )
    parsed_array = F.expr(
        f"array({', '.join(f'_parsed.{name}' for name in field_names)})"
    )
    parsed_df = df.withColumn(
        "_parsed", F.when(F.col(record_column).contains('"'), parsed_struct)
    )
    return parsed_df.withColumn(
        "_fields",
        F.when(F.isnull("_parsed"), F.split(record_column, ",")).otherwise(
            parsed_array
        ),
    )
