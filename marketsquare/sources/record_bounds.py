"""Find CSV record boundaries in parallel within each file, even when quoted fields contain line breaks.

A task that starts in the middle of a file cannot tell whether it is inside a quoted field. Lines are therefore
grouped into chunks, and each chunk's ending quote state is computed for both possible starting states. A prefix
scan over these results, which needs only one small row per chunk, determines where each chunk's first complete
record starts. The text before that point is appended to the chunk in which its record began.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketsquare.functions import csv
from marketsquare.functions.arrays import collect_in_order
from marketsquare.operators.projection import with_pushdown_barrier
from marketsquare.storage.scratch import materialize

LINES_PER_CHUNK = 20_000
_CHUNK_KEY = ["file_path", "chunk"]


def pack_lines(lines: DataFrame) -> DataFrame:
    """Concatenate lines (``uri``, ``split``, ``value``), in read order, into chunks of ``text``.

    ``chunk`` sorts in file order. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    chunk_id = F.struct("split", F.expr(f"line_id DIV {LINES_PER_CHUNK}").alias("run"))
    text = F.concat(
        F.array_join(collect_in_order(F.col("line_id"), F.col("value")), "\n"),
        F.lit("\n"),
    )
    return (
        lines.withColumn("line_id", F.monotonically_increasing_id())
        .groupBy("uri", chunk_id.alias("chunk"))
        .agg(F.make_valid_utf8(text).alias("text"))
    )


def align_chunks_to_records(chunks: DataFrame) -> DataFrame:
    """Realign chunks so each ``text`` holds whole records. ``earlier_records`` counts the file's preceding records."""
    chunks_with_bounds = chunks.join(
        materialize(_compute_record_boundaries(chunks)), _CHUNK_KEY
    )
    continuations = (
        chunks_with_bounds.filter("head_length > 0")
        .groupBy("file_path", "head_owner")
        .agg(
            F.array_join(
                collect_in_order(F.col("chunk"), F.left("text", "head_length")), ""
            ).alias("tail")
        )
        .withColumnRenamed("head_owner", "chunk")
    )
    text = F.concat_ws("", F.substr("text", F.col("head_length") + 1), "tail").alias(
        "text"
    )
    return (
        chunks_with_bounds.filter("n_records > 0")
        .join(continuations, _CHUNK_KEY, "left")
        .select("file_path", "earlier_records", text)
    )


def _compute_record_boundaries(chunks: DataFrame) -> DataFrame:
    """Compute, per chunk, the prefix that continues an earlier chunk's record and how many records start in it."""
    text = F.col("text")
    transitions = with_pushdown_barrier(
        chunks, head_if_inside=F.length(csv.rest_of_record(text))
    ).select(
        *_CHUNK_KEY,
        "head_if_inside",
        csv.ends_in_quotes(text, starts_in_quotes=False)
        .cast("int")
        .alias("end_if_outside"),
        csv.ends_in_quotes(text, starts_in_quotes=True)
        .cast("int")
        .alias("end_if_inside"),
        F.size(csv.split_records(text)).alias("records_if_outside"),
        F.size(csv.split_records(F.substr(text, F.col("head_if_inside") + 1))).alias(
            "records_if_inside"
        ),
    )

    # A chunk preserves the quote state, flips it, or resets it to a fixed value regardless of the starting state.
    # The state at any point is the value set by the most recent reset, toggled once for every flip since.
    file_window = Window.partitionBy("file_path").orderBy("chunk")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    flip_count = F.count_if(F.expr("end_if_outside > end_if_inside")).over(
        preceding_window
    )
    last_reset_state = F.last(
        F.expr("IF(end_if_outside = end_if_inside, end_if_outside + flips, NULL)"), True
    )
    starts_in_quotes = (
        F.coalesce(last_reset_state.over(preceding_window), F.lit(0)) + F.col("flips")
    ) % 2 == 1
    return (
        transitions.withColumn("flips", flip_count)
        .withColumn("inside", starts_in_quotes)
        .withColumn(
            "n_records", F.expr("IF(inside, records_if_inside, records_if_outside)")
        )
        .select(
            *_CHUNK_KEY,
            "n_records",
            F.expr("IF(inside, head_if_inside, 0)").alias("head_length"),
            F.last(F.expr("IF(n_records > 0, chunk, NULL)"), True)
            .over(preceding_window)
            .alias("head_owner"),
            F.coalesce(F.sum("n_records").over(preceding_window), F.lit(0)).alias(
                "earlier_records"
            ),
        )
    )
