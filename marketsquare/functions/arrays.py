"""Aggregate expressions that collect the values of a small group into an array."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def collect_in_order(sort_key: Column, value: Column) -> Column:
    """Collect the group's values, including nulls, sorted by ``sort_key``."""
    return F.sort_array(
        F.collect_list(F.struct(sort_key.alias("order"), value.alias("value")))
    )["value"]


def collect_sparse_entries(index: Column, value: Column) -> Column:
    """Collect sorted (index, value) entries, skipping null indices. Indices are zero-based and must be unique."""
    entry = F.struct(index.cast("int").alias("at"), value.alias("value"))
    return F.sort_array(F.collect_list(F.when(index.isNotNull(), entry)))


def to_dense_array(entries: Column, size: Column) -> Column:
    """Expand the result of ``collect_sparse_entries`` to a dense array of length ``size``, filling gaps with null."""

    def null_padding(length: Column) -> Column:
        return F.array_repeat(F.lit(None).cast("double"), length.cast("int"))

    def prefix_length(index: Column) -> Column:
        return F.coalesce(F.get(entries, index - 1)["at"] + 1, F.lit(0))

    def pad_entry(entry: Column, index: Column) -> Column:
        return F.concat(
            null_padding(entry["at"] - prefix_length(index)), F.array(entry["value"])
        )

    return F.concat(
        F.flatten(F.transform(entries, pad_entry)),
        null_padding(size - prefix_length(F.size(entries))),
    )
