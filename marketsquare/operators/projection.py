"""Projections that block predicate pushdown so that expensive expressions are evaluated only once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns behind a barrier that stops downstream filters from re-evaluating them.

    Catalyst inlines a projected expression into every filter it pushes below the projection, which would parse
    each string several times. It does not push these filters through a generator, even one that emits a single row.
    """
    columns_struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(columns_struct)))
