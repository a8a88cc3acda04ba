"""DataFrame helpers shared by the corpus operators: surrogate keys, materialisation and duplicate grouping."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsquare.operators.components import connected_components
from marketsquare.operators.joins import salted_join
from marketsquare.operators.ordering import add_global_row_number
from marketsquare.session import changed_settings
from marketsquare.storage.scratch import materialize

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def add_surrogate_key(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Wrap each row in a ``record`` struct and add a unique bigint ``key`` that preserves id order.

    Unique ids are used directly as keys. If any id is null or duplicated, the rows are sorted once and numbered.
    """
    records = df.select(F.struct("*").alias("record"))
    record_id = F.col("record")[id_column]
    row_count, distinct_count = records.agg(
        F.count("*"), F.count_distinct(record_id)
    ).first()
    if row_count == distinct_count:
        return records.select(record_id.cast("long").alias("key"), "record")
    return add_global_row_number(
        records, [record_id.asc_nulls_last(), F.md5(F.to_json("record"))], "key"
    )


def unwrap_with_results(records: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``record`` struct from ``add_surrogate_key`` and append ``results``, replacing same-named columns."""
    passthrough_columns = [
        name
        for name in records.schema["record"].dataType.names
        if name.lower() not in results
    ]
    return records.select(
        *(F.col("record")[name].alias(name) for name in passthrough_columns),
        *(result.alias(name) for name, result in results.items()),
    )


def store(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame and delete its shuffle files immediately, to limit disk usage in long jobs."""
    with changed_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def configure_small_batches(spark: SparkSession) -> None:
    """Set small Parquet reader and Arrow batch sizes, unless they are already configured on the session.

    Spark's defaults suit small rows. Several copies of each document batch are held in on-heap and off-heap memory.
    """
    for name, size in _SMALL_BATCH_CONF.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, size)


def repartition_by_bucket(
    df: DataFrame, num_buckets: int, buckets_per_task: int
) -> DataFrame:
    """Assign buckets (int column ``bucket``) to partitions round-robin; hash partitioning would cause skew."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartitionById(
        max(math.ceil(num_buckets / buckets_per_task), min(num_buckets, parallelism)),
        "bucket",
    )


def salted_group_join(
    df: DataFrame,
    groups: DataFrame,
    join_key: str,
    how: str = "inner",
    salt_column: str = "key",
) -> DataFrame:
    """Join rows to their group's attributes, handling skewed group sizes.

    The largest groups are salted. ``groups`` is materialised first, because Spark's skew join optimisation only
    splits the remaining partitions if neither side comes directly from an aggregation.
    """
    return salted_join(df, store(groups), [join_key], salt_column, how)


def group_exact_duplicates(digests: DataFrame) -> DataFrame:
    """Replace ``digest`` with ``original`` (the smallest key with that digest) and ``copies`` (its row count)."""
    digests = store(digests)
    groups = digests.groupBy("digest").agg(
        F.min("key").alias("original"), F.count("*").alias("copies")
    )
    return store(salted_group_join(digests, groups, "digest").drop("digest"))


def merge_linked_groups(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the groups from ``group_exact_duplicates`` into connected components.

    ``edges`` (``source``, ``target``) connect the groups' ``original`` keys, and ``members`` must also have an ``id``
    column. Adds ``group_id``, the smallest id in the merged group; ``group_size``; and ``kept``, true only for the
    row with the group's smallest key.
    """
    components = connected_components(edges).withColumnRenamed("node", "original")
    labelled = salted_group_join(members, components, "original", "left")
    labelled = store(
        labelled.withColumn("component", F.coalesce("component", "original"))
    )
    group_stats = labelled.groupBy("component").agg(
        F.min("key").alias("first_key"),
        F.min("id").alias("group_id"),
        F.count("*").alias("group_size"),
    )
    joined = salted_group_join(labelled, group_stats, "component")
    return joined.withColumn("kept", F.col("key") == F.col("first_key")).drop(
        "component", "first_key", "id"
    )
