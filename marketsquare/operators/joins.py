"""Join helpers for null keys, skewed keys and inputs of unknown size."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketsquare.operators.skew import find_hot_keys
from marketsquare.session import get_rows_per_task
from marketsquare.storage.scratch import materialize

MAX_BROADCAST_BYTES = 64 * 2**20
MAX_SALTS = 10_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns of ``left``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    fan_out: int = 1,
) -> DataFrame:
    """Inner- or left-join ``skewed_df``, which may have hot keys, to ``lookup_df``, which has none.

    Runs a job first to count the keys of ``skewed_df``. Rows with a hot key are salted by their ``salt_by`` column
    and partition ID, and the matching ``lookup_df`` rows are replicated once per salt. Other keys are not replicated.
    ``fan_out`` is the expected number of matches per row, used to size the salt buckets by their join output.
    """
    spark = skewed_df.sparkSession
    salt_counts = find_hot_keys(
        skewed_df.select(*keys), max(1, get_rows_per_task(spark) // fan_out)
    )
    if not salt_counts:
        return skewed_df.join(lookup_df, list(keys), how)
    hot_keys_df = F.broadcast(
        spark.createDataFrame(
            pa.table(
                {"_key_hash": list(salt_counts), "_shares": list(salt_counts.values())}
            )
        )
    )
    num_salts = F.least(F.coalesce("_shares", F.lit(1)), F.lit(MAX_SALTS))
    salt_hash = F.xxhash64(salt_by, F.spark_partition_id())

    def with_salt_counts(df: DataFrame) -> DataFrame:
        return df.withColumn("_key_hash", F.xxhash64(*keys)).join(
            hot_keys_df, "_key_hash", "left"
        )

    salted_df = with_salt_counts(skewed_df).select(
        *skewed_df.columns, F.pmod(salt_hash, num_salts).alias("_salt")
    )
    replicated_df = with_salt_counts(lookup_df).select(
        *lookup_df.columns,
        F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt"),
    )
    if fan_out > 1:
        # Repartition explicitly: AQE sizes tasks by input and would coalesce the small salt buckets into one task.
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        salted_df, replicated_df = (
            df.repartition(num_partitions, *keys, "_salt")
            for df in (salted_df, replicated_df)
        )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its estimated size is within ``MAX_BROADCAST_BYTES``."""
    df = materialize(df)
    (size_bytes,) = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    return F.broadcast(df) if (size_bytes or 0) <= MAX_BROADCAST_BYTES else df
