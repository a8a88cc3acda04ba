"""As-of (point-in-time) join, which the Spark DataFrame API does not provide.

*Facts* have a key, a ``known_at`` timestamp and a ``value``. The join picks the maximum value, so to get the
latest fact, use a struct whose first field is a timestamp as the value.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketsquare.functions.calendar import day_of
from marketsquare.operators.joins import salted_join
from marketsquare.operators.series import running_max


def as_of_join(
    probes: DataFrame,
    facts: DataFrame,
    key: str,
    as_of_col: str,
    key_rows: DataFrame | None = None,
) -> DataFrame:
    """Add to each probe row the maximum ``value`` among its key's facts known at or before ``as_of_col``, or null.

    To avoid a range join, both sides are unioned into one timeline per key and each probe row takes the running
    maximum. Detecting hot keys costs an extra scan of both sides, unless ``key_rows`` is given to scan instead.
    """
    probe_events = probes.withColumns(
        {"known_at": F.col(as_of_col), "_is_probe": F.lit(True)}
    )
    fact_events = facts.select(
        key, "known_at", "value", F.lit(False).alias("_is_probe")
    )
    timeline_df = probe_events.unionByName(fact_events, allowMissingColumns=True)
    running_max_df = running_max(
        timeline_df, [key], ["known_at", "_is_probe"], "value", "_highest", key_rows
    )
    return running_max_df.filter("_is_probe").select(
        *probes.columns, F.col("_highest").alias("value")
    )


def compact_facts(
    probes: DataFrame, facts: DataFrame, key: str, as_of_col: str
) -> DataFrame:
    """Aggregate facts to one row per key and day where there are no probes, preserving the ``as_of_join`` result."""
    probe_days = probes.select(
        key, day_of(F.col(as_of_col)).alias("_day"), F.lit(True).alias("_asked")
    ).distinct()
    facts_with_day = facts.withColumn("_day", day_of(F.col("known_at")))
    return (
        salted_join(facts_with_day, probe_days, [key, "_day"], "known_at", "left")
        .groupBy(key, "_day", F.when(F.col("_asked"), F.col("known_at")))
        .agg(F.max("known_at").alias("known_at"), F.max("value").alias("value"))
        .select(key, "known_at", "value")
    )
