"""Backfill a streaming job from historical data, to initialize or rebuild its tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketsquare.functions.calendar import clock_micros
from marketsquare.storage.files import RunScopedFolder
from marketsquare.storage.formats import write_files
from marketsquare.storage.scratch import get_shared_folder
from marketsquare.streaming.job import StreamJob


def backfill(
    job: StreamJob, history_df: DataFrame, arrival_time_col: str, num_batches: int = 2
) -> None:
    """Replay ``history_df`` through a job in order of ``arrival_time_col``.

    The rows are not modified. They are split into time ranges of roughly equal row count, which avoids a sort. Each
    range is one micro-batch, and the job restarts from its checkpoint between batches. A job that does not depend on
    arrival order can instead ``run`` directly on the stored table.
    """
    arrival_micros = clock_micros(F.col(arrival_time_col))
    (upper_bounds,) = history_df.agg(
        F.percentile_approx(
            arrival_micros, [(n + 1) / num_batches for n in range(num_batches)], 100
        )
    ).first()
    batch_index = sum(
        (
            F.when(arrival_micros > bound, 1).otherwise(0)
            for bound in (upper_bounds or [])[:-1]
        ),
        F.lit(0),
    )

    staging_folder = RunScopedFolder(
        job.spark, get_shared_folder(job.spark), "backfill"
    )
    write_files(
        history_df.withColumn("delivery", batch_index),
        staging_folder.path("waiting"),
        "parquet",
        ["delivery"],
    )
    staging_folder.make_folder("inbox.parquet")
    for index in range(num_batches):
        if staging_folder.last_name(pending_path := f"waiting/delivery={index}"):
            if not staging_folder.move(pending_path, f"inbox.parquet/{index}"):
                raise OSError(f"Could not deliver {staging_folder.path(pending_path)}")
            job.run(staging_folder.path("inbox.parquet"), max_files=None)
    staging_folder.remove()
