"""Location analyses of complaints: hotspots, distinct addresses and frequent addresses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketsquare.complaints.cleaning import filter_with_address
from marketsquare.functions.calendar import month_label, month_start
from marketsquare.operators.components import connected_components
from marketsquare.operators.frequency import count_by
from marketsquare.operators.joins import salted_join
from marketsquare.operators.sketches import frequent_items
from marketsquare.storage.scratch import checkpoint

# 2**14 HyperLogLog registers give a standard error of 0.8% in 8 KB.
ADDRESS_SKETCH_BITS = 14


def find_hotspots(
    requests: DataFrame, cell_metres: int = 500, density_factor: int = 2
) -> DataFrame:
    """Find connected components of dense grid cells for each complaint type.

    A cell is dense if its count is at least ``density_factor`` times the type's mean count per non-empty cell.
    Cells are adjacent if and only if they share a corner, so cell-to-corner edges avoid a self-join.
    """
    cell_keys = [
        F.floor(F.col(f"{axis}_coord") / cell_metres).alias(f"cell_{axis}")
        for axis in "xy"
    ]
    cells = checkpoint(
        count_by(
            requests.dropna(subset=["x_coord", "y_coord"]), "complaint_type", *cell_keys
        )
    )
    thresholds = cells.groupBy("complaint_type").agg(
        F.expr(f"({density_factor} * sum(n) + count(*) - 1) DIV count(*)").alias(
            "threshold"
        )
    )

    def node_id(kind: str, dx: int = 0, dy: int = 0) -> Column:
        return F.concat_ws(
            "|",
            "complaint_type",
            F.col("cell_x") + dx,
            F.col("cell_y") + dy,
            F.lit(kind),
        )

    dense = checkpoint(
        salted_join(cells, thresholds, ["complaint_type"], "cell_x").filter(
            "n >= threshold"
        )
    )
    corners = F.array(*(node_id("corner", dx, dy) for dx in (0, 1) for dy in (0, 1)))
    components = connected_components(
        dense.select(
            node_id("cell").alias("source"), F.explode(corners).alias("target")
        )
    )
    return (
        dense.withColumn("node", node_id("cell"))
        .join(components, "node")
        .groupBy("complaint_type", "component")
        .agg(
            F.min(F.struct("cell_x", "cell_y")).alias("lowest"),
            F.count("*").alias("n_cells"),
            F.sum("n").alias("n"),
        )
        .select("complaint_type", "lowest.*", "n_cells", "n")
    )


def estimate_distinct_addresses(requests: DataFrame) -> DataFrame:
    """Estimate distinct addresses per borough by month, year and ``all`` by merging monthly HyperLogLog sketches."""
    month = month_label(F.col("month_start"))
    time_spans = F.array(month, F.substring_index(month, "-", 1), F.lit("all"))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        filter_with_address(requests)
        .groupBy("borough", month_start(F.col("created_at")).alias("month_start"))
        # Hash first so whitespace-only addresses are counted: they trim to empty strings, which the sketch ignores.
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg(F.xxhash64("address"), ADDRESS_SKETCH_BITS).alias(
                "sketch"
            ),
        )
        .withColumn("time_span", F.explode(time_spans))
        .groupBy("borough", "time_span")
        .agg(F.sum("n").alias("n"), F.least(estimate, F.sum("n")).alias("n_addresses"))
    )


def find_frequent_addresses(
    requests: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find addresses that account for at least ``min_share`` of their borough's requests; see ``frequent_items``."""
    heavy_hitters = frequent_items(
        filter_with_address(requests), ["borough"], "address", min_share, max_error
    )
    return heavy_hitters.withColumnRenamed("n_rows", "borough_rows")
