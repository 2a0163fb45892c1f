"""Detect speeding hotspots as connected components of grid cells."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.geo import is_valid_coordinate, to_grid_cell
from kerbline.operators.components import connected_components
from kerbline.plans.scratch import materialise
from kerbline.radar.passes import Rules


def find_speeding_hotspots(
    readings_df: DataFrame,
    cells_per_degree: int = 2000,
    min_readings: int = 5,
    speeding_ratio_threshold: Fraction = Fraction(1, 3),
    speed_limit: float = Rules.limit,
) -> DataFrame:
    """Cluster hot grid cells that share a side or corner, identifying each cluster by its minimum cell.

    A cell is hot if it has at least ``min_readings`` readings and the fraction over ``speed_limit``
    exceeds ``speeding_ratio_threshold``.
    """
    lat, lon = F.col("lat"), F.col("lon")
    # Pad the stride beyond the grid width so a row's last cell is never adjacent to the next row's first.
    stride = 360 * cells_per_degree + 2
    numerator, denominator = speeding_ratio_threshold.as_integer_ratio()
    exceeds_threshold = F.col("speeding") * denominator > F.col("readings") * numerator
    hot_cells_df = materialise(
        readings_df.filter(is_valid_coordinate(lat, lon))
        .groupBy(*to_grid_cell(lat, lon, cells_per_degree))
        .agg(
            F.count("*").alias("readings"),
            F.count_if(F.col("speed") > speed_limit).alias("speeding"),
        )
        .filter((F.col("readings") >= min_readings) & exceeds_threshold)
        .withColumn("node", F.col("cell_row") * stride + F.col("cell_col"))
    )
    forward_neighbours = F.array(
        *(F.col("node") + offset for offset in (1, stride - 1, stride, stride + 1))
    )
    edges_df = hot_cells_df.select(
        F.col("node").alias("a"), F.explode(forward_neighbours).alias("b")
    ).join(hot_cells_df.select(F.col("node").alias("b")), "b", "left_semi")
    return (
        hot_cells_df.join(connected_components(edges_df), "node", "left")
        .groupBy(F.coalesce("component", "node"))
        .agg(
            F.min(F.struct("cell_row", "cell_col")).alias("corner"),
            F.count("*").alias("cells"),
            F.sum("readings").alias("readings"),
            F.sum("speeding").alias("speeding"),
        )
        .select("corner.*", "cells", "readings", "speeding")
    )
