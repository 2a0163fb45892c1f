"""Generate measuring points along road sections and match readings to the nearest point."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.geo import chord_to_arc_metres, to_ecef
from kerbline.plans.shaping import with_column_no_pushdown

POINTS_PER_SECTION = 10

_AXES = ("x", "y", "z")


def build_measuring_points(
    sections_df: DataFrame, num_points: int = POINTS_PER_SECTION
) -> DataFrame:
    """Generate evenly spaced points along each section, including both endpoints."""
    if num_points < 2:
        raise ValueError("a section needs at least two points, its start and its end")

    def interpolate(axis: str) -> Column:
        start = F.col(f"start_{axis}")
        end = F.col(f"end_{axis}")
        return (start + F.col("point_index") / (num_points - 1) * (end - start)).alias(
            axis
        )

    point_index = F.explode(F.sequence(F.lit(0), F.lit(num_points - 1)))
    exploded_df = sections_df.withColumn("point_index", point_index)
    return exploded_df.select(
        "radar_id", "point_index", interpolate("lat"), interpolate("lon")
    )


def compute_point_profile(
    readings_df: DataFrame,
    sections_df: DataFrame,
    radius_metres: float = 25.0,
    num_points: int = POINTS_PER_SECTION,
) -> DataFrame:
    """Aggregate readings, vehicles and mean speed by measuring point, including points with no readings.

    Each reading is assigned to the nearest point of its own section, if within ``radius_metres``.
    """
    point_stats_df = (
        _with_nearest_own_point(readings_df, sections_df, num_points)
        .filter(F.col("own.metres") <= radius_metres)
        .groupBy("radar_id", "own.point_index")
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct("vehicle_id").alias("vehicles"),
            F.avg("speed").alias("mean_speed"),
        )
    )
    join_keys = ["radar_id", "point_index"]
    profile_df = (
        build_measuring_points(sections_df, num_points)
        .select(join_keys)
        .join(point_stats_df, join_keys, "left")
    )
    return profile_df.fillna(0, ["readings", "vehicles"])


def find_misplaced_readings(
    readings_df: DataFrame,
    sections_df: DataFrame,
    radius_metres: float = 50.0,
    num_points: int = POINTS_PER_SECTION,
) -> DataFrame:
    """Find readings over ``radius_metres`` from their camera's section, with the nearest section in range.

    Uses a 3D grid as a spatial index. Each measuring point is indexed under every cell within the
    radius, so a misplaced reading is compared only with the few points indexed under its own cell.
    """
    cell_size = 2 * radius_metres
    grid_cell = F.struct(
        *(F.floor(F.col(axis) / cell_size).alias(axis) for axis in _AXES)
    )
    misplaced_df = (
        _with_nearest_own_point(readings_df, sections_df, num_points)
        .filter(F.col("own").isNull() | (F.col("own.metres") > radius_metres))
        .select("message_id", "radar_id", *_AXES, grid_cell.alias("cube"))
    )
    distance = chord_to_arc_metres(F.sqrt(_squared_chord_distance(F.col("point"))))
    is_within_radius = F.col("point").isNotNull() & (distance <= radius_metres)
    candidate = F.struct(
        distance, F.col("point.radar_id").alias("nearest_radar"), "point.point_index"
    )
    spatial_index_df = _build_spatial_index(
        _with_cartesian_coords(build_measuring_points(sections_df, num_points)),
        cell_size,
    )
    return (
        misplaced_df.join(spatial_index_df, "cube", "left")
        .groupBy("message_id", "radar_id")
        .agg(F.min(F.when(is_within_radius, candidate)).alias("nearest"))
        .select(
            "message_id", "radar_id", "nearest.nearest_radar", "nearest.point_index"
        )
    )


def _with_cartesian_coords(df: DataFrame) -> DataFrame:
    """Add ECEF x, y and z columns so distances can be compared without further trigonometry."""
    return df.withColumns(dict(zip(_AXES, to_ecef(F.col("lat"), F.col("lon")))))


def _squared_chord_distance(point: Column) -> Column:
    dx, dy, dz = (point[axis] - F.col(axis) for axis in _AXES)
    return dx * dx + dy * dy + dz * dz


def _with_nearest_own_point(
    readings_df: DataFrame, sections_df: DataFrame, num_points: int
) -> DataFrame:
    """Add ``own``, the distance and index of the section's nearest point; null for unknown radars."""
    section_points_df = (
        _with_cartesian_coords(build_measuring_points(sections_df, num_points))
        .groupBy("radar_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("point_index", *_AXES))).alias(
                "points"
            )
        )
    )
    joined_df = _with_cartesian_coords(readings_df).join(
        section_points_df, "radar_id", "left"
    )
    distances_df = with_column_no_pushdown(
        joined_df, "squares", F.transform("points", _squared_chord_distance)
    )
    min_squared_distance = F.array_min("squares")
    nearest_point = F.struct(
        chord_to_arc_metres(F.sqrt(min_squared_distance)).alias("metres"),
        (F.array_position("squares", min_squared_distance) - 1)
        .cast("int")
        .alias("point_index"),
    )
    return distances_df.withColumn(
        "own", F.when(min_squared_distance.isNotNull(), nearest_point)
    )


def _build_spatial_index(points_df: DataFrame, cell_size: float) -> DataFrame:
    """Index each ``point`` under the eight grid cells covering a radius of ``cell_size / 2`` around it."""
    min_cell = {axis: F.floor(F.col(axis) / cell_size - 0.5) for axis in _AXES}
    cells = [
        F.struct(
            *(
                (min_cell[axis] + offset).alias(axis)
                for axis, offset in zip(_AXES, offsets)
            )
        )
        for offsets in product((0, 1), repeat=len(_AXES))
    ]
    return points_df.select(
        F.struct("*").alias("point"), F.explode(F.array(*cells)).alias("cube")
    )
