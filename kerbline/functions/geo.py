"""Distances and grids on a spherical Earth. Coordinates are latitude and longitude in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions.numbers import clamp

EARTH_RADIUS_METRES = 6_371_000.0


def haversine_metres(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Return the haversine distance between two points. Coordinates must not be null."""
    sin_half_dlat = F.sin(F.radians(other_lat - lat) / 2)
    sin_half_dlon = F.sin(F.radians(other_lon - lon) / 2)
    haversine = sin_half_dlat * sin_half_dlat + F.cos(F.radians(lat)) * F.cos(
        F.radians(other_lat)
    ) * (sin_half_dlon * sin_half_dlon)
    return 2 * EARTH_RADIUS_METRES * F.asin(F.sqrt(clamp(haversine, 0.0, 1.0)))


def to_ecef(lat: Column, lon: Column) -> list[Column]:
    """Return ECEF x, y and z in metres, which are continuous at the poles and the antimeridian."""
    axis_distance = EARTH_RADIUS_METRES * F.cos(F.radians(lat))
    return [
        axis_distance * F.cos(F.radians(lon)),
        axis_distance * F.sin(F.radians(lon)),
        EARTH_RADIUS_METRES * F.sin(F.radians(lat)),
    ]


def chord_to_arc_metres(chord: Column) -> Column:
    """Convert a straight-line ``chord`` length to great-circle distance."""
    return (
        2
        * EARTH_RADIUS_METRES
        * F.asin(clamp(chord / (2 * EARTH_RADIUS_METRES), 0.0, 1.0))
    )


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    return lat.between(-90, 90) & lon.between(-180, 180)


def to_grid_cell(
    lat: Column, lon: Column, cells_per_degree: Column | int
) -> list[Column]:
    """Return the point's ``cell_row`` and ``cell_col`` on a regular latitude/longitude grid."""
    return [
        F.floor(lat * cells_per_degree).alias("cell_row"),
        F.floor(lon * cells_per_degree).alias("cell_col"),
    ]
