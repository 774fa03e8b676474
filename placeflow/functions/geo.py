"""Geospatial distance and grid index expressions.

A point is a struct of Earth-centred Cartesian coordinates in metres. Euclidean distance increases monotonically with
great-circle distance, so a 3D grid supports neighbour search everywhere, including the poles and the antimeridian.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    cos,
    floor,
    getbit,
    greatest,
    lit,
    radians,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS = 6_371_000.0
AXES = ("u", "v", "w")


def has_valid_coordinates(lon: Column, lat: Column) -> Column:
    """Check that longitude and latitude are in range and not (0, 0), which indicates failed geocoding."""
    return coalesce(
        lon.between(-180, 180) & lat.between(-90, 90) & ((lon != 0) | (lat != 0)),
        lit(False),
    )


def point(lon: Column, lat: Column) -> Column:
    lon_rad, lat_rad = radians(lon), radians(lat)
    axis_dist = EARTH_RADIUS * cos(lat_rad)
    return _vector_struct(
        [
            axis_dist * cos(lon_rad),
            axis_dist * sin(lon_rad),
            EARTH_RADIUS * sin(lat_rad),
        ]
    )


def chord_length(metres: float) -> float:
    """Convert a great-circle distance to its chord length."""
    return 2 * EARTH_RADIUS * math.sin(metres / (2 * EARTH_RADIUS))


def within_distance(point_a: Column, point_b: Column, max_distance: float) -> Column:
    """Check whether the Euclidean distance between two points is at most `max_distance`."""
    return (
        _squared_norm([point_a[axis] - point_b[axis] for axis in AXES])
        <= max_distance * max_distance
    )


def great_circle_distance(point_a: Column, point_b: Column) -> Column:
    chord = sqrt(_squared_norm([point_a[axis] - point_b[axis] for axis in AXES]))
    return 2 * EARTH_RADIUS * asin(chord / (2 * EARTH_RADIUS))


def cell(coords: Column, cell_size: float) -> Column:
    """Return the grid cell containing the point, for cells with edge length `cell_size`."""
    return _vector_struct([floor(coords[axis] / cell_size) for axis in AXES])


def cell_centre(grid_cell: Column, cell_size: float) -> Column:
    return _vector_struct([(grid_cell[axis] + 0.5) * cell_size for axis in AXES])


def corner_cell(coords: Column, cell_size: float, corner: Column) -> Column:
    """Return one of the eight cells (`corner` 0 to 7) that together cover a `cell_size / 2` radius around the point."""
    return _vector_struct(
        [
            floor(coords[axis] / cell_size - 0.5) + getbit(corner, lit(bit))
            for bit, axis in enumerate(AXES)
        ]
    )


def cell_within_distance(
    coords: Column, grid_cell: Column, cell_size: float, max_distance: float
) -> Column:
    """Check whether the cell is within `max_distance` of the point, allowing a micrometre of floating-point error."""
    gaps = [
        greatest(
            F.abs((grid_cell[axis] + 0.5) * cell_size - coords[axis]) - cell_size / 2,
            lit(0.0),
        )
        for axis in AXES
    ]
    return _squared_norm(gaps) <= (max_distance + 1e-6) ** 2


def cells_within_distance(
    cell_a: Column, cell_b: Column, cell_size: float, max_distance: float
) -> Column:
    """Check whether two cells may contain points within `max_distance` of each other."""
    gaps = [
        greatest(F.abs(cell_a[axis] - cell_b[axis]) - 1, lit(0)) * cell_size
        for axis in AXES
    ]
    return _squared_norm(gaps) <= (max_distance + 1e-6) ** 2


def _vector_struct(values: list[Column]) -> Column:
    return struct(*(value.alias(axis) for axis, value in zip(AXES, values)))


def _squared_norm(offsets: list[Column]) -> Column:
    u, v, w = offsets
    return u**2 + v**2 + w**2
