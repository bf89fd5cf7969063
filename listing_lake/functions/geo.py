"""Geospatial column expressions using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    asin,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
)

EARTH_RADIUS_M = 6_371_000
CELLS_PER_DEGREE = 128


def valid_coordinates(lat: Column, lon: Column) -> Column:
    """Check whether latitude and longitude are in range. Null and NaN never pass."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def earth_position(lat: Column, lon: Column) -> Column:
    """Convert latitude and longitude to Earth-centred Cartesian ``[x, y, z]`` coordinates in metres.

    Euclidean distance between these points preserves the ordering of great-circle distance, and
    needs no special handling at the poles or the antimeridian.
    """
    lat_rad, lon_rad = radians(lat), radians(lon)
    xy_radius = cos(lat_rad) * EARTH_RADIUS_M
    return array(
        xy_radius * cos(lon_rad),
        xy_radius * sin(lon_rad),
        sin(lat_rad) * EARTH_RADIUS_M,
    )


def great_circle_metres(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Return the great-circle distance between two points in metres, using the haversine formula."""
    sin_half_dlat = sin(radians(other_lat - lat) / 2)
    sin_half_dlon = sin(radians(other_lon - lon) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat)) * cos(radians(other_lat)) * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_M * asin(sqrt(least(haversine, lit(1.0))))


def grid_index(degrees: Column) -> Column:
    """Return the grid row index for a latitude, or the column index for a longitude."""
    return floor(degrees * CELLS_PER_DEGREE).cast("int")
