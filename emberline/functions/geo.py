"""Distance calculations on a spherical Earth.

Spatial searches use Cartesian coordinates. The chord (straight-line) distance between two points
is monotonic in the great-circle distance, requires no trigonometry per pair, and needs no special
handling at the poles or the date line.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, expr, floor, lit, nanvl, sqrt

EARTH_RADIUS_KM = 6371

# Distances are compared in integer millimetres so that floating-point noise never breaks a tie.
MILLIMETRES_PER_KM = 1_000_000

AXES = ("x", "y", "z")


def haversine_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Compute the great-circle distance between points in degrees; null if any input is null."""
    haversine = expr(
        f"pow(sin((radians({lat_b}) - radians({lat_a})) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b}))"
        f" * pow(sin((radians({lon_b}) - radians({lon_a})) / 2), 2)"
    )
    return chord_to_arc_km(sqrt(F.abs(haversine)) * (2 * EARTH_RADIUS_KM))


def chord_to_arc_km(chord_km: Column) -> Column:
    """Convert a chord length to the great-circle distance between its endpoints."""
    # Rounding can put antipodal points slightly more than a diameter apart, where asin returns NaN.
    half_angle = nanvl(asin(chord_km / (2 * EARTH_RADIUS_KM)), lit(math.pi / 2))
    return half_angle * (2 * EARTH_RADIUS_KM)


def km_to_millimetres(km: Column) -> Column:
    """Round a distance in km to integer millimetres for comparison."""
    return floor(km * MILLIMETRES_PER_KM + 0.5)


def max_chord_km(radius_km: float) -> float:
    """Return the maximum chord length that counts as within ``radius_km``, inclusive."""
    half_angle = (radius_km + 0.5 / MILLIMETRES_PER_KM) / (2 * EARTH_RADIUS_KM)
    return (
        2 * EARTH_RADIUS_KM * math.sin(half_angle)
        if half_angle < math.pi / 2
        else math.inf
    )


def to_cartesian(prefix: str = "") -> dict[str, Column]:
    """Convert ``latitude`` and ``longitude`` to Earth-centred x, y and z coordinates in km."""
    xy_radius = f"{EARTH_RADIUS_KM} * cos(radians(latitude))"
    return {
        f"{prefix}x": expr(f"{xy_radius} * cos(radians(longitude))"),
        f"{prefix}y": expr(f"{xy_radius} * sin(radians(longitude))"),
        f"{prefix}z": expr(f"{EARTH_RADIUS_KM} * sin(radians(latitude))"),
    }


def vector_norm(component: str) -> Column:
    """Compute a vector's Euclidean norm from an SQL template for its component along ``{axis}``."""
    squares = (f"({component}) * ({component})".format(axis=axis) for axis in AXES)
    return expr(f"sqrt({' + '.join(squares)})")


def has_valid_coordinates() -> Column:
    """Check that ``latitude`` and ``longitude`` are within their valid ranges."""
    return expr("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")


def grid_index(degrees: str, cells_per_degree: int) -> Column:
    """Return the grid row or column index of a coordinate."""
    return floor(col(degrees) * cells_per_degree).cast("int")
