"""Geospatial expressions. Each function takes and returns Spark SQL strings."""

from recension.functions.text import string_literal

EARTH_RADIUS_METRES = 6_371_000

# Failed geocoding produces (0, 0), so treat it as missing, like null.
HAS_VALID_COORDINATES = """
    (latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND (latitude <> 0 OR longitude <> 0))
"""

_DECIMAL_PATTERN = r" *([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)) *"
_POINT_PATTERN = string_literal(rf"\A\({_DECIMAL_PATTERN},{_DECIMAL_PATTERN}\)\z")


def parse_point(text: str) -> str:
    """Parse "(a, b)" into a struct with x = a and y = b. Any other format yields null."""
    x, y = (
        f"CAST(regexp_extract({text}, {_POINT_PATTERN}, {group}) AS DOUBLE)"
        for group in (1, 2)
    )
    return f"IF({text} RLIKE {_POINT_PATTERN}, named_struct('x', {x}, 'y', {y}), NULL)"


def haversine_metres(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Compute the great-circle distance with the haversine formula, which stays accurate over short distances."""
    haversine = f"""
        pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)
    """
    return f"({2 * EARTH_RADIUS_METRES} * asin(sqrt(least(1D, {haversine}))))"


def grid_cell(degrees: str, cells_per_degree: int) -> str:
    return f"CAST(floor({degrees} * {cells_per_degree}D) AS INT)"


def to_cartesian(latitude: str, longitude: str) -> dict[str, str]:
    """Convert to Earth-centred x, y, z in metres, so a grid needs no special cases at the poles or antimeridian."""
    parallel_radius = f"{EARTH_RADIUS_METRES} * cos(radians({latitude}))"
    return {
        "x": f"({parallel_radius} * cos(radians({longitude})))",
        "y": f"({parallel_radius} * sin(radians({longitude})))",
        "z": f"({EARTH_RADIUS_METRES} * sin(radians({latitude})))",
    }
