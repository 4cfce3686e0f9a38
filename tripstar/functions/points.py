"""Column expressions for geographic points.

The warehouse stores coordinates as the raw uploaded strings, so ``1.0`` and ``1.00`` are distinct
locations and a coordinate may be non-numeric. Geometric calculations apply only to points
that pass :func:`is_valid_point`.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    concat,
    cos,
    lit,
    nullif,
    radians,
    regexp_extract,
    regexp_like,
    regexp_replace,
    sin,
    sqrt,
    substring_index,
    when,
)

# Point format in uploads: longitude, then latitude. Any Unicode decimal digits are accepted.
POINT_PATTERN = r"POINT \(([-\p{Nd}.]+ [-\p{Nd}.]+)\)"

EARTH_RADIUS_KM = 6371.0

# Plain decimals within +/-180 and +/-90. Matching digits keeps the bounds exact at any precision.
_LONGITUDE_PATTERN = r"\A-?0*(?:180(?:\.0+)?|(?:1[0-7][0-9]|[0-9]{1,2})(?:\.[0-9]+)?)\z"
_LATITUDE_PATTERN = r"\A-?0*(?:90(?:\.0+)?|[0-8]?[0-9](?:\.[0-9]+)?)\z"


def parse_point(text: Column | str) -> tuple[Column, Column]:
    """Extract the longitude and latitude of the first point in the text, or nulls if none match."""
    coordinates = nullif(regexp_extract(text, POINT_PATTERN, 1), lit(""))
    return substring_index(coordinates, " ", 1), substring_index(coordinates, " ", -1)


def format_point(longitude: Column | str, latitude: Column | str) -> Column:
    """Format coordinates as a WKT point, as in uploads. Return null if either one is null."""
    return concat(lit("POINT ("), longitude, lit(" "), latitude, lit(")"))


def is_valid_point(
    longitude: Column | str = "longitude", latitude: Column | str = "latitude"
) -> Column:
    """Check that both coordinate strings are decimal numbers within the valid range."""
    return regexp_like(longitude, lit(_LONGITUDE_PATTERN)) & regexp_like(
        latitude, lit(_LATITUDE_PATTERN)
    )


def canonical_decimal(text: Column | str) -> Column:
    """Normalize a decimal string by stripping redundant zeros and converting ``-0`` to ``0``."""
    unpadded = regexp_replace(
        text, r"\A(-?)0*([0-9]+)(?:\.0+|(\.[0-9]*[1-9])0*)?\z", "$1$2$3"
    )
    return regexp_replace(unpadded, r"\A-0\z", "0")


def grid_cell(coordinate: Column | str) -> Column:
    """Convert a numeric coordinate to hundredths of a degree, rounding toward negative infinity.

    The value is parsed from the digits because floating-point error would put 21.29 in cell 2128.
    """
    truncated = regexp_extract(coordinate, r"\A-?[0-9]+(?:\.[0-9]{1,2})?", 0)
    has_negative_remainder = regexp_like(coordinate, lit(r"\A-[0-9]+\.[0-9]{2}0*[1-9]"))
    return (truncated.try_cast("decimal(5,2)") * 100).cast(
        "int"
    ) - has_negative_remainder.cast("int")


def great_circle_km(
    longitude_a: Column, latitude_a: Column, longitude_b: Column, latitude_b: Column
) -> Column:
    """Return the haversine distance in km between two points given in degrees."""
    sin_half_dlat = sin(radians(latitude_b - latitude_a) / 2)
    sin_half_dlon = sin(radians(longitude_b - longitude_a) / 2)
    cos_lat_product = cos(radians(latitude_a)) * cos(radians(latitude_b))
    half_chord = sqrt(
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))
