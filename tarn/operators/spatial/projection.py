"""Reproject between lon/lat (EPSG:4326), the map CRS (EPSG:3035) and UTM zone 33 (EPSG:32633).

The map CRS is the Lambert azimuthal equal-area projection (Snyder 1987). UTM uses the Krueger
series (Karney 2011), which stay accurate far outside the zone. Both are ellipsoidal, and no datum
shift is applied.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tarn.functions.numbers import literal
from tarn.operators.frames import derive

DEGREES, MAP, UTM_33 = 4326, 3035, 32633

Point = tuple[str, str]

EQUATOR_RADIUS = 6378137.0
GRS80_FLATTENING = 1 / 298.257222101
WGS84_FLATTENING = 1 / 298.257223563
MAP_CENTRE_DEGREES = (10, 52)
MAP_CENTRE_METRES = (4321000, 3210000)
UTM_MERIDIAN = 15
UTM_SCALE = 0.9996
UTM_FALSE_EASTING = 500000

# Series in the third flattening n. Row j holds the coefficients of n^j, n^(j+1), ... in term j.
AUTHALIC_TO_LATITUDE = (
    (4 / 3, 4 / 45, -16 / 35, -2582 / 14175),
    (46 / 45, 152 / 945, -11966 / 14175),
    (3044 / 2835, 3802 / 14175),
    (6059 / 4725,),
)
CONFORMAL_TO_LATITUDE = (
    (2, -2 / 3, -2, 116 / 45),
    (7 / 3, -8 / 5, -227 / 45),
    (56 / 15, -136 / 35),
    (4279 / 630,),
)
SPHERE_TO_UTM = (
    (1 / 2, -2 / 3, 5 / 16, 41 / 180, -127 / 288, 7891 / 37800),
    (13 / 48, -3 / 5, 557 / 1440, 281 / 630, -1983433 / 1935360),
    (61 / 240, -103 / 140, 15061 / 26880, 167603 / 181440),
    (49561 / 161280, -179 / 168, 6601661 / 7257600),
    (34729 / 80640, -3418889 / 1995840),
    (212378941 / 319334400,),
)
UTM_TO_SPHERE = (
    (-1 / 2, 2 / 3, -37 / 96, 1 / 360, 81 / 512, -96199 / 604800),
    (-1 / 48, -1 / 15, 437 / 1440, -46 / 105, 1118711 / 3870720),
    (-17 / 480, 37 / 840, 209 / 4480, -5569 / 90720),
    (-4397 / 161280, 11 / 504, 830251 / 7257600),
    (-4583 / 161280, 108847 / 3991680),
    (-20648693 / 638668800,),
)


def _eccentricity(flattening: float) -> float:
    return math.sqrt(flattening * (2 - flattening))


def _series_sum(
    coefficients: Sequence[Sequence[float]], flattening: float, term: str
) -> str:
    """Build the SQL sum of a series; `term` is the template of its j-th function, with `{k}` = 2j."""
    n = flattening / (2 - flattening)
    return " + ".join(
        f"{literal(sum(coeff * n**power for power, coeff in enumerate(row, j)))} * {term.format(k=2 * j)}"
        for j, row in enumerate(coefficients, 1)
    )


def _zone_area(sin_latitude: float) -> float:
    e = _eccentricity(GRS80_FLATTENING)
    return (
        sin_latitude / (1 - (e * sin_latitude) ** 2) + math.atanh(e * sin_latitude) / e
    )


def _map_constants() -> tuple[str, str, str, str]:
    """Return sin and cos of the centre's authalic latitude, and metres per radian east and north."""
    e = _eccentricity(GRS80_FLATTENING)
    centre_lat = math.radians(MAP_CENTRE_DEGREES[1])
    authalic_lat = math.asin(_zone_area(math.sin(centre_lat)) / _zone_area(1))
    radius = EQUATOR_RADIUS * math.sqrt((1 - e**2) * _zone_area(1) / 2)
    parallel_radius = (
        EQUATOR_RADIUS
        * math.cos(centre_lat)
        / math.sqrt(1 - (e * math.sin(centre_lat)) ** 2)
    )
    x_scale = parallel_radius / math.cos(authalic_lat)
    return tuple(
        map(
            literal,
            (
                math.sin(authalic_lat),
                math.cos(authalic_lat),
                x_scale,
                radius**2 / x_scale,
            ),
        )
    )


def _utm_radius() -> str:
    n = WGS84_FLATTENING / (2 - WGS84_FLATTENING)
    return literal(
        UTM_SCALE * EQUATOR_RADIUS / (1 + n) * (1 + n**2 / 4 + n**4 / 64 + n**6 / 256)
    )


def _degrees_to_map(df: DataFrame) -> DataFrame:
    sin0, cos0, x_scale, y_scale = _map_constants()
    e = literal(_eccentricity(GRS80_FLATTENING))
    df = derive(df, _u=f"radians(_u - {MAP_CENTRE_DEGREES[0]})", _v="sin(radians(_v))")
    area = f"(_v / (1 - pow({e} * _v, 2)) + atanh({e} * _v) / {e})"
    df = derive(df, _v=f"asin({area} / {literal(_zone_area(1))})")
    scale_factor = (
        f"sqrt(try_divide(2D, 1 + {sin0} * sin(_v) + {cos0} * cos(_v) * cos(_u)))"
    )
    return derive(
        df,
        _u=f"{MAP_CENTRE_METRES[0]} + {x_scale} * {scale_factor} * cos(_v) * sin(_u)",
        _v=f"{MAP_CENTRE_METRES[1]} + {y_scale} * {scale_factor} "
        f"* ({cos0} * sin(_v) - {sin0} * cos(_v) * cos(_u))",
    )


def _map_to_degrees(df: DataFrame) -> DataFrame:
    sin0, cos0, x_scale, y_scale = _map_constants()
    df = derive(
        df,
        _u=f"(_u - {MAP_CENTRE_METRES[0]}) / {x_scale}",
        _v=f"(_v - {MAP_CENTRE_METRES[1]}) / {y_scale}",
    )
    cos_angle = "(1 - (_u * _u + _v * _v) / 2)"
    cos_half_angle = "sqrt(1 - (_u * _u + _v * _v) / 4)"
    df = derive(
        df,
        _u=f"atan2(_u * {cos_half_angle}, {cos0} * {cos_angle} - {sin0} * _v * {cos_half_angle})",
        _v=f"asin({sin0} * {cos_angle} + {cos0} * _v * {cos_half_angle})",
    )
    lat_correction = _series_sum(
        AUTHALIC_TO_LATITUDE, GRS80_FLATTENING, "sin({k} * _v)"
    )
    return derive(
        df,
        _u=f"{MAP_CENTRE_DEGREES[0]} + degrees(_u)",
        _v=f"degrees(_v + {lat_correction})",
    )


def _krueger_step(df: DataFrame, coefficients: Sequence[Sequence[float]]) -> DataFrame:
    return derive(
        df,
        _u="_u + "
        + _series_sum(coefficients, WGS84_FLATTENING, "cos({k} * _v) * sinh({k} * _u)"),
        _v="_v + "
        + _series_sum(coefficients, WGS84_FLATTENING, "sin({k} * _v) * cosh({k} * _u)"),
    )


def _degrees_to_utm(df: DataFrame) -> DataFrame:
    e = literal(_eccentricity(WGS84_FLATTENING))
    df = derive(df, _u=f"radians(_u - {UTM_MERIDIAN})", _v="sin(radians(_v))")
    df = derive(df, _v=f"sinh(atanh(_v) - {e} * atanh({e} * _v))")
    df = derive(df, _u="atanh(sin(_u) / hypot(1, _v))", _v="atan2(_v, cos(_u))")
    df = _krueger_step(df, SPHERE_TO_UTM)
    return derive(
        df, _u=f"{UTM_FALSE_EASTING} + {_utm_radius()} * _u", _v=f"{_utm_radius()} * _v"
    )


def _utm_to_degrees(df: DataFrame) -> DataFrame:
    df = derive(
        df,
        _u=f"(_u - {UTM_FALSE_EASTING}) / {_utm_radius()}",
        _v=f"_v / {_utm_radius()}",
    )
    df = _krueger_step(df, UTM_TO_SPHERE)
    df = derive(df, _u="atan2(sinh(_u), cos(_v))", _v="asin(sin(_v) / cosh(_u))")
    lat_correction = _series_sum(
        CONFORMAL_TO_LATITUDE, WGS84_FLATTENING, "sin({k} * _v)"
    )
    return derive(
        df, _u=f"{UTM_MERIDIAN} + degrees(_u)", _v=f"degrees(_v + {lat_correction})"
    )


# Each transform overwrites the temporary columns `_u` (east axis) and `_v` (north axis).
_TO_DEGREES = {DEGREES: lambda df: df, MAP: _map_to_degrees, UTM_33: _utm_to_degrees}
_FROM_DEGREES = {DEGREES: lambda df: df, MAP: _degrees_to_map, UTM_33: _degrees_to_utm}


def reproject_points(
    df: DataFrame,
    point: Point,
    source_epsg: int,
    output_columns: Point,
    target_epsg: int,
) -> DataFrame:
    """Reproject `point` from `source_epsg` to `target_epsg` and add it as `output_columns`."""
    if source_epsg not in _TO_DEGREES or target_epsg not in _FROM_DEGREES:
        raise ValueError(f"can convert between EPSG {sorted(_TO_DEGREES)} only")
    lon_lat = _TO_DEGREES[source_epsg](
        derive(df, _u=f"double({point[0]})", _v=f"double({point[1]})")
    )
    return _FROM_DEGREES[target_epsg](lon_lat).withColumnsRenamed(
        dict(zip(("_u", "_v"), output_columns))
    )
