"""Geometry column functions over nested point structs.

A point is ``STRUCT<x, y[, z]>``, a line ``ARRAY<point>``, a multiline ``ARRAY<line>``,
a polygon ``ARRAY<ring>`` and a multipolygon ``ARRAY<polygon>``. Everything here is a
higher-order SQL expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def drop_zm(multiline: Column) -> Column:
    """Keep x and y of every point of a multiline."""
    return F.transform(multiline, lambda line: F.transform(line, lambda p: F.struct(p["x"].alias("x"),
                                                                                    p["y"].alias("y"))))


def line_drop_z(line: Column) -> Column:
    return F.transform(line, lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y")))


def line_length(line: Column) -> Column:
    """Planar length of a line: sum of distances between consecutive points (0 for < 2 points)."""
    n = F.size(line)
    k = F.greatest(n - 1, F.lit(0))
    steps = F.zip_with(F.slice(line, 2, k), F.slice(line, 1, k),
                       lambda b, a: F.hypot(b["x"] - a["x"], b["y"] - a["y"]))
    return F.when(line.isNull(), F.lit(None).cast("double")).otherwise(
        F.aggregate(steps, F.lit(0.0), lambda acc, d: acc + d))


def multiline_length(multiline: Column) -> Column:
    """Planar length of all parts summed; gaps between parts add nothing."""
    return F.aggregate(F.transform(multiline, line_length), F.lit(0.0), lambda acc, d: acc + d)


def segments(line: Column) -> Column:
    """Consecutive point pairs of a line as ``ARRAY<STRUCT<x1,y1,x2,y2>>``."""
    k = F.greatest(F.size(line) - 1, F.lit(0))
    return F.zip_with(F.slice(line, 1, k), F.slice(line, 2, k),
                      lambda a, b: F.struct(a["x"].alias("x1"), a["y"].alias("y1"),
                                            b["x"].alias("x2"), b["y"].alias("y2")))


# --- UTM (transverse Mercator) to geographic, Krueger series ----------------------
# GRS80 ellipsoid constants and UTM zone 33N parameters.
GRS80_A = 6378137.0
GRS80_F = 1 / 298.257222101
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM33_LON0 = 15.0


def _series(n: float):
    A = GRS80_A / (1 + n) * (1 + n ** 2 / 4 + n ** 4 / 64)
    beta = [n / 2 - 2 * n ** 2 / 3 + 37 * n ** 3 / 96 - n ** 4 / 360,
            n ** 2 / 48 + n ** 3 / 15 - 437 * n ** 4 / 1440,
            17 * n ** 3 / 480 - 37 * n ** 4 / 840,
            4397 * n ** 4 / 161280]
    delta = [2 * n - 2 * n ** 2 / 3 - 2 * n ** 3 + 116 * n ** 4 / 45,
             7 * n ** 2 / 3 - 8 * n ** 3 / 5 - 227 * n ** 4 / 45,
             56 * n ** 3 / 15 - 136 * n ** 4 / 35,
             4279 * n ** 4 / 630]
    alpha = [n / 2 - 2 * n ** 2 / 3 + 5 * n ** 3 / 16 + 41 * n ** 4 / 180,
             13 * n ** 2 / 48 - 3 * n ** 3 / 5 + 557 * n ** 4 / 1440,
             61 * n ** 3 / 240 - 103 * n ** 4 / 140,
             49561 * n ** 4 / 161280]
    return A, alpha, beta, delta


def utm_to_lonlat(x: Column, y: Column, lon0: float = UTM33_LON0, false_northing: float = 0.0) -> Column:
    """Easting/northing in a UTM zone (GRS80) to ``STRUCT<lon, lat>`` in degrees."""
    n = GRS80_F / (2 - GRS80_F)
    A, _, beta, delta = _series(n)
    xi = (y - F.lit(false_northing)) / F.lit(UTM_K0 * A)
    eta = (x - F.lit(UTM_FALSE_EASTING)) / F.lit(UTM_K0 * A)
    xi_p, eta_p = xi, eta
    for j, b in enumerate(beta, start=1):
        xi_p = xi_p - F.lit(b) * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
        eta_p = eta_p - F.lit(b) * F.cos(2 * j * xi) * F.sinh(2 * j * eta)

    def place(c: Column) -> Column:
        lat = c["chi"]
        for j, d in enumerate(delta, start=1):
            lat = lat + F.lit(d) * F.sin(2 * j * c["chi"])
        return F.struct(F.degrees(c["lon"]).alias("lon"), F.degrees(lat).alias("lat"))

    # each step is a transform of its own, so that the series before it is summed once and not at every use
    sphere = F.transform(F.array(F.struct(xi_p.alias("xi"), eta_p.alias("eta"))), lambda c: F.struct(
        F.asin(F.sin(c["xi"]) / F.cosh(c["eta"])).alias("chi"),
        (F.lit(math.radians(lon0)) + F.atan2(F.sinh(c["eta"]), F.cos(c["xi"]))).alias("lon")))
    return F.transform(sphere, place)[0]


def lonlat_to_utm(lon: Column, lat: Column, lon0: float = UTM33_LON0, false_northing: float = 0.0) -> Column:
    """Longitude/latitude in degrees to ``STRUCT<x, y>`` in a UTM zone (GRS80)."""
    n = GRS80_F / (2 - GRS80_F)
    A, alpha, _, _ = _series(n)
    phi = F.radians(lat)
    dl = F.radians(lon) - F.lit(math.radians(lon0))
    e2n = 2 * math.sqrt(n) / (1 + n)
    t = F.sinh(F.atanh(F.sin(phi)) - F.lit(e2n) * F.atanh(F.lit(e2n) * F.sin(phi)))
    xi_p = F.atan(t / F.cos(dl))
    eta_p = F.atanh(F.sin(dl) / F.sqrt(1 + t * t))
    e, nn = eta_p, xi_p
    for j, a in enumerate(alpha, start=1):
        e = e + F.lit(a) * F.cos(2 * j * xi_p) * F.sinh(2 * j * eta_p)
        nn = nn + F.lit(a) * F.sin(2 * j * xi_p) * F.cosh(2 * j * eta_p)
    return F.struct((F.lit(UTM_FALSE_EASTING) + F.lit(UTM_K0 * A) * e).alias("x"),
                    (F.lit(false_northing) + F.lit(UTM_K0 * A) * nn).alias("y"))


def web_mercator(lon: Column, lat: Column) -> Column:
    """Longitude/latitude in degrees to spherical web Mercator metres."""
    r = 6378137.0
    return F.struct((F.lit(r) * F.radians(lon)).alias("x"),
                    (F.lit(r) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))).alias("y"))
