"""Great-circle distance."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6367.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between points given in decimal degrees.

    ``a`` above 1 through rounding is clamped to 1 (a NULL stays NULL).
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2 * radius) * F.asin(F.sqrt(a))


def haversine_km_array(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM) -> np.ndarray:
    """The same distance between arrays of points, for work on whole blocks inside a task."""
    p1, l1, p2, l2 = (np.radians(np.asarray(x, float)) for x in (lat1, lon1, lat2, lon2))
    a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin((l2 - l1) / 2) ** 2
    return 2 * radius * np.arcsin(np.sqrt(np.minimum(a, 1)))


def cube_cells(latitude: Column, longitude: Column, side_km: float, radius: float = EARTH_RADIUS_KM) -> Column:
    """The cube of ``side_km`` that holds a point, as a struct x, y, z.

    Points at most ``side_km`` apart lie in the same or in touching cubes, also at the poles and the date line.
    """
    lat, lon = F.radians(latitude), F.radians(longitude)
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return F.struct(*[F.floor(axis * (radius / side_km)).alias(name) for name, axis in axes.items()])
