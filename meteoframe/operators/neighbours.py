"""Exact k nearest neighbours on the sphere by grid search with widening cells.

Stations are binned into latitude/longitude cells.  Each pending station looks
at its own and the eight surrounding cells and keeps its k nearest candidates.
The answer is exact once the k-th candidate is closer than any point outside
that 3 x 3 block can be; stations where that is not yet proven are retried
with cells twice as large.  The last level covers the whole globe, so every
station is answered exactly and no cap on candidates is ever applied.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoframe.functions.geo import EARTH_RADIUS_KM, haversine_km
from meteoframe.session import cut_lineage

# Cell sizes in degrees; each divides 360 so longitude cells wrap cleanly.
CELL_SIZES = (0.25, 0.5, 1.0, 2.0, 4.0, 8.0, 15.0, 30.0, 60.0, 120.0, 360.0)


def _cells(df: DataFrame, size: float) -> DataFrame:
    return df.withColumns({"ci": F.floor(F.col("lat") / size).cast("long"),
                           "cj": F.pmod(F.floor(F.col("lon") / size), F.lit(int(360 / size))).cast("long")})


def _safe_radius(size: float) -> F.Column:
    """Lower bound (km) on the distance from a station to anything outside its 3 x 3 block."""
    lat, lon = F.col("lat"), F.col("lon")
    ci = F.floor(lat / size)
    lat_lo, lat_hi = (ci - 1) * size, (ci + 2) * size
    to_south = F.when(lat_lo <= -90, F.lit(math.inf)).otherwise(F.radians(lat - lat_lo))
    to_north = F.when(lat_hi >= 90, F.lit(math.inf)).otherwise(F.radians(lat_hi - lat))
    if 3 * size >= 360:
        side = F.lit(math.inf)
    else:
        cj = F.floor(lon / size)
        delta = F.least(lon - (cj - 1) * size, (cj + 2) * size - lon)
        delta = F.least(F.radians(delta), F.lit(math.pi / 2))
        side = F.asin(F.cos(F.radians(lat)) * F.sin(delta))
    return F.lit(EARTH_RADIUS_KM) * F.least(to_south, to_north, side)


def _starting_level(pts: DataFrame, k: int) -> int:
    """Smallest cell size whose 3 x 3 block holds about k + 1 points at the average density.

    Reads one summary row (count and bounding box); finer levels would only
    leave every point unresolved.
    """
    row = pts.agg(F.count(F.lit(1)).alias("n"), (F.max("lat") - F.min("lat")).alias("dlat"),
                  (F.max("lon") - F.min("lon")).alias("dlon")).first()
    if not row or not row["n"]:
        return len(CELL_SIZES) - 1
    area = max(row["dlat"] or 0.0, 1e-6) * max(row["dlon"] or 0.0, 1e-6)
    target = math.sqrt(area * (k + 1) / row["n"]) / 3
    for level, size in enumerate(CELL_SIZES):
        if size >= target:
            return level
    return len(CELL_SIZES) - 1


def k_nearest(points: DataFrame, k: int = 3, id_col: str = "station_id",
              lat_col: str = "latitude", lon_col: str = "longitude") -> DataFrame:
    """For each point, its ``k`` nearest other points (ties by neighbour id as text).

    Returns ``id_col, rank, neighbour_id, distance_km``.
    """
    pts = (points.where(F.col(lat_col).isNotNull() & F.col(lon_col).isNotNull())
           .select(F.col(id_col).alias("id"), F.col(lat_col).alias("lat"), F.col(lon_col).alias("lon")))
    pending = pts
    answers = []
    first = _starting_level(pts, k)
    for level, size in enumerate(CELL_SIZES):
        if level < first:
            continue
        last = level == len(CELL_SIZES) - 1
        ncols = int(360 / size)
        offsets = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"))
                            for a in (-1, 0, 1) for b in (-1, 0, 1)])
        probe = (_cells(pending, size).withColumn("safe", _safe_radius(size))
                 .withColumn("o", F.explode(offsets))
                 .withColumn("ci", F.col("ci") + F.col("o.a"))
                 .withColumn("cj", F.pmod(F.col("cj") + F.col("o.b"), F.lit(ncols)))
                 .drop("o"))
        if 3 >= ncols:
            probe = probe.dropDuplicates(["id", "ci", "cj"])
        others = _cells(pts, size).select(F.col("id").alias("nid"), F.col("lat").alias("nlat"),
                                          F.col("lon").alias("nlon"), "ci", "cj")
        cand = (probe.join(others, ["ci", "cj"]).where(F.col("nid") != F.col("id"))
                .withColumn("distance_km", haversine_km(F.col("lat"), F.col("lon"), F.col("nlat"), F.col("nlon"))))
        w = Window.partitionBy("id").orderBy("distance_km", "nid")
        ranked = cand.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
        status = ranked.groupBy("id").agg(F.count(F.lit(1)).alias("found"),
                                          F.max("distance_km").alias("kth"), F.first("safe").alias("safe"))
        ok = (F.col("found") >= k) & (F.col("kth") < F.col("safe"))
        if last:
            ok = F.lit(True)
        resolved = status.where(ok).select("id")
        done = (ranked.join(resolved, "id", "left_semi")
                .select(F.col("id").alias(id_col), "rank", F.col("nid").alias("neighbour_id"), "distance_km"))
        answers.append(done)
        if last:
            break
        pending = cut_lineage(pending.join(resolved, "id", "left_anti"))
        if pending.isEmpty():
            break
    out = answers[0]
    for extra in answers[1:]:
        out = out.unionByName(extra)
    return out
