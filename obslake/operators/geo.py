"""Nearest-neighbour matching of points on a sphere without a cross join.

Points map to unit vectors and then to cubes whose side exceeds the chord of the
search radius. Any two points within the radius sit in the same or adjacent cubes, so
each query point is offered only the candidates of its 27 neighbouring cubes: an
equi-join on the cube id, exact and bounded by geography rather than by data volume.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _cell(lat: Column, lon: Column, side: float, by: float = 0.0) -> list[Column]:
    """The cube of a point, or of what lies ``by`` further along each axis."""
    p, l = F.radians(lat), F.radians(lon)
    xyz = [F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)]
    return [F.floor((c + by) / side).cast("long") for c in xyz]


def near_pairs(left: DataFrame, right: DataFrame, keys: list[str], radius_km: float, radius: float = EARTH_RADIUS_KM) -> DataFrame:
    """Rows of ``left`` (latitude, longitude) and ``right`` (c_lat, c_lon) that agree in ``keys`` and lie within ``radius_km``.

    Cubes are two reaches wide here, so what lies near a point is in at most two of them along each axis.
    The sides meet by shuffle: compressed files look small to Spark, and a broadcast would hold their rows in the driver.
    """
    reach = 2 * math.sin(radius_km / (2 * radius)) * 1.01 + 1e-12
    cube, around = ["kx", "ky", "kz"], left
    for k, first, last in zip(cube, *[_cell(F.col("latitude"), F.col("longitude"), 2 * reach, by) for by in (-reach, reach)]):
        around = around.withColumn(k, F.explode(F.sequence(first, last)))
    placed = right.withColumns(dict(zip(cube, _cell(F.col("c_lat"), F.col("c_lon"), 2 * reach))))
    distance = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("c_lat"), F.col("c_lon"), radius)
    return around.join(placed.hint("merge"), [*keys, *cube]).where(distance <= radius_km).drop(*cube)


def nearest_within(
    points: DataFrame, candidates: DataFrame, radius_km: float, cand_id: str = "station_id",
    radius: float = EARTH_RADIUS_KM,
) -> DataFrame:
    """For each distinct (latitude, longitude) of ``points``, the nearest candidate.

    ``candidates`` has ``cand_id``, ``c_lat``, ``c_lon``. Ties go to the smaller id.
    Points with no candidate within ``radius_km`` get null id and distance.
    """
    chord = 2 * math.sin(radius_km / (2 * radius))
    side = chord * 1.01 + 1e-12
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    cx, cy, cz = _cell(F.col("latitude"), F.col("longitude"), side)
    probes = (
        points.select("latitude", "longitude", cx.alias("cx"), cy.alias("cy"), cz.alias("cz"))
        .withColumn("dx", F.explode(offsets)).withColumn("dy", F.explode(offsets)).withColumn("dz", F.explode(offsets))
        .select("latitude", "longitude", (F.col("cx") + F.col("dx")).alias("kx"),
                (F.col("cy") + F.col("dy")).alias("ky"), (F.col("cz") + F.col("dz")).alias("kz"))
    )
    kx, ky, kz = _cell(F.col("c_lat"), F.col("c_lon"), side)
    cands = candidates.select(cand_id, "c_lat", "c_lon", kx.alias("kx"), ky.alias("ky"), kz.alias("kz"))
    pairs = probes.join(cands, ["kx", "ky", "kz"]).withColumn(
        "distance_km", great_circle_km(F.col("latitude"), F.col("longitude"), F.col("c_lat"), F.col("c_lon"), radius)
    ).where(F.col("distance_km") <= radius_km)
    best = pairs.groupBy("latitude", "longitude").agg(F.min(F.struct("distance_km", cand_id)).alias("b"))
    return points.join(best, ["latitude", "longitude"], "left").select(
        "latitude", "longitude", F.col("b")[cand_id].alias(cand_id), F.col("b")["distance_km"].alias("distance_km")
    )
