"""Pairs of places within a distance, through cells of a grid around the globe.

Places are points on the unit sphere, and cells are cubes as wide as the distance.  Two places within it lie
in the same or in touching cells, so each place is compared with 27 cells and not with the whole table.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoload.operators.knn import EARTH_RADIUS_KM, haversine_km, unit_vector

AXES = ("x", "y", "z")


def pairs_within(places: DataFrame, key: str, km: float) -> DataFrame:
    """``a`` and ``b``, with ``a`` < ``b``: the ``key`` values of all places at most ``km`` apart by great circle.

    ``places`` has ``key``, ``latitude`` and ``longitude`` in degrees; places without coordinates have no pairs.
    """
    width = 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2) * (1 + 1e-9) + 1e-12
    known = places.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    cells = [F.floor(c / width).alias(axis) for axis, c in zip(AXES, unit_vector("latitude", "longitude"), strict=True)]
    at = known.select(F.struct(F.col(key).alias("key"), "latitude", "longitude").alias("p"), *cells)
    steps = F.array(*[F.struct(*[F.lit(d).alias(f"d{a}") for a, d in zip(AXES, step, strict=True)]) for step in itertools.product((-1, 0, 1), repeat=3)])
    around = at.withColumn("step", F.explode(steps)).select(F.col("p").alias("q"), *[(F.col(a) + F.col(f"step.d{a}")).alias(a) for a in AXES])
    near = around.join(at, list(AXES)).where((F.col("q.key") < F.col("p.key")) & (haversine_km("q", "p") <= km))
    return near.select(F.col("q.key").alias("a"), F.col("p.key").alias("b"))
