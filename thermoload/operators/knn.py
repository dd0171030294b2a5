"""Exact k nearest neighbours by blocks of nearby points, without comparing all pairs.

Every point has a key, a *projection* of one to three coordinates, and a true
distance to other points that is never smaller than the Euclidean distance
of their projections.  (For cities on a sphere the projection is the 3-D
unit vector and the chord; for 12-month climate profiles it is the profile's
coordinates on three orthonormal directions.)

Points that are equal but for their keys form one *place*, which stands for its
k + 1 smallest keys: no point needs more of them.  Places are cut into blocks
of about ``BLOCK`` at the quantiles of each coordinate, so dense regions get
small blocks.  The k + 1 nearest places in its own block bound how far a place
has to look; the blocks whose box lies within that reach hold all its nearest
ones, and only they are compared with it.

Pairs hold two numbers and a distance, and are cut to the nearest k + 1 of each
place before they are shuffled.  Only boxes are all compared with each other.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoload.session import saved

#: Places in a block, on average.
BLOCK = 64


def _places(points: DataFrame, key: Sequence[str], at: Sequence[str], members: int) -> DataFrame:
    """``id`` (in the order of the smallest keys), the ``at`` columns and the first ``members`` of each place."""
    nth = F.row_number().over(Window.partitionBy(*at).orderBy(*key))
    first = points.withColumn("_nth", nth).where(F.col("_nth") <= members)
    places = first.groupBy(*at).agg(F.sort_array(F.collect_list(F.struct(*key, "n_rows"))).alias("members"))
    return saved(places.orderBy(F.col("members")[0]).select(F.monotonically_increasing_id().alias("id"), *at, "members"), "places")


def _blocks(places: DataFrame, proj: Sequence[str]) -> DataFrame:
    """The places with their ``block``."""
    cuts = round((places.count() / BLOCK) ** (1 / len(proj)))
    blocks = places.withColumn("block", F.lit(0).cast("long"))
    if cuts > 1:
        for c in proj:
            marks = blocks.groupBy("block").agg(F.percentile_approx(c, [i / cuts for i in range(1, cuts)]).alias("marks"))
            part = F.size(F.filter("marks", lambda mark: mark < F.col(c)))
            blocks = blocks.join(F.broadcast(marks), "block").withColumn("block", F.col("block") * cuts + part).drop("marks")
    return saved(blocks, "blocks")


def _nearest(pairs: DataFrame, n: int) -> DataFrame:
    """The ``n`` nearest places (``near``) of each ``id``."""
    rank = F.row_number().over(Window.partitionBy("id").orderBy("distance", "near"))
    return pairs.withColumn("_rank", rank).where(F.col("_rank") <= n).drop("_rank")


def _gap(low: Sequence[Column], high: Sequence[Column], proj: Sequence[str]) -> Column:
    """How far the box from ``low`` to ``high`` is from the box of the block ``near_block``."""
    apart = [F.greatest(F.lit(0.0), F.col(f"near_lo_{c}") - hi, lo - F.col(f"near_hi_{c}")) for c, lo, hi in zip(proj, low, high, strict=True)]
    return F.sqrt(sum(a * a for a in apart))


def exact_knn(
    points: DataFrame,
    key: Sequence[str],
    proj: Sequence[str],
    k: int,
    distance: Callable[[str, str], Column],
    to_proj_units: Callable[[Column], Column],
) -> DataFrame:
    """The ``k`` nearest other points of every point.

    ``points`` has the ``key`` columns, the ``proj`` columns and whatever
    ``distance`` needs.  ``distance("q", "c")`` is the true distance between
    struct columns ``q`` (query) and ``c`` (candidate) holding every column
    but the key; ``to_proj_units`` converts it to a bound in projection units.
    Ties are broken by the candidate key in ascending order.

    Returns: the query key columns, ``rank`` (1..k), the neighbour key
    columns prefixed ``n_``, and ``distance``.
    """
    at = [c for c in points.columns if c not in key]
    points = saved(points.groupBy(*key, *at).agg(F.count(F.lit(1)).alias("n_rows")), "points")
    places = _places(points, key, at, k + 1)
    blocks = _blocks(places, proj)

    query = blocks.select("id", "block", F.struct(*at).alias("q"))
    candidate = blocks.select(F.col("id").alias("near"), F.col("block").alias("near_block"), F.struct(*at).alias("c"))
    pair = ["id", "near", distance("q", "c").alias("distance")]

    # how far each place has to look; rounding must not hide a block
    own = _nearest(query.join(candidate, F.col("block") == F.col("near_block")).select(*pair), k + 1)
    bound = F.when(F.count(F.lit(1)) > k, to_proj_units(F.max("distance"))).otherwise(F.lit(math.inf))
    rounding = F.lit(1e-12) * sum(F.abs(c) for c in proj)
    reach = own.groupBy("id").agg(bound.alias("reach"))
    reach = saved(blocks.join(reach, "id").select("id", "block", *at, (F.col("reach") * (1 + 1e-9) + rounding).alias("reach")), "reach")

    edges = [f(c).alias(f"{name}_{c}") for c in proj for name, f in (("lo", F.min), ("hi", F.max))]
    boxes = saved(reach.groupBy("block").agg(F.max("reach").alias("block_reach"), *edges), "boxes")
    near_boxes = boxes.drop("block_reach").select(*[F.col(c).alias(f"near_{c}") for c in boxes.columns if c != "block_reach"])
    box_gap = _gap([F.col(f"lo_{c}") for c in proj], [F.col(f"hi_{c}") for c in proj], proj)
    looks = boxes.join(near_boxes, box_gap <= F.col("block_reach")).select("block", *near_boxes.columns)

    here = [F.col(c) for c in proj]
    visits = reach.join(looks, "block").where(_gap(here, here, proj) <= F.col("reach")).select("id", "near_block", F.struct(*at).alias("q"))
    nearest = _nearest(visits.join(candidate, "near_block").select(*pair), k + 1)

    member = F.transform("members", lambda m: F.struct("distance", *[m[c].alias(c) for c in key], m["n_rows"].alias("n_rows")))
    found = nearest.join(places.select(F.col("id").alias("near"), "members"), "near").select("id", member.alias("members"))
    found = found.groupBy("id").agg(F.slice(F.sort_array(F.flatten(F.collect_list("members"))), 1, k + 1).alias("found"))
    found = places.drop("members").join(found, "id").select("found", *[F.col(c).alias(f"_at_{c}") for c in at])

    # a key that has several rows counts with each of them
    other = F.filter("found", lambda m: ~reduce(and_, [m[c].eqNullSafe(F.col(c)) for c in key]))
    times = F.transform(other, lambda m: F.array_repeat(m, F.least(F.lit(k), m["n_rows"] * F.col("n_rows")).cast("int")))
    same_place = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_at_{c}")) for c in at])
    hits = points.join(found, same_place).select(*key, F.explode(F.flatten(times)).alias("m"))
    hits = hits.select(*key, *[F.col(f"m.{c}").alias(f"n_{c}") for c in key], "m.distance")
    rank = F.row_number().over(Window.partitionBy(*key).orderBy("distance", *[f"n_{c}" for c in key]))
    ranked = hits.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select(*key, "rank", *[f"n_{c}" for c in key], "distance")


EARTH_RADIUS_KM = 6371.0


def unit_vector(lat: str, lon: str) -> list[Column]:
    la, lo = F.radians(lat), F.radians(lon)
    return [F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)]


def haversine_km(q: str, c: str, lat: str = "latitude", lon: str = "longitude") -> Column:
    la1, lo1 = F.radians(F.col(f"{q}.{lat}")), F.radians(F.col(f"{q}.{lon}"))
    la2, lo2 = F.radians(F.col(f"{c}.{lat}")), F.radians(F.col(f"{c}.{lon}"))
    a = F.pow(F.sin((la2 - la1) / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2)
    return 2 * F.lit(EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def km_to_chord(d: Column) -> Column:
    """Great-circle kilometres to the straight-line distance between unit vectors."""
    return 2 * F.sin(d / F.lit(2 * EARTH_RADIUS_KM))


def seasonal_projection(months: Sequence[str]) -> list[Column]:
    """Coordinates of a 12-month profile on three orthonormal directions:
    the constant, and the annual cosine and sine (discrete Fourier basis)."""
    m = len(months)
    ones = sum(F.col(c) for c in months) / F.lit(math.sqrt(m))
    cos = sum(F.col(c) * F.lit(math.cos(2 * math.pi * i / m)) for i, c in enumerate(months)) * F.lit(math.sqrt(2 / m))
    sin = sum(F.col(c) * F.lit(math.sin(2 * math.pi * i / m)) for i, c in enumerate(months)) * F.lit(math.sqrt(2 / m))
    return [ones, cos, sin]


def euclidean(q: str, c: str, cols: Sequence[str]) -> Column:
    return F.sqrt(sum(F.pow(F.col(f"{q}.{x}") - F.col(f"{c}.{x}"), 2) for x in cols))
