"""Averages over the surface of the globe from points that cover it unevenly.

Points fall into latitude-longitude cells.  Every cell counts once, however
many points it holds, weighted by the cosine of its middle latitude, to which
the area of a cell of fixed angular size is very nearly proportional.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cell_index(degrees: Column | str, lowest: float, highest: float, size: float) -> Column:
    """The cell from 0 that holds a coordinate: lower edges inclusive; ``highest`` joins the last cell."""
    value = F.col(degrees) if isinstance(degrees, str) else degrees
    last = int((highest - lowest) / size) - 1
    return F.least(F.floor((value - lowest) / size), F.lit(last)).cast("int")


def area_weighted_mean(points: DataFrame, value: str, by: Sequence[str], size: float = 5.0) -> DataFrame:
    """Per group of ``by``: n_points, n_cells and the area-weighted ``value`` of its cells.

    ``points`` has columns latitude and longitude in degrees; rows without either, or without the value, are left out.
    A cell's value is the plain mean of its points.  ``size`` is the cells' edge in degrees and divides 180.
    """
    located = points.dropna(subset=["latitude", "longitude", value])
    cells = located.groupBy(
        *by, cell_index("latitude", -90, 90, size).alias("row"), cell_index("longitude", -180, 180, size).alias("column")
    ).agg(F.count(F.lit(1)).alias("points"), F.avg(value).alias("mean"))
    weight = F.cos(F.radians((F.col("row") + 0.5) * size - 90))
    return cells.groupBy(*by).agg(
        F.sum("points").alias("n_points"),
        F.count(F.lit(1)).alias("n_cells"),
        (F.sum(F.col("mean") * weight) / F.sum(weight)).alias(value),
    )
