"""Exact geospatial k-nearest neighbours, without all-pairs comparisons in dense areas.

Locations are mapped to the unit sphere, so the poles and the antimeridian need no special handling. They are
counted in cubic grids whose cell width halves at each level. The smallest cell containing a location and enough
other points bounds its search radius, and each location searches only the grid level matching that radius.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.operators.joins import lookup_join, disable_broadcast
from tunemart.operators.ranking import top_n_per_key
from tunemart.session import materialize, materialize_measuring

EARTH_RADIUS_KM = 6371.0
FINEST_CELL_KM = 0.00001

_AXES = ("x", "y", "z")
_CELL_COLUMNS = ["level", *(f"cell_{axis}" for axis in _AXES)]
_COORDINATE_COLUMNS = ["latitude", "longitude"]
# Pads the search radius so rounding errors cannot exclude a neighbour on the boundary.
_EPSILON = 1e-12
_HAVERSINE = """
    pow(sin(radians(other_latitude - latitude) / 2), 2)
    + cos(radians(latitude)) * cos(radians(other_latitude)) * pow(sin(radians(other_longitude - longitude) / 2), 2)"""
_DISTANCE_KM = f"{2 * EARTH_RADIUS_KM} * asin(sqrt(least(1, {_HAVERSINE})))"
_SQUARED_CHORD = " + ".join(
    f"({axis} - other_{axis}) * ({axis} - other_{axis})" for axis in _AXES
)
# Points at a pole or on the antimeridian have several equivalent coordinates, which must all be 0 km apart.
_NORMALISED_LONGITUDE = "CASE WHEN abs(latitude) = 90 THEN 0 WHEN longitude = -180 THEN 180 ELSE longitude END"


def nearest_neighbours(points: DataFrame, limit: int, within_km: float) -> DataFrame:
    """Return the nearest neighbours (`place`, `other_id`, `distance_km`) of each point (`id`, `latitude`, `longitude`).

    Ties are broken by smallest id. Points with null or out-of-range coordinates are excluded.
    """
    valid_points = points.filter("abs(latitude) <= 90 AND abs(longitude) <= 180")
    normalised_points = valid_points.selectExpr(
        "id", "latitude", f"{_NORMALISED_LONGITUDE} AS longitude"
    )
    # Points at the same location share a neighbour list, so fetch one extra to allow for dropping the self-match.
    k = limit + 1
    distance_order = ["distance_km", "other_id"]
    candidates = _candidates(
        materialize(_group_by_location(normalised_points, k)), k, within_km
    )
    location_neighbours = top_n_per_key(
        candidates, _COORDINATE_COLUMNS, distance_order, k
    ).drop("place")
    point_neighbours = lookup_join(
        normalised_points, location_neighbours, _COORDINATE_COLUMNS, "inner"
    ).filter("id != other_id")
    return top_n_per_key(point_neighbours, ["id"], distance_order, limit).select(
        "id", "place", "other_id", "distance_km"
    )


def _group_by_location(points: DataFrame, k: int) -> DataFrame:
    """Return one row per location with its `k` smallest `ids`, since only those can be selected as neighbours."""
    return (
        top_n_per_key(points, _COORDINATE_COLUMNS, ["id"], k)
        .groupBy(*_COORDINATE_COLUMNS)
        .agg(F.collect_list("id").alias("ids"))
        .selectExpr(
            "*",
            "cos(radians(latitude)) * cos(radians(longitude)) AS x",
            "cos(radians(latitude)) * sin(radians(longitude)) AS y",
            "sin(radians(latitude)) AS z",
        )
    )


def _candidates(locations: DataFrame, k: int, within_km: float) -> DataFrame:
    """Return the points within each location's search radius, which include its `k` nearest."""
    grid = _MultiLevelGrid(within_km)
    query_locations, metrics = materialize_measuring(
        grid.with_reach(locations, k), levels=F.collect_set("level")
    )
    aliased_columns = (
        f"{name} AS other_{name}" for name in (*_COORDINATE_COLUMNS, *_AXES)
    )
    indexed_locations = grid.in_cells(locations, metrics["levels"]).selectExpr(
        *_CELL_COLUMNS, "ids", *aliased_columns
    )
    return (
        grid.cells_to_search(query_locations)
        .join(disable_broadcast(indexed_locations), _CELL_COLUMNS)
        .filter(f"{_SQUARED_CHORD} <= reach * reach")
        .selectExpr(
            *_COORDINATE_COLUMNS,
            f"{_DISTANCE_KM} AS distance_km",
            "explode(ids) AS other_id",
        )
        .filter(F.col("distance_km") <= within_km)
    )


class _MultiLevelGrid:
    """Spatial index whose level 0 cells are as wide as the maximum search radius. Lengths are unit-sphere chords."""

    def __init__(self, within_km: float):
        max_cell_km = max(within_km, FINEST_CELL_KM)
        self.widest = f"{2 * math.sin(min(max_cell_km / EARTH_RADIUS_KM, math.pi) / 2) + _EPSILON}D"
        self.finest_level = math.ceil(math.log2(max_cell_km / FINEST_CELL_KM))
        self.side = f"({self.widest} / shiftleft(1L, level))"

    def in_cells(self, locations: DataFrame, levels: Iterable[int]) -> DataFrame:
        """Return one row per location and level, with the coordinates of the containing cell."""
        with_levels = locations.withColumn(
            "level", F.explode(F.lit(list(levels)).cast("array<int>"))
        )
        return with_levels.selectExpr(
            "*", *(f"floor({axis} / {self.side}) AS cell_{axis}" for axis in _AXES)
        )

    def with_reach(self, locations: DataFrame, k: int) -> DataFrame:
        """Add `reach`, a search radius containing at least `k` points, capped at the maximum search radius.

        Also add the `level` of the finest grid whose cells are at least that wide.
        """
        cells = self.in_cells(locations, range(self.finest_level + 1))
        bounds = [
            F.expr(f"{agg_name}({axis}) AS {agg_name}_{axis}")
            for axis in _AXES
            for agg_name in ("min", "max")
        ]
        bounding_boxes = cells.groupBy(*_CELL_COLUMNS).agg(
            F.sum(F.size("ids")).alias("points"), *bounds
        )
        max_squared_distance = " + ".join(
            f"pow(greatest({axis} - min_{axis}, max_{axis} - {axis}), 2)"
            for axis in _AXES
        )
        search_radius = F.expr(
            f"least(sqrt(min({max_squared_distance})) + {_EPSILON}, {self.widest}) AS reach"
        )
        level = F.expr(
            f"int(least(floor(log2({self.widest} / reach)), {self.finest_level}))"
        )
        with_bounds = lookup_join(
            cells, bounding_boxes.filter(F.col("points") >= k), _CELL_COLUMNS
        )
        return (
            with_bounds.groupBy(*_COORDINATE_COLUMNS, *_AXES)
            .agg(search_radius)
            .withColumn("level", level)
        )

    def cells_to_search(self, locations: DataFrame) -> DataFrame:
        """Return the cells (at most 27) covering each location's search radius at its grid level."""
        cells = locations
        for axis in _AXES:
            cell_range = f"sequence(floor(({axis} - reach) / {self.side}), floor(({axis} + reach) / {self.side}))"
            cells = cells.withColumn(f"cell_{axis}", F.expr(f"explode({cell_range})"))
        return cells
