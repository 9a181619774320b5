"""Exact distance searches that avoid all-pairs comparisons in dense areas.

Locations are converted to Cartesian x, y and z in kilometres, which avoids special cases at the poles and the
antimeridian, and are indexed in a grid of cubes. Searches operate on nodes. A node is either a single point or
a cube's points summarized by their bounding box and one sample point. The box gives a lower bound on distances
and the sample an upper bound. Only nodes that these bounds leave unresolved are expanded, with one join per
level: a sparse cube into its points, and a dense cube into its 64 subcubes.
"""

import math
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staypipe.functions.geo import EARTH_RADIUS_KM, chord_to_arc_km, distance_km
from staypipe.operators.components import with_components
from staypipe.operators.skew import lookup_join
from staypipe.scratch import Materializer, materialize, workspace

_AXES = ("x", "y", "z")
_SUBDIVISION_FACTOR = 4
_MAX_LEAF_POINTS = 32

# Points closer than this (e.g. all points at a pole) are treated as identical; doubles cannot reliably separate them.
_SAME_PLACE_KM = 1e-11
# Tolerance applied to every bound so that floating-point error never prunes a true match.
_EPSILON_KM = 1e-9


def _format_per_axis(template: str) -> str:
    """Format ``template`` for each ``{axis}`` and join the results into a comma-separated SQL list."""
    return ", ".join(template.format(axis=axis) for axis in _AXES)


def _with_cartesian_coordinates(places: DataFrame) -> DataFrame:
    return places.selectExpr(
        "*",
        f"cos(radians(lat)) * cos(radians(lng)) * {EARTH_RADIUS_KM}D AS x",
        f"cos(radians(lat)) * sin(radians(lng)) * {EARTH_RADIUS_KM}D AS y",
        f"sin(radians(lat)) * {EARTH_RADIUS_KM}D AS z",
    )


def _cube(cube_size_km: float, prefix: str = "") -> Column:
    return F.struct(
        *(
            F.expr(f"floor({prefix}{axis} / {cube_size_km}D) AS {axis}")
            for axis in _AXES
        )
    )


def _point_node() -> Column:
    """Build a leaf node for a single point. Its null ``cube`` marks it as not expandable."""
    bbox_sql = _format_per_axis("{axis} AS low_{axis}, {axis} AS high_{axis}")
    return F.expr(
        f"struct(CAST(NULL AS struct<x: bigint, y: bigint, z: bigint>) AS cube, lat, lng, {bbox_sql})"
    )


def _cube_node() -> Column:
    """Aggregate points grouped by ``cube`` into a node. The sample is the point with the lowest lat, then lng."""
    bbox_sql = _format_per_axis("min({axis}) AS low_{axis}, max({axis}) AS high_{axis}")
    extents_sql = _format_per_axis("max({axis}) - min({axis})")
    cube_sql = f"if(greatest({extents_sql}) > {_SAME_PLACE_KM}D, cube, NULL)"
    sample_sql = "min(struct(lat, lng))"
    return F.expr(
        f"struct({cube_sql} AS cube, {sample_sql}.lat AS lat, {sample_sql}.lng AS lng, {bbox_sql})"
    )


def _lower_bound_km(left: str, right: str) -> Column:
    """Return a lower bound on the distance between any point in node ``left`` and any point in node ``right``."""
    gaps = (
        f"greatest({left}.low_{axis} - {right}.high_{axis}, {right}.low_{axis} - {left}.high_{axis}, 0D)"
        for axis in _AXES
    )
    sum_of_squares = " + ".join(f"pow({gap}, 2)" for gap in gaps)
    return chord_to_arc_km(f"sqrt({sum_of_squares})") - _EPSILON_KM


def _sample_distance_km(left: str, right: str) -> Column:
    return distance_km(f"{left}.lat", f"{left}.lng", f"{right}.lat", f"{right}.lng")


def _explode_nearby_cubes(
    df: DataFrame, node_column: str, radius_km: float, cube_size_km: float
) -> DataFrame:
    """Replicate each row for every ``cube`` within ``radius_km`` of its node along all axes."""
    exploded = df
    for axis in _AXES:
        min_index = (
            f"floor(({node_column}.low_{axis} - {radius_km}D) / {cube_size_km}D)"
        )
        max_index = (
            f"floor(({node_column}.high_{axis} + {radius_km}D) / {cube_size_km}D)"
        )
        exploded = exploded.withColumn(
            axis, F.expr(f"explode(sequence({min_index}, {max_index}))")
        )
    return exploded.select(*df.columns, F.struct(*_AXES).alias("cube"))


def _build_index_levels(
    points: DataFrame, cube_size_km: float, materializer: Materializer
) -> Iterator[DataFrame]:
    """Yield a (cube, child) mapping of cubes to child nodes for each index level, from ``cube_size_km`` down."""
    while True:
        indexed = points.withColumn("cube", _cube(cube_size_km))
        with_counts = lookup_join(
            indexed, indexed.groupBy("cube").count(), ["cube"], "inner"
        )
        dense_points = with_counts.filter(F.col("count") > _MAX_LEAF_POINTS)
        cube_size_km /= _SUBDIVISION_FACTOR
        subcubes = (
            dense_points.withColumns(
                {"parent": F.col("cube"), "cube": _cube(cube_size_km)}
            )
            .groupBy("parent", "cube")
            .agg(_cube_node().alias("child"))
            .drop("cube")
        )
        yield with_counts.filter(F.col("count") <= _MAX_LEAF_POINTS).select(
            "cube", _point_node().alias("child")
        ).union(subcubes)
        points = materializer(dense_points.select(*points.columns))


def find_nearest_points(
    places: DataFrame,
    points: DataFrame,
    radius_km: float,
    tie_tolerance_km: float = 1e-6,
) -> DataFrame:
    """For each (place_id, lat, lng), find the nearest of the distinct ``points`` (lat, lng) within ``radius_km``.

    Returns place_id with the point's lat, lng and distance_km; places without a match are omitted.
    Points less than ``tie_tolerance_km`` farther than the nearest are tied. Ties go to the lowest lat, then lng.
    """
    with workspace(places.sparkSession) as materializer:
        return materialize(
            _search_nearest_points(
                places, points, radius_km, tie_tolerance_km, materializer
            )
        )


def _search_nearest_points(
    places: DataFrame,
    points: DataFrame,
    radius_km: float,
    tie_tolerance_km: float,
    materializer: Materializer,
) -> DataFrame:
    cube_size_km = 2 * radius_km
    place_window = Window.partitionBy("place_id")
    query_points = _with_cartesian_coordinates(places).select(
        "place_id", _point_node().alias("site"), F.lit(radius_km).alias("reach")
    )
    frontier = _explode_nearby_cubes(query_points, "site", radius_km, cube_size_km)
    level_results = []
    for children in _build_index_levels(
        materializer(_with_cartesian_coordinates(points)), cube_size_km, materializer
    ):
        within_radius = _lower_bound_km("site", "child") <= F.col("reach")
        candidates = materializer(
            lookup_join(frontier, children, ["cube"], "inner", scatter_by=["place_id"])
            .filter(within_radius)
            .withColumn("distance_km", _sample_distance_km("site", "child"))
            .withColumn(
                "reach",
                F.least(
                    "reach", F.min("distance_km").over(place_window) + tie_tolerance_km
                ),
            )
            .filter(within_radius)
        )
        level_results.append(
            candidates.select("place_id", "child.lat", "child.lng", "distance_km")
        )
        frontier = candidates.select(*query_points.columns, "child.cube").filter(
            F.col("cube").isNotNull()
        )
        if frontier.isEmpty():
            break
    return (
        reduce(DataFrame.union, level_results)
        .filter(F.col("distance_km") <= radius_km)
        .withColumn(
            "behind_km", F.col("distance_km") - F.min("distance_km").over(place_window)
        )
        .filter(F.col("behind_km") < tie_tolerance_km)
        .groupBy("place_id")
        .agg(F.min(F.struct("lat", "lng", "distance_km")).alias("nearest"))
        .select("place_id", "nearest.*")
    )


def _opened(
    pairs: DataFrame, node_column: str, children: DataFrame, radius_km: float
) -> DataFrame:
    """Expand the cubes on one side of ``pairs`` into their children and prune pairs beyond ``radius_km``."""
    keyed_pairs = pairs.withColumn("cube", F.col(f"{node_column}.cube"))
    joined = lookup_join(keyed_pairs, children, ["cube"], scatter_by=pairs.columns)
    expanded = joined.withColumn(node_column, F.coalesce("child", node_column)).select(
        *pairs.columns
    )
    return expanded.filter(_lower_bound_km("one", "other") <= radius_km)


def _find_linked_cubes(
    cubes: DataFrame,
    points: DataFrame,
    cube_size_km: float,
    radius_km: float,
    materializer: Materializer,
) -> DataFrame:
    """Find pairs of ``cubes`` (label, node) where a point in one is within ``radius_km`` of a point in the other."""
    # Join neighbours on blocks of 64 cubes to keep the number of candidates per cube bounded.
    block_size_km = cube_size_km * _SUBDIVISION_FACTOR
    left_cubes = _explode_nearby_cubes(
        cubes.toDF("first", "one"), "one", radius_km + _EPSILON_KM, block_size_km
    )
    right_cubes = cubes.toDF("second", "other").withColumn(
        "cube", _cube(block_size_km, "other.low_")
    )
    is_candidate = (F.col("first") < F.col("second")) & (
        _lower_bound_km("one", "other") <= radius_km
    )
    pairs = left_cubes.join(right_cubes, "cube").filter(is_candidate).drop("cube")

    is_linked = F.bool_or(_sample_distance_km("one", "other") <= radius_km).over(
        Window.partitionBy("first", "second")
    )
    can_expand = F.col("one.cube").isNotNull() | F.col("other.cube").isNotNull()
    levels = _build_index_levels(points, cube_size_km, materializer)
    edges = []
    while True:
        flagged = materializer(pairs.withColumn("linked", is_linked))
        edges.append(flagged.filter("linked").select("first", "second"))
        unresolved = flagged.filter(~F.col("linked") & can_expand).drop("linked")
        if unresolved.isEmpty():
            return reduce(DataFrame.union, edges)
        children = next(levels)
        pairs = _opened(
            _opened(unresolved, "one", children, radius_km),
            "other",
            children,
            radius_km,
        )


def with_clusters(places: DataFrame, radius_km: float) -> DataFrame:
    """Cluster materialized ``places`` (place_id, lat, lng) and return (place_id, component).

    Places connected by hops of at most ``radius_km`` share a component. Cubes are small enough that all places
    in one are neighbours, so the graph is built over cubes and has bounded degree regardless of density.
    """
    chord_km = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    cube_size_km = (chord_km - _EPSILON_KM) / math.sqrt(3)
    points = _with_cartesian_coordinates(places)
    indexed = points.withColumn("cube", _cube(cube_size_km))
    cubes = materialize(
        indexed.groupBy("cube").agg(
            F.min("place_id").alias("label"), _cube_node().alias("node")
        )
    )
    with workspace(places.sparkSession) as materializer:
        edges = _find_linked_cubes(
            cubes.select("label", "node"),
            points.drop("place_id"),
            cube_size_km,
            radius_km,
            materializer,
        )
        components = with_components(cubes.select("cube", "label"), "label", edges)
    return lookup_join(
        indexed, components, ["cube"], "inner", scatter_by=["place_id"]
    ).select("place_id", "component")
