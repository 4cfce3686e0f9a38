"""An exact nearest-neighbour join on the globe, within a small radius.

Positions are converted to 3D Cartesian coordinates and joined on the cubes of a grid, so the poles
and the date line need no special handling. Each cube has a candidate list of all sites within the
search radius of it, so a point is shuffled once, by its cube key, and matched against that list.

Position noise can put any number of sites and points into one cube, and pairing them all would be
quadratic. Where a candidate list would be too long, a dense cube is therefore summarized by its
bounding box and a representative: its site with the lowest id. The nearest representative tightens
a point's search radius, and the search continues in a finer grid only in cubes that could contain
a better match.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    collect_set,
    cos,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tripstar.functions.points import EARTH_RADIUS_KM, great_circle_km
from tripstar.operators.lookup import lookup
from tripstar.parallel import run_in_parallel
from tripstar.scratch import materialize, materialize_and_measure, temporary_tables

_AXES = ("a", "b", "c")
_RESULT_COLUMNS = ("id", "distance_m")
_SITES_PER_CUBE = 16
_GRID_REFINEMENT_FACTOR = 4

# Cube edge in search radii. At this size, a site is on three or four candidate lists on average.
_LIST_CUBE_RADII = 4
_SITES_PER_LIST = 1024

# Initial cube edge in search radii. At this size, a point probes two or three cubes on average.
_FIRST_CUBE_RADII = 6

# Exceeds double-precision rounding error at the Earth's scale. Grid refinement stops below this.
_TOLERANCE_M = 1e-6


def find_nearest_sites(
    points: DataFrame, key: Sequence[str], sites: DataFrame, radius_m: float
) -> DataFrame:
    """Return the ``id`` and ``distance_m`` of each point's nearest site within the radius.

    Both are null if no site is in range. Distances are compared in whole millimetres, and ties
    are broken by the lowest id.

    :param points: rows with a unique ``key`` and a ``position``.
    :param sites: rows with an ``id`` and a ``position``.
    """
    spark = points.sparkSession
    margin_m = radius_m + 0.001
    size = _LIST_CUBE_RADII * margin_m
    with temporary_tables(spark) as persist_result:
        points, sites = run_in_parallel(
            spark,
            partial(materialize, points.select(*key, "position")),
            partial(materialize, sites.select("id", "position")),
        )
        point_cube = _cube_key(
            _grid_index(size, _with_cartesian_coordinates("position"))
        )
        points = points.withColumn("cube", point_cube)
        sites = sites.select(
            "id", col("position").alias("site"), _with_cartesian_coordinates("position")
        )
        candidates = _explode_neighbour_cubes(sites, size, margin_m).drop("position")
        dense_cubes, dense_cube_count = materialize_and_measure(
            candidates.groupBy("cube")
            .count()
            .filter(col("count") > _SITES_PER_LIST)
            .select("cube"),
            count("*"),
        )
        if not dense_cube_count:
            return persist_result(
                _find_nearest_from_lists(points, key, candidates, radius_m)
            )

        def join_dense_cubes(how: str) -> tuple[DataFrame, DataFrame]:
            return (
                lookup(points, dense_cubes, "cube", how, spread_by=key),
                lookup(candidates, dense_cubes, "cube", how, spread_by="id"),
            )

        (sparse_points, sparse_sites), (dense_points, dense_sites) = join_dense_cubes(
            "left_anti"
        ), join_dense_cubes("left_semi")
        dense_matches = _find_nearest_in_dense_cubes(
            dense_points, key, dense_sites, radius_m
        )
        return persist_result(
            _find_nearest_from_lists(sparse_points, key, sparse_sites, radius_m).union(
                dense_matches
            )
        )


def _find_nearest_from_lists(
    points: DataFrame, key: Sequence[str], candidates: DataFrame, radius_m: float
) -> DataFrame:
    """Find each point's nearest site in the candidate list of its cube."""
    candidate = struct("id", _with_cartesian_coordinates("site"))
    sites_by_cube = (
        candidates.repartition("cube")
        .groupBy("cube")
        .agg(collect_list(candidate).alias("sites"))
    )
    points_with_sites = lookup(points, sites_by_cube, "cube", spread_by=key)

    def is_in_bounding_box(candidate: Column) -> Column:
        deltas = (
            F.abs(candidate["site"][axis] - col("position")[axis]) for axis in _AXES
        )
        return reduce(and_, (delta <= radius_m + 0.001 for delta in deltas))

    def build_sort_key(candidate: Column) -> Column:
        distance_m = _metres_to_site(candidate["site"])
        return struct(
            _to_millimetres(distance_m).alias("mm"),
            candidate["id"].alias("id"),
            distance_m.alias("distance_m"),
        )

    nearest = array_min(
        transform(F.filter("sites", is_in_bounding_box), build_sort_key)
    )
    is_within_radius = col("best.mm") <= _to_millimetres(lit(radius_m))
    return (
        points_with_sites.select(*key, "sites", _with_cartesian_coordinates("position"))
        .select(*key, nearest.alias("best"))
        .select(
            *key,
            *(
                when(is_within_radius, col("best")[name]).alias(name)
                for name in _RESULT_COLUMNS
            ),
        )
    )


def _find_nearest_in_dense_cubes(
    points: DataFrame, key: Sequence[str], sites: DataFrame, radius_m: float
) -> DataFrame:
    """Find each point's nearest site by iterative grid refinement."""
    points_with_id = points.select(
        *key,
        _with_cartesian_coordinates("position"),
        monotonically_increasing_id().alias("point"),
    )
    distinct_sites = sites.groupBy("site").agg(F.min("id").alias("id"))
    distance = col("distance_m")
    points, sites = run_in_parallel(
        points.sparkSession,
        partial(materialize, points_with_id),
        partial(
            materialize,
            distinct_sites.select("id", _with_cartesian_coordinates("site")),
        ),
    )
    nearest = (
        _find_candidate_pairs(points.drop(*key), sites, radius_m)
        .withColumn("distance_m", _metres_to_site(col("site")))
        .filter(_to_millimetres(distance) <= col("reach_mm"))
        .groupBy("point")
        .agg(F.min(struct(_to_millimetres(distance), "id", distance)).alias("best"))
    )
    return points.join(nearest, "point", "left").select(
        *key, "best.id", "best.distance_m"
    )


def _find_candidate_pairs(
    points: DataFrame, sites: DataFrame, radius_m: float
) -> DataFrame:
    """Return point-site pairs that include each point's nearest site within the radius."""
    margin_m = radius_m + 0.001
    size = _FIRST_CUBE_RADII * margin_m
    points_with_radius = points.withColumn("reach_mm", _to_millimetres(lit(radius_m)))
    probes = _explode_neighbour_cubes(points_with_radius, size, margin_m)
    candidate_dfs = []
    while True:
        sites = sites.withColumn("cube", _cube_key(_grid_index(size, col("site"))))
        site_counts = sites.groupBy("cube").count()
        dense_cubes, dense_cube_count = materialize_and_measure(
            site_counts.filter(col("count") > _SITES_PER_CUBE).select("cube"),
            count("*"),
        )
        is_last_level = not dense_cube_count or size < _TOLERANCE_M
        sparse_sites = (
            sites
            if is_last_level
            else lookup(sites, dense_cubes, "cube", "left_anti", spread_by="id")
        )
        candidate_dfs.append(
            lookup(probes, sparse_sites, "cube", "inner", spread_by="point")
        )
        if is_last_level:
            pairs = [
                df.select(*points_with_radius.columns, "id", "site")
                for df in candidate_dfs
            ]
            return reduce(DataFrame.union, pairs)

        sites = materialize(
            lookup(sites, dense_cubes, "cube", "left_semi", spread_by="id")
        )
        size /= _GRID_REFINEMENT_FACTOR
        summaries = _summarize_cubes(sites, size)
        visits = _promising(
            lookup(probes, summaries, "cube", "inner", spread_by="point")
        )
        candidate_dfs.append(visits)
        probes = _find_subcubes_in_range(visits.filter("may_improve"), size)


def _explode_neighbour_cubes(
    points: DataFrame, size: float, margin_m: float
) -> DataFrame:
    probes = points
    for axis in _AXES:
        coord = col("position")[axis]
        low = floor((coord - margin_m) / size)
        high = floor((coord + margin_m) / size)
        probes = probes.withColumn(axis, explode(sequence(low, high)))
    return probes.select(*points.columns, _cube_key(struct(*_AXES)).alias("cube"))


def _summarize_cubes(sites: DataFrame, subcube_size: float) -> DataFrame:
    """Compute each cube's representative site, bounding box and non-empty subcubes (``parts``)."""
    return sites.groupBy("cube").agg(
        F.min("id").alias("id"),
        min_by("site", "id").alias("site"),
        collect_set(_grid_index(subcube_size, col("site"))).alias("parts"),
        struct(*(F.min(f"site.{axis}").alias(axis) for axis in _AXES)).alias("low"),
        struct(*(F.max(f"site.{axis}").alias(axis) for axis in _AXES)).alias("high"),
    )


def _promising(visits: DataFrame) -> DataFrame:
    """Prune the dense cubes probed by each point and tighten its search radius.

    Keep the cube with the nearest representative and any cubes that could contain a better match.
    """
    box_distance_mm = _min_distance_to_box_mm(
        lambda axis: (col("low")[axis], col("high")[axis])
    )
    sort_key = struct(_to_millimetres(_metres_to_site(col("site"))).alias("mm"), "id")
    lower_bound = col("at_best")
    upper_bound = col("to_beat")
    candidate_cubes = (
        visits.withColumn("at_best", struct(box_distance_mm.alias("mm"), "id"))
        .filter(lower_bound["mm"] <= col("reach_mm"))
        .withColumn("to_beat", F.min(sort_key).over(Window.partitionBy("point")))
        .filter(lower_bound <= upper_bound)
    )
    radius_mm = least("reach_mm", upper_bound["mm"]).alias("reach_mm")
    may_improve = (lower_bound < upper_bound).alias("may_improve")
    return materialize(
        candidate_cubes.select(
            "point", "position", radius_mm, "id", "site", "parts", may_improve
        )
    )


def _find_subcubes_in_range(visits: DataFrame, size: float) -> DataFrame:
    subcube = col("part")
    distance_mm = _min_distance_to_box_mm(
        lambda axis: (subcube[axis] * size, (subcube[axis] + 1) * size)
    )
    in_range = visits.withColumn("part", explode("parts")).filter(
        distance_mm <= col("reach_mm")
    )
    return in_range.select(
        "point", "position", "reach_mm", _cube_key(subcube).alias("cube")
    )


def _min_distance_to_box_mm(bounds: Callable[[str], tuple[Column, Column]]) -> Column:
    """Return a lower bound on a point's distance to any site in a box, given per-axis bounds."""
    squared_deltas = []
    for axis in _AXES:
        coord, (low, high) = col("position")[axis], bounds(axis)
        squared_deltas.append(F.pow(greatest(low - coord, coord - high, lit(0.0)), 2))
    return _to_millimetres(sqrt(reduce(add, squared_deltas)) - _TOLERANCE_M)


def _with_cartesian_coordinates(position: str) -> Column:
    """Add Earth-centred Cartesian coordinates, in metres, to a position struct."""
    lon = radians(f"{position}.x")
    lat = radians(f"{position}.y")
    unit_vector = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    coords = [
        (value * (EARTH_RADIUS_KM * 1000)).alias(axis)
        for axis, value in zip(_AXES, unit_vector)
    ]
    return struct(f"{position}.x", f"{position}.y", *coords).alias(position)


def _grid_index(size: float, position: Column) -> Column:
    return struct(*(floor(position[axis] / size).alias(axis) for axis in _AXES))


def _cube_key(index: Column) -> Column:
    """Hash a grid index into a cheaper join key. Collisions only add extra candidates."""
    return xxhash64(*(index[axis] for axis in _AXES))


def _metres_to_site(site: Column) -> Column:
    point = col("position")
    return great_circle_km(point["x"], point["y"], site["x"], site["y"]) * 1000


def _to_millimetres(metres: Column) -> Column:
    return floor(metres * 1000 + 0.5)
