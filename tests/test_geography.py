import math
import random
from collections import defaultdict
from unittest.mock import patch

from tests.support import assert_matches_sql, collect_sorted_rows, run_sql, write_tables
from tripstar.operators import nearest
from tripstar.plans import geography
from tripstar.schema import FACTS, LOCATIONS, RAW_TRIPS
from tripstar.statements import sql_statement


def test_snapping_is_exact_in_dense_clusters(spark, tmp_path):
    rng = random.Random(5)

    def make_cluster(x, y, stddev, size):
        coords = [(rng.gauss(x, stddev), rng.gauss(y, stddev)) for _ in range(size)]
        return [
            (f"{(x + 180) % 360 - 180:.14f}", f"{min(y, 90):.14f}") for x, y in coords
        ]

    locations = [
        *make_cluster(21.3, 47.9, 2e-5, 1500),
        *make_cluster(21.3001, 47.9, 1e-10, 300),
        *make_cluster(180, 0, 3e-5, 300),
        *((str(longitude), "90") for longitude in range(-50, 50)),
    ]
    points = [
        *make_cluster(21.3, 47.9, 1e-4, 400),
        *make_cluster(21.3001, 47.9, 1e-8, 50),
        *make_cluster(180, 0, 1e-4, 200),
        *make_cluster(0, 90, 1e-4, 30),
    ]
    rng.shuffle(locations)
    tables = {
        LOCATIONS: [(id_, None, y, x) for id_, (x, y) in enumerate(locations)],
        RAW_TRIPS: [
            (n, 1, None, f"POINT ({x} {y})", None, None, None)
            for n, (x, y) in enumerate(points)
        ],
    }
    folder = write_tables(tmp_path, tables)
    snapped_df = geography.snap_points_to_locations(spark, folder)
    assert_matches_sql(snapped_df, "snap_points_to_locations", folder)


def test_snapping_skips_grid_refinement_in_uniformly_dense_area(
    spark, tmp_path, no_broadcasts
):
    rng = random.Random(6)

    def make_points(extent, size):
        coords = [
            (rng.uniform(-extent, extent), rng.uniform(-extent, extent))
            for _ in range(size)
        ]
        return [(f"{x % 360 - 180:.8f}", f"{y:.8f}") for x, y in coords]

    locations = make_points(1e-3, 1500)
    points = make_points(1.2e-3, 500) + [(f"{x}0", y) for x, y in locations[:20]]
    tables = {
        LOCATIONS: [
            (id_, None, y, x) for id_, (x, y) in enumerate(locations + locations[:100])
        ],
        RAW_TRIPS: [
            (n, 1, None, f"POINT ({x} {y})", None, None, None)
            for n, (x, y) in enumerate(points)
        ],
    }
    folder = write_tables(tmp_path, tables)
    with patch.object(
        nearest, "_promising", wraps=nearest._promising
    ) as refinement_spy:
        snapped_df = geography.snap_points_to_locations(spark, folder)
    assert_matches_sql(snapped_df, "snap_points_to_locations", folder)
    assert not refinement_spy.called


def test_hotspot_zones_connect_diagonally_but_not_across_antimeridian(spark, tmp_path):
    diagonal = [(f"{n / 100:.2f}", f"{-n / 100:.2f}") for n in range(-6, 6)]
    dense = [*diagonal, ("179.999", "0"), ("-180", "0")]
    sparse = [(str(n), "50") for n in range(60)]
    origins = [*range(len(dense))] * 9 + [*range(len(dense) + len(sparse))]
    tables = {
        LOCATIONS: [(id_, None, y, x) for id_, (x, y) in enumerate(dense + sparse)],
        FACTS: [(id_, origin, 0, 1, None) for id_, origin in enumerate(origins)],
    }
    cells_df = geography.hotspot_zones(spark, write_tables(tmp_path, tables))
    zones = set(collect_sorted_rows(cells_df, "zone_x", "zone_y", "zone_trips"))
    assert zones == {(-6, 6, 120), (17999, 0, 10), (-18000, 0, 10)}


def test_distance_quantile_rank_error_is_within_half_a_percent(spark, folder):
    distances = defaultdict(list)
    for region, km in collect_sorted_rows(
        run_sql(folder, sql_statement("trip_distances")), "region", "km"
    ):
        if km is not None:
            distances[region].append(km)

    quantile_rows = collect_sorted_rows(
        geography.approx_distance_quantiles(spark, folder)
    )
    assert [row[:2] for row in quantile_rows] == [
        (key, len(kms)) for key, kms in distances.items()
    ]
    for region, trip_count, *estimates in quantile_rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * trip_count), 1)
            allowed = distances[region][
                min_rank - 1 : math.ceil((quantile + 0.005) * trip_count)
            ]
            assert any(abs(km - estimate) < 1e-6 for km in allowed)
