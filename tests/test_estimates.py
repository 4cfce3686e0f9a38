import math
from collections import Counter, defaultdict

from pyspark.sql.functions import coalesce, expr

from tests.support import collect_sorted_rows, run_sql
from tripstar.plans import estimates
from tripstar.plans.estimates import sketches
from tripstar.statements import sql_statement

DISTINCT_LOCATIONS_SQL = """
    SELECT datasource_id, month, count(DISTINCT id), count(DISTINCT location)
    FROM (
        SELECT *, date_trunc('month', datetime)::DATE AS month,
            unnest([location_orig_id, location_dest_id]) AS location
        FROM fact_trips WHERE datetime IS NOT NULL
    )
    GROUP BY GROUPING SETS ((datasource_id, month), (datasource_id))
"""


def test_approx_distinct_locations_is_within_five_percent(spark, folder):
    estimated = collect_sorted_rows(estimates.approx_distinct_locations(spark, folder))
    exact = collect_sorted_rows(run_sql(folder, DISTINCT_LOCATIONS_SQL))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(estimated, exact):
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    facts_df = spark.range(400_000).selectExpr(
        "id << 20 AS location_orig_id",
        "(id + 100000) << 20 AS location_dest_id",
        "1 AS datasource_id",
        "TIMESTAMP_NTZ '2024-05-06' AS datetime",
    )
    sketches_df = sketches.sketch_locations(facts_df)
    assert len(sketches_df.first().sketch) < 33_000
    assert (
        abs(
            sketches.estimate_locations(sketches_df).first().locations_estimate
            - 500_000
        )
        < 15_000
    )


def assert_frequent_points(actual, exact_counts):
    total = exact_counts.total()
    estimated_counts = {(x, y): estimate for x, y, estimate, _ in actual}
    assert len(estimated_counts) == len(actual) and all(
        row[3] == total for row in actual
    )
    assert estimated_counts.keys() >= {
        point for point, count in exact_counts.items() if count * 1000 >= total
    }
    for point, estimate in estimated_counts.items():
        assert (
            exact_counts[point] * 2000
            >= total
            >= abs(estimate - exact_counts[point]) * 2000
        )


def test_approx_frequent_points_is_within_error_bounds(spark, folder):
    occurrences = collect_sorted_rows(
        run_sql(folder, sql_statement("mentions")), "longitude", "latitude"
    )
    actual = collect_sorted_rows(estimates.approx_frequent_points(spark, folder))
    assert_frequent_points(actual, Counter(occurrences))


def test_finds_frequent_points_when_cardinality_exceeds_sketch_capacity(spark):
    longitude = expr(
        "CASE WHEN id % 1000 < 5 THEN -id % 1000 WHEN id % 2100 = 9 THEN -9 END"
    )
    points_df = spark.range(300_000).withColumn(
        "x", coalesce(longitude, "id").cast("string")
    )
    raw_df = points_df.selectExpr(
        *(
            "id AS row_seq",
            "1 AS upload_id",
            "concat('POINT (', x, ' 0)') AS origin_coord",
        ),
        *(
            f"'' AS {name}"
            for name in ("region", "destination_coord", "datetime", "datasource")
        ),
    )
    actual = collect_sorted_rows(sketches.find_frequent_points(raw_df))
    assert len(actual) == 5
    assert_frequent_points(
        actual, Counter((x, "0") for x in points_df.toArrow()["x"].to_pylist())
    )


def test_stratified_sample_takes_unbiased_five_percent_per_region(spark, folder):
    trips_by_region = defaultdict(list)
    samples_by_region = defaultdict(list)
    for trip in collect_sorted_rows(run_sql(folder, sql_statement("departures"))):
        trips_by_region[trip[-1]].append(trip)
    for *trip, weight in collect_sorted_rows(
        estimates.sample_trips_by_region(spark, folder)
    ):
        samples_by_region[trip[-1]].append(tuple(trip))
        assert weight == len(trips_by_region[trip[-1]]) / math.ceil(
            len(trips_by_region[trip[-1]]) / 20
        )

    for region, all_trips in trips_by_region.items():
        sample_size = math.ceil(len(all_trips) / 20)
        assert (
            len(samples_by_region[region])
            == len(set(samples_by_region[region]) & set(all_trips))
            == sample_size
        )
        first_half_samples = set(samples_by_region[region]) & set(
            all_trips[: len(all_trips) // 2]
        )
        assert abs(len(first_half_samples) / sample_size - 0.5) <= 2.5 / math.sqrt(
            sample_size
        )
