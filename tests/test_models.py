"""Evaluate each model against a simple baseline on held-out data."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import collect_sorted_rows, run_sql, settings, write_tables
from tripstar.plans import models
from tripstar.plans.models.scores import MODEL_SCORES
from tripstar.schema import DATASOURCES, FACTS, LOCATIONS, RAW_TRIPS
from tripstar.sources.warehouse import Warehouse
from tripstar.statements import sql_statement


def read_model_scores(spark, root):
    return dict(
        collect_sorted_rows(
            Warehouse(spark, root).read(MODEL_SCORES), "metric", "value"
        )
    )


def check_classifier(examples, predictions, scores, enough, slack):
    """Validate predictions and compare their accuracy with a per-group majority-class baseline.

    ``examples`` maps IDs to (baseline group, label, held-out flag). Accuracy is checked only
    with at least ``enough`` held-out rows and must reach the baseline minus ``slack``.
    """
    label_counts = defaultdict(Counter)
    for group, label, held_out in examples.values():
        if label is not None and not held_out:
            label_counts[group][label] += 1
    expected = {
        id_: held_out
        for id_, (_, label, held_out) in examples.items()
        if held_out or label is None
    }
    assert [(id_, held_out) for id_, held_out, *_ in predictions] == sorted(
        expected.items()
    )
    train_labels = {label for counts in label_counts.values() for label in counts} or {
        None
    }
    assert {pred for _, _, pred, *_ in predictions} <= train_labels

    test_rows = [
        (*examples[id_][:2], pred)
        for id_, held_out, pred, *_ in predictions
        if held_out
    ]
    assert scores["held_out_rows"] == len(test_rows)
    if len(test_rows) >= enough:
        majority_labels = {
            group: max(sorted(counts), key=counts.get)
            for group, counts in label_counts.items()
        }
        baseline = np.mean(
            [majority_labels.get(group) == label for group, label, _ in test_rows]
        )
        accuracy = np.mean([pred == label for _, label, pred in test_rows])
        assert scores["accuracy"] == pytest.approx(accuracy)
        assert accuracy >= baseline - slack


def test_region_classifier_matches_or_beats_fixed_grid_baseline(spark, folder, root):
    locations = run_sql(folder, sql_statement("numeric_locations"))
    examples = {
        id_: ((x // 10, y // 10), region, region is not None and latitude.endswith("7"))
        for id_, x, y, region, latitude in collect_sorted_rows(
            locations, "id", "cell_x", "cell_y", "region", "latitude"
        )
    }
    predictions = collect_sorted_rows(
        models.predict_missing_regions(spark, folder, root)
    )
    check_classifier(
        examples, predictions, read_model_scores(spark, root), enough=200, slack=0
    )


def test_datasource_classifier_beats_region_only_baseline(spark, folder, root):
    staged = collect_sorted_rows(
        run_sql(folder, sql_statement("staged")), "row_seq", "region", "datasource"
    )
    examples = {
        seq: (region, name, name is not None and seq % 5 == 0)
        for seq, region, name in staged
    }
    predictions = collect_sorted_rows(
        models.suggest_missing_datasources(spark, folder, root)
    )
    assert all(0 < confidence <= 1 for *_, confidence in predictions)
    check_classifier(
        examples, predictions, read_model_scores(spark, root), enough=1000, slack=-0.05
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, folders, tmp_path):
    relabelled_tables = {
        LOCATIONS: [
            (
                id_,
                (
                    "Elsewhere"
                    if region is not None and (y or "").endswith("7")
                    else region
                ),
                y,
                x,
            )
            for id_, region, y, x in EDGE_CASE_TABLES[LOCATIONS]
        ],
        RAW_TRIPS: [
            (*row[:-1], "other") if row[0] % 5 == 0 and row[-1] else row
            for row in EDGE_CASE_TABLES[RAW_TRIPS]
        ],
    }
    relabelled_folder = write_tables(tmp_path, relabelled_tables)
    for job in (models.predict_missing_regions, models.suggest_missing_datasources):
        predictions = collect_sorted_rows(job(spark, relabelled_folder))
        assert any(held_out for _, held_out, *_ in predictions)
        assert predictions == collect_sorted_rows(job(spark, folders["odd"]))


def test_predictions_are_null_without_training_data(spark, tmp_path):
    tables = {
        LOCATIONS: [(1, None, "1", "1"), (2, "Alder", "7", "1")],
        RAW_TRIPS: [(5, 1, "Alder", None, None, None, "kiosk"), (6, 1, *[None] * 5)],
    }
    folder = write_tables(tmp_path, tables)
    regions = collect_sorted_rows(models.predict_missing_regions(spark, folder))
    assert regions == [(1, False, None), (2, True, None)]
    datasources = collect_sorted_rows(models.suggest_missing_datasources(spark, folder))
    assert datasources == [(5, True, None, None), (6, False, None, None)]


def test_forecast_rmse_is_within_tolerance_of_weekday_mean_baseline(
    spark, folder, root
):
    departures = collect_sorted_rows(
        run_sql(folder, sql_statement("departures")), "region", "datetime"
    )
    counts = Counter((region, time.date()) for region, time in departures if time)
    cutoff = date(2024, 12, 3)
    regions = {region for region, day in counts if date(2010, 1, 1) <= day <= cutoff}
    lookback, horizon = (
        [cutoff + timedelta(n) for n in span] for span in (range(-55, 1), range(1, 29))
    )

    forecast = collect_sorted_rows(
        models.forecast_region_demand(spark, folder, root=root)
    )
    assert Counter(row[:2] for row in forecast) == {
        (r, day): 1 for r in regions for day in horizon
    }
    errors = []
    for region, day, predicted, actual in forecast:
        assert actual == counts[region, day] and 0 <= predicted < math.inf
        baseline = (
            sum(counts[region, d] for d in lookback if d.weekday() == day.weekday()) / 8
        )
        errors.append((predicted - actual, baseline - actual))
    if errors:
        rmse, baseline_rmse = np.sqrt(np.mean(np.square(errors), axis=0))
        expected_scores = {"forecast_rmse": rmse, "baseline_rmse": baseline_rmse}
        assert read_model_scores(spark, root) == pytest.approx(expected_scores)
        assert rmse <= 1.15 * baseline_rmse + 0.1


def test_forecast_captures_seasonality_and_trend_without_future_leakage(
    spark, tmp_path
):
    monday = datetime(2022, 1, 3)
    daily_counts = [(20 + n // 7) * (3 if n % 7 == 5 else 1) for n in range(26 * 7)] + [
        900
    ] * 7
    times = [
        monday + timedelta(n)
        for n, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    tables = {
        LOCATIONS: [(1, None, "0", "0")],
        FACTS: [(id_, 1, 1, 1, time) for id_, time in enumerate(times)],
    }
    cutoff = (monday + timedelta(26 * 7 - 1)).date()
    folder = write_tables(tmp_path, tables)
    forecast = collect_sorted_rows(
        models.forecast_region_demand(spark, folder, cutoff, days_ahead=7)
    )
    assert [row[2] for row in forecast] == pytest.approx([46] * 5 + [138, 46], rel=0.06)


def test_origin_clusters_are_consistent_and_beat_quadrant_baseline(spark, folder):
    origins_sql = f"""SELECT region, x, y FROM fact_trips
        JOIN ({sql_statement("numeric_locations")}) l ON l.id = location_orig_id"""
    points = defaultdict(list)
    zones = defaultdict(list)
    for region, *point in collect_sorted_rows(run_sql(folder, origins_sql)):
        points[region].append(point)
    for region, *zone in collect_sorted_rows(
        models.cluster_origin_zones(spark, folder)
    ):
        zones[region].append(zone)

    assert zones.keys() == points.keys()
    for region, region_zones in zones.items():
        zone_ids, xs, ys, trip_counts, errors, totals = map(list, zip(*region_zones))
        coords, centroids = np.array(points[region]), list(zip(xs, ys))
        assert (
            zone_ids == list(range(1, len(region_zones) + 1)) and len(region_zones) <= 8
        )
        assert centroids == sorted(centroids) and set(totals) == {len(coords)}
        sq_distances = np.square(coords[:, None] - np.array(centroids)).sum(axis=2)
        nearest = sq_distances.argmin(axis=1)
        assert trip_counts == list(np.bincount(nearest)) and min(trip_counts) > 0
        assert errors == pytest.approx(
            np.bincount(nearest, sq_distances.min(axis=1)), 1e-9, 1e-15
        )
        quadrant_ids = (coords >= coords.mean(axis=0)) @ [1, 2]
        quadrants = [coords[quadrant_ids == id_] for id_ in set(quadrant_ids)]
        assert (
            sum(errors)
            <= sum(np.square(q - q.mean(axis=0)).sum() for q in quadrants) + 1e-9
        )


def test_origin_clusters_are_independent_of_partitioning(spark, folders):
    expected = collect_sorted_rows(
        models.cluster_origin_zones(spark, folders["typical"])
    )
    overrides = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, overrides):
        assert (
            collect_sorted_rows(models.cluster_origin_zones(spark, folders["typical"]))
            == expected
        )


def test_injected_anomalies_rank_first_with_correct_reason(spark, tmp_path):
    rng = random.Random(2)
    locations = [
        (id_, "Alder", f"{rng.uniform(50, 50.09):.5f}", f"{rng.uniform(14, 14.09):.5f}")
        for id_ in range(200)
    ]

    def make_trip(datasource, hour, destination=None):
        endpoints = rng.randrange(200), destination or rng.randrange(200)
        return (*endpoints, datasource, datetime(2024, 5, 6, hour))

    # A 03:00 departure is normal only for the night feed.
    anomalies = [make_trip(1, 9, destination=200), make_trip(1, 3)]
    normal_trips = [make_trip(1, rng.choice([8, 9])) for _ in range(900)] + [
        make_trip(2, 3) for _ in range(100)
    ]
    tables = {
        LOCATIONS: [*locations, (200, "Birch", "0", "0")],
        DATASOURCES: [(1, "day feed"), (2, "night feed")],
        FACTS: [(id_, *row) for id_, row in enumerate(normal_trips + anomalies)],
    }
    scored_df = models.score_unusual_trips(spark, write_tables(tmp_path, tables))
    ranked = collect_sorted_rows(scored_df, "rank", "trip_id", "reason", "suspicious")
    assert [row[:3] for row in ranked[:2]] == [
        (1, 1000, "destination"),
        (2, 1001, "hour"),
    ]
    assert ranked[0][3] and not any(suspicious for *_, suspicious in ranked[2:])


def test_every_trip_with_an_origin_is_ranked(spark, folder):
    ranked = collect_sorted_rows(
        models.score_unusual_trips(spark, folder), "rank", "trip_id", "score"
    )
    departures = collect_sorted_rows(run_sql(folder, sql_statement("departures")), "id")
    assert [rank for rank, _, _ in ranked] == list(range(1, len(departures) + 1))
    assert sorted((id_,) for _, id_, _ in ranked) == departures
    scores = [score for _, _, score in ranked]
    assert scores == sorted(scores, reverse=True) and all(
        0 <= s < math.inf for s in scores
    )
