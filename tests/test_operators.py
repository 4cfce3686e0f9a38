"""Test the shared operators on skewed tables where one key accounts for a third of the rows."""

import math
import random
from collections import Counter
from fractions import Fraction
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    expr,
    spark_partition_id,
    when,
)

from tests.support import make_df, get_physical_plan, collect_sorted_rows, settings
from tripstar.operators import numbering
from tripstar.operators.lookup import SALT, HotKeys, lookup
from tripstar.operators.numbering import add_row_numbers
from tripstar.operators.selection import exact_quantiles, stratified_sample
from tripstar.operators.star_joins import endpoints_with_regions
from tripstar.schema import Table
from tripstar.scratch import materialize, temporary_tables
from tripstar.sources.files import SharedPath
from tripstar.sources.tables import read_facts_and_locations

VALUES_TABLE = Table("values", {"id": "bigint", "group": "string", "value": "bigint"})


@pytest.fixture(scope="module")
def skewed(spark):
    key = when(col("id") % 3 == 0, 8).when(col("id") % 3 == 1, col("id"))
    return spark.range(60_000).withColumn("key", key.cast("bigint"))


@pytest.fixture(scope="module")
def members(spark):
    return spark.range(0, 40_000, 2).selectExpr(
        "nullif(id, 0) AS key", "id + 1 AS value"
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(
    no_broadcasts, skewed, members, how, null_safe
):
    actual_df = lookup(skewed, members, "key", how, spread_by="id", null_safe=null_safe)
    condition = expr("key <=> other" if null_safe else "key = other")
    expected_df = skewed.join(
        members.withColumnRenamed("key", "other"), condition, how
    ).drop("other")
    assert SALT in get_physical_plan(actual_df)
    assert (
        actual_df.toArrow().sort_by("id").to_pydict()
        == expected_df.toArrow().sort_by("id").to_pydict()
    )


def test_hot_keys_are_distributed_across_partitions(
    spark, no_broadcasts, skewed, members
):
    assert len(HotKeys.find(skewed, ["key"]).hashes) == 2
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup(skewed, members, "key", spread_by="id")
        partition_ids = joined_df.select(
            spark_partition_id().alias("task"), "value"
        ).toArrow()["task"]
    assert max(Counter(partition_ids.to_pylist()).values()) < 60_000 / 4


def test_precomputed_counts_identify_hot_keys_without_sampling(no_broadcasts, skewed):
    counts_df = skewed.groupBy("key").agg(
        F.min("id").alias("value"), count("*").alias("uses")
    )
    hot_keys = HotKeys.from_counts(counts_df, ["key"], "uses")
    assert set(hot_keys.hashes) == set(HotKeys.find(skewed, ["key"]).hashes)
    with patch.object(
        HotKeys, "find", side_effect=AssertionError("The rows were sampled.")
    ):
        actual_df = lookup(skewed, counts_df, "key", spread_by="id", counted_in="uses")
    expected_df = skewed.join(counts_df, "key", "left").select("id", "key", "value")
    assert SALT in get_physical_plan(actual_df)
    assert (
        actual_df.toArrow().sort_by("id").to_pydict()
        == expected_df.toArrow().sort_by("id").to_pydict()
    )


def test_lookup_rejects_mismatched_key_types_at_any_table_size(spark, skewed):
    for row_count in (1, 10**9):
        dim_df = spark.range(row_count).selectExpr("int(id) AS key")
        with pytest.raises(TypeError):
            lookup(skewed, dim_df, "key", spread_by="id")


def test_prefix_sum_carries_across_block_boundaries(spark, no_broadcasts):
    df = spark.range(100).selectExpr("-id AS place", "id AS size")
    with patch.object(numbering, "_ROWS_PER_SUBTOTAL", 8):
        totals = collect_sorted_rows(
            numbering.add_exclusive_prefix_sum(df, "place", "size", "before"),
            "size",
            "before",
        )
    assert totals == [(size, sum(range(size + 1, 100))) for size in range(100)]


def test_lookup_broadcasts_only_small_tables(spark, skewed, members):
    large_df = spark.range(10**9).selectExpr("id AS key", "id AS value")
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup(skewed, members, "key", spread_by="id")
    )
    plan = get_physical_plan(lookup(skewed, large_df, "key", spread_by="id"))
    assert "LeftSemi, BuildRight" in plan and "LeftOuter, BuildRight" not in plan
    assert SALT in plan


def test_lookup_joins_small_batch_to_large_dimension(spark, skewed):
    large_df = spark.range(2_000_000).selectExpr("nullif(id, 0) AS key", "id AS value")
    joined_df = lookup(skewed.limit(3), large_df, "key", spread_by="id", null_safe=True)
    assert collect_sorted_rows(joined_df) == [(0, 8, 8), (1, 1, 1), (2, None, 0)]


def test_lookup_rejects_joins_that_cannot_be_salted_safely(
    no_broadcasts, skewed, members
):
    with pytest.raises(ValueError):
        lookup(skewed, members, "key", "full", spread_by="id")
    with pytest.raises(TypeError):
        lookup(skewed, members.selectExpr("int(key) AS key"), "key", spread_by="id")


@pytest.mark.parametrize("partitions", ["1", "7"])
@pytest.mark.parametrize("small_below", ["-1", "10m"])
def test_row_numbers_are_consecutive_for_any_partitioning(
    spark, skewed, partitions, small_below
):
    overrides = {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(
        spark, overrides | {"spark.sql.autoBroadcastJoinThreshold": small_below}
    ):
        numbered_df = add_row_numbers(
            skewed, [desc_nulls_last("key"), "id"], "number", after=2**40
        )
        rows = collect_sorted_rows(numbered_df, "number", "key", "id")
    assert [row[0] for row in rows] == list(range(2**40 + 1, 2**40 + 60_001))
    assert rows == sorted(rows, key=lambda row: (-(row[1] or 0), row[2]))


def test_trip_endpoints_match_join_on_origin_or_destination(spark, folders):
    facts_df, locations_df = read_facts_and_locations(spark, folders["odd"])
    regions_df = locations_df.select(col("id").alias("location_id"), "region")
    expected_df = facts_df.join(
        regions_df, expr("location_id IN (location_orig_id, location_dest_id)")
    )
    assert collect_sorted_rows(
        endpoints_with_regions(facts_df, locations_df)
    ) == collect_sorted_rows(expected_df)


def test_exact_quantiles_match_sorted_list_reference(spark):
    rng = random.Random(1)
    groups = {
        "wide": [rng.randrange(-(10**12), 10**12) for _ in range(100)],
        "ties": [rng.choice([-1, 0, 65_535, 65_536]) for _ in range(1001)],
        None: [5],
    }
    pairs = [(group, value) for group, values in groups.items() for value in values]
    df = make_df(spark, VALUES_TABLE, [(id_, *pair) for id_, pair in enumerate(pairs)])
    probabilities = {"low": "0.07", "median": "0.5", "top": "1"}
    quantiles_df = exact_quantiles(
        df,
        "group",
        "value",
        {name: float(p) for name, p in probabilities.items()},
        "id",
    )
    assert {
        group: quantiles for group, *quantiles in collect_sorted_rows(quantiles_df)
    } == {
        group: [
            sorted(values)[math.ceil(Fraction(p) * len(values)) - 1]
            for p in probabilities.values()
        ]
        for group, values in groups.items()
    }


def test_stratified_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(3000).selectExpr("id", "nullif(least(id % 30, 2), 0) AS group")
    sample = collect_sorted_rows(stratified_sample(df, "group", "id", 0.07, seed=1))
    assert Counter(group for _, group, _ in sample) == {None: 7, 1: 7, 2: 196}
    assert (
        collect_sorted_rows(
            stratified_sample(df.repartition(5), "group", "id", 0.07, seed=1)
        )
        == sample
    )
    assert (
        collect_sorted_rows(stratified_sample(df, "group", "id", 0.07, seed=2))
        != sample
    )
    with pytest.raises(ValueError):
        stratified_sample(df, "group", "id", 0, seed=1)


def test_temporary_tables_removes_only_tables_created_in_its_scope(spark):
    def file_exists(uri):
        return SharedPath(spark, uri).exists()

    retained_df = materialize(spark.range(3))
    with temporary_tables(spark):
        temp_files = materialize(retained_df).inputFiles()
        assert all(map(file_exists, temp_files))
    assert not any(map(file_exists, temp_files))
    assert retained_df.count() == 3
    assert spark.conf.get("spark.checkpoint.dir") in retained_df.inputFiles()[0]
