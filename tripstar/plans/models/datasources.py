"""Predict a row's datasource with a naive Bayes classifier.

Datasources differ in the regions they serve, their active hours and their coordinate precision.
Rows are first aggregated into counts per combination of these features, and both training and
prediction run on those combinations.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    hour,
    instr,
    isnotnull,
    least,
    length,
    lit,
    when,
)

from tripstar.functions.aggregates import most_frequent
from tripstar.operators.lookup import lookup
from tripstar.operators.staging import stage
from tripstar.plans.models.scores import held_out_accuracy, record_scores
from tripstar.schema import MAX_COORDINATE_LENGTH, RAW_TRIPS
from tripstar.scratch import materialize, materialize_and_measure
from tripstar.sources.tables import read_table

PATTERN_FEATURES = ("decimals", "hour")
FEATURES = ("region", *PATTERN_FEATURES)

# Smoothing strength: at this row count, a datasource's own feature distribution has the same
# weight as the global distribution.
_PRIOR_ROWS = 50

# Sentinel for all regions. Staged regions are never empty strings, so it can't collide with one.
_ANY_REGION = ""


def extract_features(raw: DataFrame) -> DataFrame:
    """Extract each row's ``datasource`` label and features.

    A missing timestamp or point is treated as its own category.
    """
    decimals = _count_decimal_places("origin_longitude") * 100 + _count_decimal_places(
        "destin_longitude"
    )
    return stage(raw).select(
        "row_seq",
        "datasource",
        "region",
        decimals.alias("decimals"),
        coalesce(hour("datetime"), lit(-1)).alias("hour"),
    )


def suggest_datasources(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Fit on ``labelled`` and add ``suggested_datasource`` and ``confidence`` to ``unlabelled``."""
    counts, total_rows = materialize_and_measure(
        labelled.groupBy("datasource", *FEATURES).count(), F.sum("count")
    )
    candidates = _join_candidate_datasources(
        unlabelled.select(*FEATURES).distinct(), counts
    )
    class_counts = counts.groupBy("datasource").agg(F.sum("count").alias("feed_rows"))
    candidates = candidates.join(class_counts, "datasource")
    for feature in PATTERN_FEATURES:
        class_feature_counts = counts.groupBy("datasource", feature).agg(
            F.sum("count").alias("own")
        )
        global_feature_counts = counts.groupBy(feature).agg(
            F.sum("count").alias("common")
        )
        global_freq = (col("common") + 1) / ((total_rows or 0) + 1)
        likelihood = (col("own") + _PRIOR_ROWS * global_freq) / (
            col("feed_rows") + _PRIOR_ROWS
        )
        candidates = (
            candidates.join(class_feature_counts, ["datasource", feature], "left")
            .join(global_feature_counts, feature, "left")
            .fillna(0, ["own", "common"])
            .withColumn("weight", col("weight") * likelihood)
            .drop("own", "common")
        )
    top_candidate = most_frequent("datasource", "weight")
    predictions = candidates.groupBy(*FEATURES).agg(
        top_candidate["datasource"].alias("suggested_datasource"),
        F.round(top_candidate["weight"] / F.sum("weight"), 6).alias("confidence"),
    )
    return lookup(
        unlabelled,
        materialize(predictions),
        FEATURES,
        spread_by="row_seq",
        null_safe=True,
    )


def suggest_missing_datasources(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Predict missing datasources, which would otherwise cause an upload to be rejected.

    Labelled rows whose ``row_seq`` is a multiple of five are held out and also predicted. Holdout
    accuracy is written to ``model_scores`` at ``root``.
    """
    has_label = isnotnull("datasource")
    features = extract_features(read_table(spark, folder, RAW_TRIPS))
    features = materialize(
        features.withColumn("held_out", has_label & (col("row_seq") % 5 == 0))
    )
    is_training = has_label & ~col("held_out")
    predictions = suggest_datasources(
        features.filter(is_training), features.filter(~is_training)
    )
    accuracy = held_out_accuracy("suggested_datasource", "datasource")
    return record_scores(
        predictions.drop(*FEATURES), "datasource", accuracy, root
    ).drop("datasource")


def _join_candidate_datasources(
    combinations: DataFrame, counts: DataFrame
) -> DataFrame:
    """Join each feature combination to the datasources observed in its region.

    Falls back to all datasources for regions that are absent from the training data.
    """
    region_counts = counts.select(
        explode(array("region", lit(_ANY_REGION))).alias("market"),
        "datasource",
        "count",
    )
    priors = region_counts.groupBy("market", "datasource").agg(
        F.sum("count").alias("weight")
    )
    known_regions = counts.select("region", lit(True).alias("seen")).distinct()
    region_key = when(col("seen"), col("region")).otherwise(_ANY_REGION)
    keyed = lookup(
        combinations,
        known_regions,
        "region",
        spread_by=PATTERN_FEATURES,
        null_safe=True,
    )
    keyed = keyed.withColumn("market", region_key)
    return lookup(keyed, priors, "market", "inner", spread_by=FEATURES, null_safe=True)


def _count_decimal_places(coordinate_col: str) -> Column:
    dot_position = instr(coordinate_col, ".")
    decimals = when(dot_position > 0, length(coordinate_col) - dot_position).otherwise(
        0
    )
    return least(decimals, lit(MAX_COORDINATE_LENGTH))
