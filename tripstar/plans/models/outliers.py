"""Outlier scoring of trips relative to their region and datasource.

Each feature is modelled by a histogram per region and datasource, smoothed towards the regional
histogram when a datasource has few trips. A trip's surprisal is measured in bits above its
group's mean, using leave-one-out counts. The score is the sum over all features, as in
histogram-based outlier detection (Goldstein and Dengel, 2012).
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    desc,
    element_at,
    floor,
    greatest,
    hour,
    lit,
    log2,
    when,
)

from tripstar.operators.lookup import lookup
from tripstar.operators.numbering import add_row_numbers
from tripstar.operators.star_joins import with_distance, with_source_name
from tripstar.scratch import materialize, temporary_tables
from tripstar.sources.tables import Star, read_star

FEATURES = ("origin", "destination", "length", "hour")

# A trip is flagged as suspicious if it is about 30,000 times less likely than a typical one.
OUTLIER_THRESHOLD_BITS = 15.0

_GROUP = ("region", "datasource_id")
_CELL_DEGREES = 0.1

# Group size at which a datasource's own histogram and the regional prior have equal weight.
_PRIOR_TRIPS = 30


def bin_trip_features(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Bin the features of each trip that has an origin. Unknown values get a null bin."""
    bins = {
        "origin": _cell("origin_position"),
        "destination": _cell("destination_position"),
        "length": floor(log2(col("km") + 1)),
        "hour": hour("datetime").cast("bigint"),
    }
    trips = with_distance(facts, locations).withColumns(bins)
    return trips.select("id", *_GROUP, "datetime", "km", *FEATURES)


def fit_surprisal(trips: DataFrame) -> DataFrame:
    """Compute the excess surprisal in ``bits`` for each observed group, ``aspect`` and ``bin``.

    The windows run over bins rather than trips, so their cost does not depend on trip volume.
    """
    bin_counts = (
        trips.unpivot(list(_GROUP), list(FEATURES), "aspect", "bin")
        .groupBy(*_GROUP, "aspect", "bin")
        .count()
    )

    def window_sum(value: Column, *keys: str) -> Column:
        return F.sum(value).over(Window.partitionBy("region", "aspect", *keys))

    count = col("count")
    regional_prior = (window_sum(count, "bin") - 0.5) / window_sum(count)
    group_trips = window_sum(count, "datasource_id")
    probability = (count - 1 + _PRIOR_TRIPS * regional_prior) / (
        group_trips - 1 + _PRIOR_TRIPS
    )
    scored_bins = bin_counts.withColumn("rarity", -log2(probability))
    mean_surprisal = window_sum(count * col("rarity"), "datasource_id") / group_trips
    bits = F.round(greatest(col("rarity") - mean_surprisal, lit(0.0)), 3)
    return materialize(scored_bins.select(*_GROUP, "aspect", "bin", bits.alias("bits")))


def rank_outlier_trips(star: Star) -> DataFrame:
    """Rank trips that have an origin by descending outlier score, with each one's top feature."""
    score_cols = [f"{feature}_bits" for feature in FEATURES]
    with temporary_tables(star.facts.sparkSession) as retain:
        trips = scored = materialize(bin_trip_features(star.facts, star.locations))
        surprisal = fit_surprisal(trips)
        for feature, score_col in zip(FEATURES, score_cols):
            join_keys = [*_GROUP, feature]
            bin_scores = (
                surprisal.filter(col("aspect") == feature)
                .drop("aspect")
                .toDF(*join_keys, score_col)
            )
            scored = lookup(
                scored,
                bin_scores,
                join_keys,
                spread_by="id",
                null_safe=True,
                keys_from=trips,
            )

        score = F.round(reduce(add, map(col, score_cols)), 3)
        scored = scored.withColumn("score", score).drop(*FEATURES)
        ranked = retain(add_row_numbers(scored, [desc("score"), "id"], "rank"))
    top_feature_pos = array_position(array(*score_cols), greatest(*score_cols)).cast(
        "int"
    )
    return with_source_name(ranked, star.datasources, spread_by="id").select(
        "rank",
        col("id").alias("trip_id"),
        *_GROUP,
        "source_name",
        "datetime",
        col("km").alias("distance_km"),
        *score_cols,
        "score",
        (col("score") >= OUTLIER_THRESHOLD_BITS).alias("suspicious"),
        when(col("score") > 0, element_at(lit(list(FEATURES)), top_feature_pos)).alias(
            "reason"
        ),
    )


def score_unusual_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Rank trips for review by how anomalous their origin, destination, length and hour are.

    Returns each trip's ``rank``, the surprisal per feature in bits, their sum as ``score``, a
    ``suspicious`` flag, and the highest-scoring feature as ``reason``.
    """
    return rank_outlier_trips(read_star(spark, folder))


def _cell(position_col: str) -> Column:
    x, y = (floor(col(position_col)[axis] / _CELL_DEGREES) for axis in ("x", "y"))
    return x * round(360 / _CELL_DEGREES) + y
