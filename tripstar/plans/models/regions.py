"""Region classification from coordinates by plurality vote on a hierarchical grid.

Labelled locations are counted in square cells at several resolutions. A location is assigned
the most frequent region of the smallest reliable cell that contains it, so boundaries are
precise where data is dense, while remote locations fall back to coarser cells.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    isnotnull,
    lit,
    min_by,
    shiftright,
    sqrt,
    struct,
)

from tripstar.functions.aggregates import most_frequent
from tripstar.operators.lookup import lookup
from tripstar.operators.star_joins import numeric_locations
from tripstar.plans.models.scores import held_out_accuracy, record_scores
from tripstar.schema import LOCATIONS
from tripstar.scratch import materialize
from tripstar.sources.tables import read_table

# The finest cell is 1/80 of a degree. Each level doubles it, and the last spans the globe.
_CELLS_PER_DEGREE = 80
_LEVELS = (0, 1, 2, 3, 4, 6, 9, 15)

# Cells of 0.1 degrees or more are always used. Smaller ones need a statistically significant margin.
_TOWN_LEVEL = 3
_LEAD_DEVIATIONS = 2


def fit_region_map(labelled: DataFrame) -> DataFrame:
    """Return the top region of each reliable ``cell`` from rows with ``position`` and ``region``."""
    finest_counts = labelled.groupBy(*_finest_cell(), "region").count()
    votes = finest_counts.select(_explode_enclosing_cells(), "region", "count").groupBy(
        "cell", "region"
    )
    cells = (
        votes.agg(F.sum("count").alias("votes"))
        .groupBy("cell")
        .agg(
            most_frequent("region", "votes").alias("winner"),
            F.sum("votes").alias("total"),
        )
    )
    margin = 2 * col("winner.votes") - col("total")
    is_reliable = (col("cell.level") >= _TOWN_LEVEL) | (
        margin >= _LEAD_DEVIATIONS * sqrt("total")
    )
    return materialize(
        cells.filter(is_reliable).select("cell", col("winner.region").alias("winner"))
    )


def predict_regions(locations: DataFrame, region_map: DataFrame) -> DataFrame:
    """Add ``predicted_region`` to rows with a unique ``id`` and a ``position``."""
    enclosing_cells = locations.select("id", *_finest_cell()).select(
        "id", _explode_enclosing_cells()
    )
    predictions = (
        lookup(enclosing_cells, region_map, "cell", "inner", spread_by="id")
        .groupBy("id")
        .agg(min_by("winner", "cell.level").alias("predicted_region"))
    )
    return locations.join(predictions, "id", "left")


def predict_missing_regions(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Predict a region for each unlabelled location with numeric coordinates.

    Labelled locations whose latitude ends in 7 are held out and also predicted. The holdout
    accuracy is appended to ``model_scores`` at ``root``.
    """
    has_region = isnotnull("region")
    locations = numeric_locations(read_table(spark, folder, LOCATIONS)).withColumn(
        "held_out", has_region & col("latitude").endswith("7")
    )
    is_training = has_region & ~col("held_out")
    region_map = fit_region_map(locations.filter(is_training))
    predictions = predict_regions(locations.filter(~is_training), region_map)
    predictions = predictions.select("id", "held_out", "predicted_region", "region")
    metrics = held_out_accuracy("predicted_region", "region")
    return record_scores(predictions, "region", metrics, root).drop("region")


def _finest_cell() -> list[Column]:
    """Return the finest cell's indices, measured from (-180, -90) so that they are non-negative."""
    x = floor(col("position.x") * _CELLS_PER_DEGREE) + 180 * _CELLS_PER_DEGREE
    y = floor(col("position.y") * _CELLS_PER_DEGREE) + 90 * _CELLS_PER_DEGREE
    return [x.alias("x"), y.alias("y")]


def _explode_enclosing_cells() -> Column:
    cells = [
        struct(
            lit(level).alias("level"),
            shiftright("x", level).alias("x"),
            shiftright("y", level).alias("y"),
        )
        for level in _LEVELS
    ]
    return explode(array(*cells)).alias("cell")
