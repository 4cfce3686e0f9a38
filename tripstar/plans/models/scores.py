"""Helpers for computing and recording model evaluation metrics on held-out data."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    explode,
    lit,
    map_from_arrays,
    when,
)

from tripstar.frames import select_constants
from tripstar.schema import Table
from tripstar.scratch import materialize_and_measure
from tripstar.sources.tables import output_warehouse

log = logging.getLogger(__name__)

MODEL_SCORES = Table(
    "model_scores", {"model": "string", "metric": "string", "value": "double"}
)


def held_out_accuracy(prediction_col: str, label_col: str) -> dict[str, Column]:
    """Return aggregate expressions for the count and accuracy of the ``held_out`` rows."""
    is_correct = col(prediction_col).eqNullSafe(col(label_col)).cast("int")
    return {
        "held_out_rows": count_if("held_out"),
        "accuracy": avg(when(col("held_out"), is_correct)),
    }


def record_scores(
    predictions: DataFrame,
    model_name: str,
    metrics: Mapping[str, Column],
    root: str | None,
) -> DataFrame:
    """Materialize the predictions, then log their metrics and append them to ``model_scores``."""
    metric_array = array(*(metric.cast("double") for metric in metrics.values()))
    predictions, values = materialize_and_measure(predictions, metric_array)
    scores = dict(zip(metrics, values))
    log.info("Scores of the %s model: %s", model_name, scores)

    spark = predictions.sparkSession
    score_map = map_from_arrays(lit(list(scores)), lit(list(scores.values())))
    score_rows = select_constants(spark, lit(model_name), explode(score_map))
    output_warehouse(spark, root).commit(
        append={MODEL_SCORES: score_rows.toDF(*MODEL_SCORES.columns)}
    )
    return predictions
