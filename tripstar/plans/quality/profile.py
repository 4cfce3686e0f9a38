"""Column profiling for raw uploads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    length,
    lit,
    when,
)

from tripstar.frames import select_constants
from tripstar.functions.aggregates import most_frequent
from tripstar.functions.text import empty_to_null
from tripstar.schema import RAW_TRIPS, TRIP_FIELDS
from tripstar.sources.tables import read_table


def profile_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact statistics per string column in one scan. Empty strings count as missing."""
    value_counts = (
        df.unpivot([], list(columns), "column_name", "text")
        .groupBy("column_name", empty_to_null("text").alias("value"))
        .count()
    )
    column_names = explode(lit(list(columns)))
    placeholder_rows = select_constants(
        df.sparkSession, column_names, lit(None), lit(0)
    )
    mode = most_frequent("value", "count")
    return (
        value_counts.union(placeholder_rows)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(isnull("value"), col("count"))).alias("missing"),
            count("value").alias("distinct_values"),
            F.min(length("value")).alias("min_length"),
            F.max(length("value")).alias("max_length"),
            mode["value"].alias("top_value"),
            coalesce(mode["count"], lit(0)).alias("top_count"),
        )
    )


def profile_raw_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the five uploaded fields: missing values, cardinality, lengths and mode."""
    return profile_text(read_table(spark, folder, RAW_TRIPS), TRIP_FIELDS)
