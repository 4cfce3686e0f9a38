"""Sessionization of departures, where a late trip can extend or merge sessions at any time.

Spark's session windows would shuffle all trips of a hot location to one task, and they require a
watermark that drops late data. Instead, trips are pre-aggregated into one partial session per
location and 30-minute bucket, which is too short to contain a session boundary. Each location
therefore has at most 48 partial sessions per day, regardless of its trip volume.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    lit,
    make_dt_interval,
)

from tripstar.frames import create_empty_df
from tripstar.functions.times import floor_to_minutes
from tripstar.operators.numbering import sort_in_ranges
from tripstar.schema import FACTS, Table
from tripstar.scratch import materialize, materialize_and_measure
from tripstar.sources.tables import output_warehouse
from tripstar.sources.warehouse import Warehouse
from tripstar.streaming.batches import FILES_PER_BATCH, process_appended_rows

SESSION_GAP_MINUTES = 30

# Single-trip sessions are stored too, because a later trip can extend them.
DEPARTURE_SESSIONS = Table(
    "departure_spells",
    {
        "location_id": "bigint",
        "spell_start": "timestamp_ntz",
        "spell_end": "timestamp_ntz",
        "trips": "bigint",
    },
)

# Tombstones for DEPARTURE_SESSIONS rows replaced by a larger session. A session's trip count only
# increases, so these columns uniquely identify one version of it.
REPLACED_SESSIONS = Table(
    "replaced_spells",
    {"location_id": "bigint", "spell_start": "timestamp_ntz", "trips": "bigint"},
)

_BATCHES_PER_COMPACTION = 200


def build_partial_sessions(facts: DataFrame) -> DataFrame:
    """Aggregate timestamped departures into one partial session per location and 30-minute bucket."""
    time_bucket = floor_to_minutes(col("datetime"), SESSION_GAP_MINUTES)
    partial_sessions = (
        facts.dropna(subset="datetime")
        .groupBy(col("location_orig_id").alias("location_id"), time_bucket)
        .agg(
            F.min("datetime").alias("spell_start"),
            F.max("datetime").alias("spell_end"),
            count("*").alias("trips"),
        )
    )
    return partial_sessions.select(*DEPARTURE_SESSIONS.columns)


def assign_session_ids(partial_sessions: DataFrame) -> DataFrame:
    """Add ``spell``, a per-location ID shared by all rows that belong to the same session."""
    window = Window.partitionBy("location_id").orderBy("spell_start")
    previous_max_end = F.max("spell_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = partial_sessions.withColumn(
        "after_break", col("spell_start") > previous_max_end + _session_gap()
    )
    return flagged.withColumn("spell", count_if("after_break").over(window)).drop(
        "after_break"
    )


def read_current_sessions(output: Warehouse) -> DataFrame:
    """Read the stored sessions that have not been replaced, including single-trip sessions."""
    current = output.read(DEPARTURE_SESSIONS).join(
        output.read(REPLACED_SESSIONS), list(REPLACED_SESSIONS.columns), "left_anti"
    )
    return current.select(*DEPARTURE_SESSIONS.columns)


def stream_location_busy_spells(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain sessions of departures at most 30 minutes apart at ``root``, including late data.

    Return the sessions with at least two trips, along with their first and last departure times.
    """
    output = output_warehouse(spark, root)
    process_appended_rows(
        folder, FACTS, output, DEPARTURE_SESSIONS.name, _merge_departures, max_files
    )
    return read_current_sessions(output).filter(col("trips") > 1)


def _session_gap() -> Column:
    return make_dt_interval(mins=lit(SESSION_GAP_MINUTES))


def _merge_departures(
    output: Warehouse, facts: DataFrame, batch: tuple[str, int]
) -> None:
    """Append the sessions created or updated by new trips, and tombstone the ones they replace."""
    if (batch[1] + 1) % _BATCHES_PER_COMPACTION == 0:
        compacted_sessions = sort_in_ranges(
            read_current_sessions(output), ["spell_start", "location_id"]
        )
        output.commit(
            replace={
                DEPARTURE_SESSIONS: compacted_sessions,
                REPLACED_SESSIONS: create_empty_df(output.spark, REPLACED_SESSIONS),
            }
        )

    bounds_expr = array(
        F.min("spell_start") - _session_gap(), F.max("spell_end") + _session_gap()
    )
    new_sessions, bounds = materialize_and_measure(
        build_partial_sessions(facts), bounds_expr.cast("array<string>")
    )
    lower_bound, upper_bound = (lit(bound).cast("timestamp_ntz") for bound in bounds)
    existing_sessions = (
        read_current_sessions(output)
        .filter((col("spell_end") >= lower_bound) & (col("spell_start") <= upper_bound))
        .join(new_sessions.select("location_id").distinct(), "location_id", "left_semi")
    )
    partial_sessions = existing_sessions.withColumn("is_new", lit(False)).union(
        new_sessions.withColumn("is_new", lit(True))
    )
    has_new_trips = bool_or("is_new").over(Window.partitionBy("location_id", "spell"))
    affected_sessions = (
        assign_session_ids(partial_sessions)
        .withColumn("has_grown", has_new_trips)
        .filter("has_grown")
    )
    materialized_sessions = materialize(affected_sessions)

    merged_sessions = materialized_sessions.groupBy("location_id", "spell").agg(
        F.min("spell_start").alias("spell_start"),
        F.max("spell_end").alias("spell_end"),
        F.sum("trips").alias("trips"),
    )
    replaced_sessions = materialized_sessions.filter(~col("is_new"))
    sorted_sessions = merged_sessions.sortWithinPartitions("spell_start")
    output.commit(
        append={
            DEPARTURE_SESSIONS: sorted_sessions,
            REPLACED_SESSIONS: replaced_sessions,
        },
        batch=batch,
    )
