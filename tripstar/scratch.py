"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Results that are reused, or that need stable row positions, are written as Parquet under
``spark.checkpoint.dir``. Unlike cached data, these tables survive executor loss and give
the planner accurate size statistics.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tripstar.frames import write_parquet
from tripstar.sources.files import SharedPath

_tables_in_scope: ContextVar[list[str] | None] = ContextVar(
    "tables_in_scope", default=None
)

# Optional hook that sets the checkpoint directory on externally created sessions.
session_setup: Callable[[SparkSession], None] | None = None


def configured_folder(spark: SparkSession) -> str | None:
    """Return the session's checkpoint directory, or None if it is not set."""
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    app_folder = f"{_shared_folder(spark).rstrip('/')}/tripstar-{spark.sparkContext.applicationId}"
    return f"{app_folder}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet and read it back, truncating its lineage."""
    return rows.sparkSession.read.schema(rows.schema).parquet(_write(rows))


def materialize_and_measure(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize the DataFrame and compute an aggregate metric in the same pass."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized, observation.get["measure"]


class AppendableTable:
    """An append-only intermediate table for iterative jobs that is read in a single scan."""

    def __init__(self, spark: SparkSession, ddl: str):
        self._reader = spark.read.schema(ddl)
        self._folders: list[str] = []

    def append(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Append rows and return them as a materialized DataFrame, along with the row count."""
        observation = Observation()
        self._folders.append(
            _write(rows.observe(observation, count("*").alias("rows")))
        )
        return self._reader.parquet(self._folders[-1]), observation.get["rows"]

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        return self._reader.parquet(*self._folders)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized inside the block on exit.

    DataFrames derived from those tables must not be used afterwards. Yields a function that
    materializes a result in the enclosing scope, so that it remains valid after the block.
    """
    persist_result = partial(copy_context().run, materialize)
    temp_folders: list[str] = []
    token = _tables_in_scope.set(temp_folders)
    try:
        yield persist_result
    finally:
        _tables_in_scope.reset(token)
        for folder in temp_folders:
            temp_path = SharedPath(spark, folder)
            temp_path.file_system.delete(temp_path.path, True)


def _write(rows: DataFrame) -> str:
    folder = scratch_folder(rows.sparkSession, "table")
    write_parquet(rows, folder)
    if (temp_folders := _tables_in_scope.get()) is not None:
        temp_folders.append(folder)
    return folder


def _shared_folder(spark: SparkSession) -> str:
    if not configured_folder(spark) and session_setup:
        session_setup(spark)
    if folder := configured_folder(spark):
        return folder
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")
