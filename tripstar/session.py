"""Build a Spark session tuned for the warehouse's jobs."""

import tempfile
from collections.abc import Mapping

from pyspark.sql import SparkSession

from tripstar.scratch import configured_folder

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Let AQE prefer a shuffled hash join to a sort-merge join when partitions are this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Recording the Python call site of every column expression makes planning several
    # times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load generates more classes than the default of 100, forcing the next to recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds JARs to its session. With a class loader per session, generated code is slower to
    # compile and isn't shared with the sessions that run streaming queries.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The default settings affect performance only, never results."""
    settings = {**SETTINGS, **(overrides or {})}
    spark = SparkSession.builder.appName("tripstar").config(map=settings).getOrCreate()
    ensure_local_checkpoint_dir(spark)
    return spark


def ensure_local_checkpoint_dir(spark: SparkSession) -> None:
    """Set a temporary checkpoint directory in local mode if none is configured."""
    sc = spark.sparkContext
    if sc.master.partition("[")[0] == "local" and not configured_folder(spark):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripstar-"))
