"""Aggregate expressions that select one row per group with deterministic tie-breaking.

They replace ``row_number() == 1``: partial aggregation runs before the shuffle, so each task
shuffles only one row per group, regardless of group size.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, struct, when


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return the struct (``value_col``, ``count_col``) with the highest count.

    Ties are broken by the lowest value. Rows with a null value are ignored.
    """
    sort_key = struct((-col(count_col)).alias("_order"), value_col, count_col)
    return F.min(when(col(value_col).isNotNull(), sort_key)).dropFields("_order")


def latest(time_col: str, *id_cols: str) -> Column:
    """Return the struct (``time_col``, ``*id_cols``) with the latest timestamp.

    Ties are broken by the lowest ids. Rows with a null timestamp are ignored.
    """
    inverted_ids = [bitwise_not(name).alias(name) for name in id_cols]
    latest_row = F.max(when(col(time_col).isNotNull(), struct(time_col, *inverted_ids)))
    restored_ids = [bitwise_not(latest_row[name]).alias(name) for name in id_cols]
    return struct(latest_row[time_col].alias(time_col), *restored_ids)
