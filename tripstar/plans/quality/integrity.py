"""Not-null, length, primary key and foreign key constraint checks for file-based tables."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)

from tripstar.schema import FOREIGN_KEYS, IMPORTED, Table
from tripstar.sources.tables import Star, read_imported_star, read_star


def count_rule_violations(rows: DataFrame, table: Table) -> DataFrame:
    """Count violations per not-null and length rule in one scan, including rules that pass."""
    rules = [(name, "not_null", isnull(name)) for name in table.not_null]
    rules += [
        (name, "max_length", length(name) > limit)
        for name, limit in table.max_lengths.items()
    ]
    rule_results = [
        struct(
            lit(column).alias("column_name"),
            lit(rule).alias("rule"),
            count("*").alias("rows_checked"),
            count_if(is_violation).alias("violations"),
        )
        for column, rule, is_violation in rules
    ]
    return rows.agg(array(*rule_results).alias("findings")).select(inline("findings"))


def find_key_problems(rows: DataFrame, table: Table) -> DataFrame:
    """Find null or duplicate primary keys. Multiple distinct rows per key indicate a conflict."""
    key = col(table.key)
    key_counts = (
        rows.groupBy(*table.columns)
        .count()
        .groupBy(key)
        .agg(F.sum("count").alias("row_count"), count("*").alias("distinct_rows"))
    )
    problem = when(key.isNull(), "null_key").when(col("row_count") > 1, "duplicate_key")
    checked_keys = key_counts.select(
        key, problem.alias("problem"), "row_count", "distinct_rows"
    )
    return checked_keys.dropna(subset="problem")


def find_orphans(star: Star) -> DataFrame:
    """Find foreign key values in the fact table that have no matching dimension row."""
    results = []
    for foreign_key, dimension in FOREIGN_KEYS.items():
        referenced_ids = (
            star.facts.dropna(subset=foreign_key)
            .groupBy(col(foreign_key).alias("missing_id"))
            .agg(count("*").alias("fact_rows"), F.min("id").alias("first_fact_id"))
        )
        dimension_ids = (
            star.by_table()[dimension].select(col("id").alias("missing_id")).distinct()
        )
        orphans = referenced_ids.join(dimension_ids, "missing_id", "left_anti")
        results.append(orphans.select(lit(foreign_key).alias("column_name"), "*"))
    return reduce(DataFrame.union, results)


def check_columns(spark: SparkSession, folder: str, imported: bool = True) -> DataFrame:
    """Count not-null and max-length violations in the imported (default) or stored tables.

    Returns one row per rule with ``rows_checked`` and ``violations``, including rules that pass.
    """
    return _check_each_table(count_rule_violations, spark, folder, imported)


def check_primary_keys(
    spark: SparkSession, folder: str, imported: bool = True
) -> DataFrame:
    """Find null and duplicate primary keys in the imported (default) or stored tables.

    Returns one row per offending id, with ``problem`` set to ``null_key`` or ``duplicate_key``.
    """
    return _check_each_table(find_key_problems, spark, folder, imported)


def check_foreign_keys(
    spark: SparkSession, folder: str, imported: bool = True
) -> DataFrame:
    """Find orphaned foreign keys in the imported (default) or stored tables.

    Returns one row per column and ``missing_id``, with the count and lowest id of the facts that
    reference it. Null keys are reported by :func:`check_columns` instead.
    """
    return find_orphans(_read_selected_star(spark, folder, imported))


def _read_selected_star(spark: SparkSession, folder: str, imported: bool) -> Star:
    return read_imported_star(spark, folder) if imported else read_star(spark, folder)


def _check_each_table(
    check: Callable[[DataFrame, Table], DataFrame],
    spark: SparkSession,
    folder: str,
    imported: bool,
) -> DataFrame:
    results = []
    for table, rows in _read_selected_star(spark, folder, imported).by_table().items():
        table_name = IMPORTED[table].name if imported else table.name
        results.append(
            check(rows, table).select(lit(table_name).alias("table_name"), "*")
        )
    return reduce(DataFrame.union, results)
