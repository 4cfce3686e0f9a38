"""Helpers for creating DataFrames, conforming them to a schema and writing them."""

from pyspark.sql import Column, DataFrame, SparkSession

from tripstar.schema import Table


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast columns to the table schema by name, dropping extras and adding missing ones as null."""
    quoted_names = {name: f"`{name}`" for name in df.columns}
    select_exprs = [
        f"CAST({quoted_names.get(name, 'NULL')} AS {data_type}) AS `{name}`"
        for name, data_type in table.columns.items()
    ]
    return df.selectExpr(*select_exprs)


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema."""
    return conform_to_schema(spark.range(1).limit(0), table)


def select_constants(spark: SparkSession, *columns: Column) -> DataFrame:
    """Return a single row of constants. Unlike ``createDataFrame``, it starts no Python worker."""
    return spark.range(1, numPartitions=1).select(*columns)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write Parquet to a new folder.

    Data with coordinate columns uses zstd, which compresses their near-random digits well.
    """
    has_coordinates = any(name.endswith("longitude") for name in df.columns)
    df.write.parquet(path, compression="zstd" if has_coordinates else None)
