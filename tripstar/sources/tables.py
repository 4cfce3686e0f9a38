"""Read input tables and open warehouses for jobs."""

import logging
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession

from tripstar.schema import DATASOURCES, FACTS, IMPORTED, LOCATIONS, Table
from tripstar.scratch import scratch_folder
from tripstar.sources.files import SharedPath
from tripstar.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAR_TABLES = (LOCATIONS, DATASOURCES, FACTS)


class Store(Protocol):
    """The storage interface used by loads, backed by Parquet or a database."""

    spark: SparkSession
    keeps_lineage: bool

    def read(self, table: Table) -> DataFrame:
        """Read a table."""

    def highest_id(self, table: Table) -> int:
        """Return the high-water mark after which new surrogate keys are assigned."""

    def commit(self, *, append: dict[Table, DataFrame]) -> None:
        """Atomically append rows to multiple tables."""


class Star(NamedTuple):
    """The fact table and the two dimensions that it references."""

    locations: DataFrame
    datasources: DataFrame
    facts: DataFrame

    @classmethod
    def of(cls, store: Store) -> "Star":
        """Read the current star schema tables from a warehouse or database."""
        return cls(*(store.read(table) for table in STAR_TABLES))

    def by_table(self) -> dict[Table, DataFrame]:
        """Return the DataFrames keyed by table definition, for rules that apply to all three."""
        return dict(zip(STAR_TABLES, self))


def table_path(folder: str, table: Table) -> str:
    """Return the path of a table's ``NAME.parquet`` file or directory in a plain folder."""
    return f"{folder.rstrip('/')}/{table.name}.parquet"


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read tables from a plain folder or from a consistent snapshot of a warehouse."""
    warehouse = Warehouse(spark, folder)
    return [
        (
            warehouse.read(table)
            if table.name in warehouse.tables()
            else spark.read.schema(table.ddl).parquet(table_path(folder, table))
        )
        for table in tables
    ]


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table from a warehouse root or a plain folder."""
    return read_tables(spark, folder, table)[0]


def has_table(spark: SparkSession, folder: str, table: Table) -> bool:
    """Return whether the table exists in a warehouse root or a plain folder."""
    in_warehouse = table.name in Warehouse(spark, folder).tables()
    return in_warehouse or SharedPath(spark, table_path(folder, table)).exists()


def read_star(spark: SparkSession, folder: str) -> Star:
    """Read the star schema tables from a warehouse root or a plain folder."""
    return Star(*read_tables(spark, folder, *STAR_TABLES))


def read_facts_and_locations(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Read the fact and location tables, for jobs that don't need the datasource dimension."""
    return read_tables(spark, folder, FACTS, LOCATIONS)


def read_imported_star(spark: SparkSession, folder: str) -> Star:
    """Read the external warehouse's tables, staged in the folder for validation and merging."""
    return Star(
        *read_tables(spark, folder, *(IMPORTED[table] for table in STAR_TABLES))
    )


def writable_warehouse(
    spark: SparkSession, folder: str, root: str | None = None
) -> Warehouse:
    """Open or initialize the warehouse that a job writes to.

    Opens ``root`` if given, otherwise ``folder``. If there is no fact table yet, a warehouse is
    initialized by attaching the plain tables in ``folder`` without moving or modifying them.
    It is created at ``root``, or in the shared scratch folder if no ``root`` is given.
    """
    warehouse = Warehouse(spark, root or folder)
    if FACTS.name in warehouse.tables():
        return warehouse
    warehouse = output_warehouse(spark, root)
    warehouse.attach({table: table_path(folder, table) for table in STAR_TABLES})
    return warehouse


def output_warehouse(spark: SparkSession, root: str | None = None) -> Warehouse:
    """Open a warehouse for a job's output at ``root``, defaulting to a new scratch folder."""
    if root is None:
        root = scratch_folder(spark, "warehouse")
        log.info("No root was given; this job's tables go to %s.", root)
    return Warehouse(spark, root)
