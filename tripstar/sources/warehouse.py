"""A Parquet warehouse with atomic multi-table commits.

Parquet has no transactions, but a load or a cascading delete changes several tables. Each commit
therefore writes new folders and then publishes one small manifest that lists the folders of each
table::

    root/fact_trips/<random name>/part-*.parquet
    root/_manifests/0000000007.json

A job that fails before publishing its manifest has no visible effect. Files are never modified
or deleted, so a DataFrame always reads the snapshot it was created from.
"""

import bisect
import copy
import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, lit, substring_index

from tripstar.frames import conform_to_schema, create_empty_df, write_parquet
from tripstar.functions.times import year_month_key
from tripstar.id_sets import IdBitmap
from tripstar.parallel import run_in_parallel
from tripstar.schema import Table
from tripstar.sources.files import SharedPath, file_stream_reader

_MANIFESTS = "_manifests"
_MONTH = "stored_month"
_COMMITS_PER_BATCH = 1000
_COMMITS_WRITTEN_AT_ONCE = 8

# The non-empty folders produced by a write, and the maximum key written.
_WriteResult = tuple[list[str], int | None]


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has committed since this one opened the warehouse."""


class Warehouse:
    """The tables under one root folder. Supports a single writer and concurrent readers."""

    keeps_lineage = True

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = self._newest_version()
        self._manifest: dict[str, Any] = {"tables": {}, "batches": {}}
        if self.version:
            self._manifest = json.loads(self._manifest_file(self.version).read_text())

    def tables(self) -> dict[str, Table]:
        """Return the registered tables, keyed by name."""
        entries = self._manifest["tables"]
        return {name: Table(name, entry["columns"]) for name, entry in entries.items()}

    def read(self, table: Table, months: Collection[int] | None = None) -> DataFrame:
        """Read a table or selected month partitions. The result is empty if never written."""
        folders = self._entry(table)["folders"]
        if months is not None:
            folders = [
                folder for folder in folders if _month_of_folder(folder) in months
            ]
        return self._read_folders(table, folders)

    def commit_stream(self, max_commits: int | None = None) -> DataFrame:
        """Return a streaming DataFrame with one row per commit, for :meth:`appended_by`."""
        reader = file_stream_reader(self.spark, max_commits or _COMMITS_PER_BATCH)
        schema = "appended map<string, array<string>>"
        return reader.json(f"{self.root}/{_MANIFESTS}", schema, multiLine=True)

    def appended_by(self, commits: DataFrame, table: Table) -> DataFrame:
        """Read the rows that a batch of commits appended to a table, ignoring rewrites."""
        folders = commits.select(explode(col("appended")[table.name])).collect()
        return self._read_folders(table, [folder for (folder,) in folders])

    def highest_id(self, table: Table) -> int:
        """Return the highest key ever stored in the table, including deleted rows, or 0 if none."""
        return self._high_water_mark(table) or 0

    def last_batch(self, stream: str) -> int:
        """Return the id of the last micro-batch committed by a stream, or -1 if none."""
        return self._manifest["batches"].get(stream, -1)

    def unused_folders(self) -> list[str]:
        """List the orphaned folders left by rewrites and failed runs.

        They are safe to delete when no job is running and all streams that read the warehouse
        have caught up. Deleting them is left to the operator.
        """
        unused = []
        for name, entry in self._manifest["tables"].items():
            in_use = {folder.partition(f"/{_MONTH}=")[0] for folder in entry["folders"]}
            on_disk = SharedPath(self.spark, f"{self.root}/{name}").names()
            unused += [
                f"{name}/{folder}"
                for folder in on_disk
                if f"{name}/{folder}" not in in_use
            ]
        return sorted(f"{self.root}/{folder}" for folder in unused)

    def attach(self, paths: Mapping[Table, str]) -> None:
        """Register existing Parquet data with tables, without copying or ever modifying it."""
        entries = {table.name: self._entry(table) for table in paths}
        for table, path in paths.items():
            entry = entries[table.name]
            entry["folders"].append(SharedPath(self.spark, path).absolute())
            entry["ids_measured"] = False
        self._publish(entries, appended_to=paths)

    def commit(
        self,
        *,
        create: Collection[Table] = (),
        append: Mapping[Table, DataFrame] | None = None,
        replace: Mapping[Table, DataFrame] | None = None,
        remove: Mapping[Table, DataFrame | IdBitmap] | None = None,
        months: Collection[int] | None = None,
        batch: tuple[str, int] | None = None,
    ) -> None:
        """Atomically commit changes to multiple tables. New rows may derive from existing rows.

        :param create: tables to register as empty if they don't exist.
        :param append: rows to append to each table.
        :param replace: rows to overwrite each table with.
        :param remove: the ``id`` of rows to delete. Only folders containing a match are rewritten.
        :param months: for month-partitioned tables, the partitions to overwrite (as ``yyyyMM``).
        :param batch: the stream and micro-batch id to record with the commit.
        """
        append, replace, remove = append or {}, replace or {}, remove or {}
        if len({*append, *replace, *remove}) < len(append) + len(replace) + len(remove):
            raise ValueError("One commit can change a table in only one way.")
        retained = {table: self._entry(table)["folders"] for table in append}
        retained |= {table: self._other_months(table, months) for table in replace}
        changes = {**append, **replace}
        for table, to_delete in remove.items():
            ids = to_delete if isinstance(to_delete, IdBitmap) else IdBitmap(to_delete)
            affected = self._folders_holding(table, ids)
            retained[table] = [
                name for name in self._entry(table)["folders"] if name not in affected
            ]
            changes[table] = ids.outside(self._read_folders(table, affected))
        writes = [
            partial(self._write, table, df, retained[table])
            for table, df in changes.items()
        ]
        entries = {table.name: self._entry(table) for table in create}
        for table, entry in zip(changes, run_in_parallel(self.spark, *writes)):
            entries[table.name] = entry
        self._publish(entries, appended_to=append, batch=batch)

    def append_in_turn(self, appends: Sequence[Mapping[Table, DataFrame]]) -> None:
        """Commit several appends in order.

        A single append may use only a few tasks, so the data for several is written in parallel.
        """
        for start in range(0, len(appends), _COMMITS_WRITTEN_AT_ONCE):
            chunk = appends[start : start + _COMMITS_WRITTEN_AT_ONCE]
            writes = [
                partial(self._write_rows, *item)
                for append in chunk
                for item in append.items()
            ]
            results = iter(run_in_parallel(self.spark, *writes))
            for append in chunk:
                entries = {
                    table.name: self._entry_with(
                        table, self._entry(table)["folders"], result
                    )
                    for table, result in zip(append, results)
                }
                self._publish(entries, appended_to=append)

    def _newest_version(self) -> int:
        """Find the latest version by exponential search; gapless numbering avoids a listing."""

        def is_missing(version: int) -> bool:
            return not self._manifest_file(version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect.bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _folders_holding(self, table: Table, ids: IdBitmap) -> list[str]:
        """Return the folders containing any of the ids. All attached data counts as one folder."""
        folders = self._entry(table)["folders"]
        if not folders:
            return []
        # Avoid a regex here: evaluating one per row would cost more than the scan itself.
        parent = substring_index(
            substring_index("_metadata.file_path", "/", -3), "/", 2
        )
        ids_with_folder = self._read_folders(table, folders).select(
            "id", parent.alias("folder")
        )
        matched_df = ids.inside(ids_with_folder).select("folder").distinct()
        matched = {folder for (folder,) in matched_df.collect()}
        matches_attached = not matched <= set(folders)
        return [
            name
            for name in folders
            if name in matched or (matches_attached and ":/" in name)
        ]

    def _read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        """Read folders. Attached paths are absolute; others are relative so the root can move."""
        if not folders:
            return create_empty_df(self.spark, table)
        paths = [
            folder if ":/" in folder else f"{self.root}/{folder}" for folder in folders
        ]
        return self.spark.read.schema(table.ddl).parquet(*paths)

    def _other_months(self, table: Table, months: Collection[int] | None) -> list[str]:
        if months is None or not table.month_of:
            return []
        folders = self._entry(table)["folders"]
        return [folder for folder in folders if _month_of_folder(folder) not in months]

    def _write(
        self, table: Table, df: DataFrame, retained_folders: list[str]
    ) -> dict[str, Any]:
        """Write a DataFrame to a new folder and return the table's entry for the next manifest."""
        return self._entry_with(table, retained_folders, self._write_rows(table, df))

    def _write_rows(self, table: Table, df: DataFrame) -> _WriteResult:
        folder = f"{table.name}/{uuid.uuid4().hex}"
        write = self._write_months if table.month_of else self._write_folder
        return write(conform_to_schema(df, table), table, folder)

    def _entry_with(
        self, table: Table, retained_folders: list[str], result: _WriteResult
    ) -> dict[str, Any]:
        new_folders, max_written_id = result
        max_ids = [self._high_water_mark(table), max_written_id]
        return self._entry(table) | {
            "folders": retained_folders + new_folders,
            "highest_id": max(
                (max_id for max_id in max_ids if max_id is not None), default=None
            ),
            "ids_measured": True,
        }

    def _write_folder(self, df: DataFrame, table: Table, folder: str) -> _WriteResult:
        observation = Observation()
        max_id = F.max(table.key or lit(None).cast("bigint")).alias("highest")
        observed_df = df.observe(observation, count("*").alias("rows"), max_id)
        write_parquet(observed_df, f"{self.root}/{folder}")
        return [folder] if observation.get["rows"] else [], observation.get["highest"]

    def _write_months(self, df: DataFrame, table: Table, folder: str) -> _WriteResult:
        path = f"{self.root}/{folder}"
        with_month = df.withColumn(_MONTH, year_month_key(col(table.month_of)))
        with_month.hint("rebalance", _MONTH).write.partitionBy(_MONTH).parquet(path)
        names = SharedPath(self.spark, path).names()
        return [f"{folder}/{name}" for name in names if name.startswith(_MONTH)], None

    def _high_water_mark(self, table: Table) -> int | None:
        entry = self._manifest["tables"].get(table.name)
        if entry is None:
            return None
        if not entry["ids_measured"]:
            max_id = greatest(F.max(table.key), lit(entry["highest_id"]).cast("bigint"))
            entry.update(
                highest_id=self.read(table).agg(max_id).first()[0], ids_measured=True
            )
        return entry["highest_id"]

    def _entry(self, table: Table) -> dict[str, Any]:
        """Return a copy of the table's manifest entry, or an empty entry if it has none."""
        if table.name in self._manifest["tables"]:
            return copy.deepcopy(self._manifest["tables"][table.name])
        columns = dict(table.columns)
        return {
            "columns": columns,
            "folders": [],
            "highest_id": None,
            "ids_measured": True,
        }

    def _publish(
        self,
        entries: dict[str, Any],
        appended_to: Collection[Table],
        batch: tuple[str, int] | None = None,
    ) -> None:
        manifest = {
            "tables": self._manifest["tables"] | entries,
            "appended": {
                table.name: entries[table.name]["folders"][
                    len(self._entry(table)["folders"]) :
                ]
                for table in appended_to
            },
            "batches": self._manifest["batches"] | dict([batch] if batch else []),
        }
        try:
            self._manifest_file(self.version + 1).publish_text(
                json.dumps(manifest, indent=1)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} has changed; run the job again."
            ) from error
        self.version += 1
        self._manifest = manifest

    def _manifest_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/{_MANIFESTS}/{version:010d}.json")


def _month_of_folder(folder: str) -> int:
    return int(folder.rpartition(f"{_MONTH}=")[2])
