"""The command line: set up a warehouse, load files into it, ask it, and run any other job."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc

from tripstar.catalog import JOBS, JOB_MODULES
from tripstar.plans.ingest.database import prepare_database
from tripstar.plans.ingest.files import load_files, screen_files
from tripstar.plans.ingest.setup import set_up_warehouse
from tripstar.plans.reports.questions import DEFAULT_DATASOURCE, answer_both_questions
from tripstar.plans.upkeep.layout import compact
from tripstar.plans.upkeep.undo import withdraw_uploads
from tripstar.schema import CHANNELS, FROM_CSV, UPLOAD_LOG
from tripstar.session import build_session
from tripstar.sources.database import Database
from tripstar.sources.tables import Star, Store
from tripstar.sources.warehouse import ConcurrentWriteError, Warehouse
from tripstar.streaming.landing import FILES_PER_COMMIT, load_landed_files

_OPTION_TYPES: dict[Any, Callable[[str], Any]] = {
    str: str,
    str | None: str,
    date: date.fromisoformat,
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a file was refused, and 2 for a wrong request."""
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("tripstar").setLevel(logging.INFO)
    parser = _build_parser()
    options = parser.parse_args(arguments)
    try:
        return options.command(options) or 0
    except (AnalysisException, ConcurrentWriteError, ValueError) as error:
        parser.exit(2, f"tripstar: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripstar", description=__doc__)
    commands = parser.add_subparsers(required=True)

    store = argparse.ArgumentParser(add_help=False)
    store.add_argument(
        "warehouse", help="a warehouse's root folder, or a jdbc: address"
    )
    store.add_argument(
        "--properties", type=Path, help="a JSON file of JDBC connection properties"
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument("--rows", type=int, default=50, help="how many rows to print")
    output.add_argument(
        "--output", help="write all rows as Parquet into this new folder instead"
    )
    times = argparse.ArgumentParser(add_help=False)
    times.add_argument(
        "--time-format", help="a further layout, such as 'dd/MM/yyyy', or 'infer'"
    )

    def add(
        function: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = function.__name__.lstrip("_")
        command = commands.add_parser(name, parents=parents, help=function.__doc__)
        command.set_defaults(command=function)
        return command

    add(_create, store)
    add(_screen, output).add_argument("paths", nargs="+")
    add(_load, store, output, times).add_argument("paths", nargs="+")
    land = add(_land, times)
    land.add_argument("warehouse")
    land.add_argument("landing")
    land.add_argument("progress", help="a folder in which to record what has been read")
    land.add_argument(
        "--max-files", type=int, default=FILES_PER_COMMIT, help="files per commit"
    )
    add(_status, store, output)
    add(_ask, store, output).add_argument("--datasource", default=DEFAULT_DATASOURCE)
    sql = add(_sql, output)
    sql.add_argument("warehouse")
    sql.add_argument("query")
    undo = add(_undo)
    undo.add_argument("warehouse")
    undo.add_argument("upload_ids", nargs="+", type=int)
    undo.add_argument(
        "--loaded-from", choices=CHANNELS, default=FROM_CSV, help="as in the status"
    )
    add(_compact).add_argument("warehouse")
    add(_unused).add_argument("warehouse")
    add(_jobs)
    run = add(_run, output)
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("folder", help="a warehouse root or a plain folder of tables")
    run.add_argument(
        "settings", nargs="*", metavar="name=value", help="the job's own options"
    )
    return parser


def _create(options: argparse.Namespace) -> None:
    """Create the tables that are missing."""
    _open_store(options, create=True)


def _screen(options: argparse.Namespace) -> int:
    """Check the structure of CSV files without loading them."""
    files = screen_files(build_session(), options.paths)
    _write_or_show(files.orderBy("file_id"), options)
    return 0 if files.filter(col("status") != "readable").isEmpty() else 1


def _load(options: argparse.Namespace) -> int:
    """Load CSV files, each as one upload."""
    report = load_files(
        _open_store(options, create=True), options.paths, options.time_format
    )
    _write_or_show(report.orderBy("upload_id"), options)
    return 0 if report.filter(col("status") == "rejected").isEmpty() else 1


def _land(options: argparse.Namespace) -> None:
    """Load the files that have landed in a folder since the last run."""
    folders = options.landing, options.warehouse, options.progress
    load_landed_files(build_session(), *folders, options.time_format, options.max_files)


def _status(options: argparse.Namespace) -> None:
    """Show what became of the uploads, newest first."""
    _write_or_show(
        _open_store(options).read(UPLOAD_LOG).orderBy(desc("upload_id")), options
    )


def _ask(options: argparse.Namespace) -> None:
    """Answer the two business questions."""
    answers = answer_both_questions(Star.of(_open_store(options)), options.datasource)
    _write_or_show(answers.orderBy(desc("question"), asc_nulls_last("region")), options)


def _sql(options: argparse.Namespace) -> None:
    """Run a Spark SQL query over a warehouse's tables."""
    warehouse = _open_existing_warehouse(options.warehouse)
    for name, table in warehouse.tables().items():
        warehouse.read(table).createOrReplaceTempView(name)
    _write_or_show(warehouse.spark.sql(options.query), options)


def _undo(options: argparse.Namespace) -> None:
    """Take the facts of loaded uploads out again."""
    warehouse = _open_existing_warehouse(options.warehouse)
    uploads = warehouse.read(UPLOAD_LOG).filter(
        col("upload_id").isin(options.upload_ids)
    )
    print(f"Removed {withdraw_uploads(warehouse, uploads, options.loaded_from)} facts.")


def _compact(options: argparse.Namespace) -> None:
    """Gather the many small files that frequent loads leave."""
    compact(_open_existing_warehouse(options.warehouse))


def _unused(options: argparse.Namespace) -> None:
    """List the folders that no table of a warehouse uses any more."""
    for folder in _open_existing_warehouse(options.warehouse).unused_folders():
        print(folder)


def _jobs(_options: argparse.Namespace) -> None:
    """List the jobs that ``run`` takes."""
    for subject in JOB_MODULES:
        print(f"\n{subject.__doc__.splitlines()[0]}")
        for name in subject.__all__:
            print(f"  {name:38}{JOBS[name].__doc__.splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run a job on a warehouse or on a folder of tables."""
    job = JOBS[options.job]
    parameters = dict(list(inspect.signature(job).parameters.items())[2:])
    settings = {}
    for setting in options.settings:
        name, _, text = setting.partition("=")
        if name not in parameters:
            raise ValueError(
                f"{options.job} has no option {name!r}, only {list(parameters)}."
            )
        settings[name] = _OPTION_TYPES.get(parameters[name].annotation, json.loads)(
            text
        )
    _write_or_show(job(build_session(), options.folder, **settings), options)


def _open_store(options: argparse.Namespace, create: bool = False) -> Store:
    if options.warehouse.startswith("jdbc:"):
        properties = (
            json.loads(options.properties.read_text()) if options.properties else {}
        )
        database = Database(build_session(), options.warehouse, properties)
        if create:
            prepare_database(database, enforce=True)
        return database
    if create:
        return set_up_warehouse(build_session(), options.warehouse)
    return _open_existing_warehouse(options.warehouse)


def _open_existing_warehouse(root: str) -> Warehouse:
    warehouse = Warehouse(build_session(), root)
    if not warehouse.version:
        raise ValueError(f"There is no warehouse at {root}.")
    return warehouse


def _write_or_show(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.rows, truncate=False)
