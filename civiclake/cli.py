"""The command line. Each command's docstring is its help text, and its result the exit status."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from civiclake import storage
from civiclake.jobs import all_jobs, jobs_by_topic
from civiclake.operators import profiling
from civiclake.operators.contracts import Contract, count_failures
from civiclake.plans.ingestion.alignment import load_alignment
from civiclake.plans.ingestion.apis import Apis, LiveApiClient, LoggedApis
from civiclake.plans.ingestion.deputies import load_deputies
from civiclake.plans.ingestion.roster import id_table_path, load_roster
from civiclake.plans.ingestion.staged_files import load_files
from civiclake.plans.inputs import (
    INPUT_SCHEMAS,
    read_input_with_inferred_schema,
    read_id_table,
)
from civiclake.plans.refresh import run_refresh
from civiclake.plans.runs import Run
from civiclake.plans.warehouse import updates
from civiclake.plans.warehouse.build import warehouse_build, warehouse_tests
from civiclake.plans.warehouse.models import MODELS
from civiclake.session import build_session
from civiclake.sources.delimited import read_csv
from civiclake.sources.files import read_text_files
from civiclake.sources.http import HttpTransport
from civiclake.sources.jdbc import Database
from civiclake.sources.lake import LOAD_MODES, Lake, utc_now

Arguments = argparse.Namespace


def ingest_roster(args: Arguments) -> None:
    """Fetch and land the list of sitting deputies, and store it as the id table."""
    lake = _open_lake(args)
    _print_row_count("id table", load_roster(lake, _build_apis(lake, args)))


def ingest_deputies(args: Arguments) -> None:
    """Fetch, land, validate, clean and load the record of each deputy in the id table."""
    lake = _open_lake(args)
    ids = read_id_table(lake.spark, args.ids or id_table_path(lake))
    _print_row_count(
        "raw.deputies_raw",
        load_deputies(lake, _build_apis(lake, args), ids, args.loaded_at),
    )


def ingest_alignment(args: Arguments) -> None:
    """Fetch, land and validate the alignment documents, and load them as long rows."""
    lake = _open_lake(args)
    _print_row_count(
        "raw.alignment_raw",
        load_alignment(lake, _build_apis(lake, args), args.loaded_at),
    )


def load_staged(args: Arguments) -> None:
    """Replace the raw deputy table with the staged files that pass validation."""
    lake = _open_lake(args)
    files = read_text_files(lake.spark, args.path, "csv_text")
    _print_row_count("raw.deputies_raw", load_files(lake, files, args.loaded_at))


def load_crosswalk(args: Arguments) -> None:
    """Load the tracker's deputy details from semicolon-separated text."""
    lake = _open_lake(args)
    rows = read_csv(lake.spark, args.path, INPUT_SCHEMAS["crosswalk_raw"])
    stored = lake.load_table(
        "crosswalk_raw", rows, args.mode, args.path, args.loaded_at
    )
    _print_row_count("raw.crosswalk_raw", stored)


def load_database(args: Arguments) -> None:
    """Copy a table into the relational database that the JDBC settings name."""
    spark = build_session()
    database = Database.from_settings(spark)
    table = args.into or args.table
    rows = read_input_with_inferred_schema(spark, args.data, args.table)
    if args.stamp or args.file_name:
        database.load(table, rows, args.mode, args.file_name, args.loaded_at)
    else:
        database.write(rows, table, args.mode)


def infer_contract(args: Arguments) -> None:
    """Derive a contract from a Parquet table or semicolon-separated text, and save it as JSON."""
    rows = _read_table(args.path)
    storage.write_text(
        rows.sparkSession, args.contract, profiling.infer_contract(rows).to_json()
    )


def validate(args: Arguments) -> int:
    """Check a Parquet table or semicolon-separated text against a contract; 1 if it fails."""
    rows = _read_table(args.path)
    contract = Contract.from_json(storage.read_text(rows.sparkSession, args.contract))
    return _print_checks(count_failures(rows, contract))


def build_warehouse(args: Arguments) -> None:
    """Build the bronze, silver and gold models from the raw tables."""
    storages = dict.fromkeys(args.as_table, "table") | dict.fromkeys(
        args.as_view, "view"
    )
    models = [model.stored(storages.get(model.name, model.storage)) for model in MODELS]
    warehouse_build(build_session(), args.data or args.lake, args.lake, models).show(
        truncate=False
    )


def test_warehouse(args: Arguments) -> int:
    """Run the declared data tests; the exit status is 1 if any fails."""
    return _print_checks(warehouse_tests(build_session(), args.data or args.lake))


def refresh(args: Arguments) -> None:
    """Run everything from the APIs to the gold views; repeat a --run-id to resume that run."""
    lake = _open_lake(args)
    run = Run(lake, args.run_id or f"{utc_now():%Y%m%d-%H%M%S}")
    print(f"Run {run.run_id}")
    gold = run_refresh(
        run, _build_apis(lake, args), args.data or args.lake, args.loaded_at
    )
    _print_row_count("gold.gold_alignment_quarterly", gold)


def update_warehouse(args: Arguments) -> None:
    """Carry new deputies and alignment documents through to gold; resumes a stopped update."""
    lake = _open_lake(args)
    changes = updates.update_warehouse(
        lake.spark,
        args.data or args.lake,
        args.lake,
        _build_apis(lake, args),
        args.loaded_at,
    )
    _print_row_count("gold.alignment_changes", changes)


def withdraw_loads(args: Arguments) -> None:
    """Take faulty loads out of the raw alignment table; build-warehouse then updates the models."""
    spark = build_session()
    columns = "arquivo_origem string, data_carga timestamp_ntz"
    loads = read_csv(spark, args.loads, columns) if args.loads else None
    _print_row_count(
        "corrections",
        updates.withdraw_loads(spark, args.data or args.lake, args.lake, loads),
    )


def take_over_names(args: Arguments) -> None:
    """Let this lake, instead of another, publish under the plain schema names from now on."""
    _open_lake(args).take_over_names()


def run(args: Arguments) -> None:
    """Run one of the listed jobs, and show its first rows or save them all."""
    job = all_jobs()[args.job]
    stores = "lake_dir" in inspect.signature(job).parameters
    result = job(
        build_session(), args.data, **({"lake_dir": args.lake} if stores else {})
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def list_jobs(args: Arguments) -> None:
    """List the jobs that the run command takes."""
    for topic, jobs in jobs_by_topic().items():
        print(f"{topic}:")
        for name, job in jobs.items():
            print(f"  {name}: {job.__doc__.splitlines()[0]}")


def list_obsolete(args: Arguments) -> None:
    """List superseded, unfinished and scratch folders, which may be removed between runs."""
    lake = _open_lake(args)
    for path in [
        *lake.obsolete_paths(),
        *storage.list_leftover_scratch_dirs(lake.spark),
    ]:
        print(path)


def _open_lake(args: Arguments) -> Lake:
    return Lake.at(build_session(), args.lake)


def _build_apis(lake: Lake, args: Arguments) -> Apis:
    if args.logs:
        return LoggedApis(lake.spark, args.logs, lake)
    return LiveApiClient(
        lake,
        args.roster_url,
        args.deputy_url,
        args.alignment_url,
        args.roster_pages,
        args.alignment_pages,
        HttpTransport(args.connections),
    )


def _read_table(path: str) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        return build_session().read.parquet(path)
    return read_csv(build_session(), path, infer_types=False)


def _print_row_count(name: str, rows: DataFrame) -> None:
    print(f"{name}: {rows.count()} rows")


def _print_checks(checks: DataFrame) -> int:
    results = checks.drop("passed").collect()
    for *subject, failures in results:
        print(*subject, f"FAILED: {failures}" if failures else "passed")
    return int(any(result.failures for result in results))


def _build_shared_parsers() -> dict[str, argparse.ArgumentParser]:
    options = {
        name: argparse.ArgumentParser(add_help=False)
        for name in ("lake", "raw", "apis", "time", "mode", "path", "contract")
    }
    options["lake"].add_argument(
        "--lake", required=True, help="folder that holds all layers"
    )
    options["raw"].add_argument(
        "--data", help="folder of raw tables (default: the lake)"
    )
    options["path"].add_argument("path", help="file or folder to read")
    options["contract"].add_argument(
        "--contract", required=True, help="JSON file of the contract"
    )
    options["mode"].add_argument("--mode", choices=LOAD_MODES, default="replace")
    options["time"].add_argument(
        "--loaded-at",
        type=datetime.fromisoformat,
        default=utc_now(),
        help="default: now, in UTC",
    )
    apis = options["apis"].add_argument_group("source of responses")
    apis.add_argument(
        "--logs", help="folder of fetch logs to replay instead of fetching"
    )
    apis.add_argument("--roster-url", help="address of the roster; {} takes the page")
    apis.add_argument(
        "--deputy-url", help="address of a deputy's details; {} takes the id"
    )
    apis.add_argument(
        "--alignment-url", help="address of the alignment; {} takes the page"
    )
    apis.add_argument(
        "--roster-pages", type=int, help="default: follow the links to the end"
    )
    apis.add_argument(
        "--alignment-pages", type=int, help="default: follow the links to the end"
    )
    apis.add_argument(
        "--connections", type=int, default=8, help="requests in flight at once"
    )
    return options


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("civiclake")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    shared = _build_shared_parsers()

    def add(command: Callable, *options: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            parents=[shared[name] for name in options],
        )
        added.set_defaults(command=command)
        return added

    add(refresh, "lake", "raw", "apis", "time").add_argument("--run-id")
    add(ingest_roster, "lake", "apis")
    deputies = add(ingest_deputies, "lake", "apis", "time")
    deputies.add_argument(
        "--ids", help="semicolon-separated id table (default: the lake's)"
    )
    add(ingest_alignment, "lake", "apis", "time")
    add(load_staged, "path", "lake", "time")
    add(load_crosswalk, "path", "lake", "mode", "time")

    add(update_warehouse, "lake", "raw", "apis", "time")
    add(withdraw_loads, "lake", "raw").add_argument(
        "--loads",
        help="file of arquivo_origem;data_carga (default: loads with impossible values)",
    )

    database = add(load_database, "mode", "time")
    database.add_argument(
        "--stamp", action="store_true", help="add the load time to each row"
    )
    database.add_argument("--file-name", help="add this source file, and the load time")
    database.add_argument("table")
    database.add_argument(
        "--data", required=True, help="folder of input tables, or a lake"
    )
    database.add_argument("--into", help="name in the database (default: the table's)")

    add(infer_contract, "path", "contract")
    add(validate, "path", "contract")

    build = add(build_warehouse, "lake", "raw")
    for flag in ("--as-table", "--as-view"):
        names = [model.name for model in MODELS]
        build.add_argument(flag, nargs="+", default=[], choices=names, metavar="MODEL")
    add(test_warehouse, "lake", "raw")

    one_job = add(run)
    one_job.add_argument("job", choices=all_jobs(), metavar="JOB")
    one_job.add_argument(
        "--data", required=True, help="folder of input tables, or a lake"
    )
    one_job.add_argument(
        "--lake", help="where the job stores things (default: scratch space)"
    )
    one_job.add_argument(
        "--output", help="new folder in which to save the result as Parquet"
    )
    add(take_over_names, "lake")
    add(list_jobs)
    add(list_obsolete, "lake")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("civiclake").setLevel(logging.INFO)
    return args.command(args) or 0
