"""Command-line interface: `hearthcast JOB INPUT OUTPUT [options]`. OUTPUT is a table store."""

from __future__ import annotations

import argparse
import dataclasses
import sys
from argparse import ArgumentParser, Namespace
from collections import ChainMap
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from hearthcast.assumptions import DEFAULTS, Assumptions
from hearthcast.errors import CommitConflict, InputError
from hearthcast.operators.targets import CUT_PERCENTS
from hearthcast.operators.uptake import Uptake
from hearthcast.plans import (
    exported_sheets,
    forecasts,
    publishing,
    stock_updates,
    workbook_catalog,
)
from hearthcast.plans.batches import DEFAULT_BATCHES
from hearthcast.plans.stock_history import record_history, reproduce_baseline
from hearthcast.plans.stored_catalog import load_stored_studies
from hearthcast.plans.study_repair import repair_studies, with_repairs
from hearthcast.plans.workbook_run import run_workbooks
from hearthcast.session import build_session
from hearthcast.sources import workbooks
from hearthcast.sources.sheet_specs import ANNUAL_SHEETS
from hearthcast.sources.store import DEFAULT_BUCKETS, TableStore
from hearthcast.sources.tables import SHEET_YEARS, TableFolder, Tables, read_table_at
from hearthcast.streaming import revisions
from hearthcast.streaming.delivery import run_available_now, stream_table
from hearthcast.streaming.workbooks import watch_workbook_folder

Job = Callable[[Namespace, TableStore], object]

_SHEETS_BY_TABLE = {sheet.table: sheet for sheet in ANNUAL_SHEETS}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and list the tables in its output store. Return 1 if the input is rejected."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.assumptions = _assumptions(args)
        args.uptake = Uptake(**_get_cli_overrides(args, Uptake))
    except ValueError as error:
        parser.error(str(error))
    spark = build_session(f"hearthcast {args.command}", dict(args.conf))
    try:
        store = TableStore(spark, args.output, args.buckets)
        args.job(args, store)
    except (InputError, CommitConflict, AnalysisException) as error:
        print(error, file=sys.stderr)
        return 1
    print(
        f"{store.root} is at version {store.version}, with: {', '.join(store.names())}"
    )
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "hearthcast", description="Building energy and emissions planning."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="JOB")

    def add_command(name: str, job: Job, input_help: str | None) -> ArgumentParser:
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        if input_help:
            command.add_argument("input", help=input_help)
            _add_assumption_args(command)
        command.add_argument("output", help="the folder of the table store")
        command.add_argument(
            "--buckets",
            type=int,
            default=DEFAULT_BUCKETS,
            help="partitions of upserted tables",
        )
        command.add_argument(
            "--conf",
            type=_parse_key_value,
            action="append",
            default=[],
            help="a Spark setting, as KEY=VALUE",
        )
        return command

    files_help = "a folder of XLSX files"
    tables_help = "a folder of Parquet input tables"
    workbook_commands = [
        add_command("run-workbooks", _run_workbooks, files_help),
        add_command("ingest-workbooks", _ingest_workbooks, files_help),
        watch_workbooks := add_command("watch-workbooks", _watch_workbooks, files_help),
    ]
    for command in workbook_commands:
        command.add_argument(
            "--id-pattern", help="a regular expression for the id in each path"
        )
    watch_workbooks.add_argument(
        "--by-name",
        action="store_true",
        help="files of one name are versions of one workbook",
    )
    for command in (
        add_command("gate-sheets", _validate_sheets, tables_help),
        add_command("gate", _validate_studies, tables_help),
    ):
        command.add_argument(
            "--strict", action="store_true", help="fail on any finding"
        )
    scenarios = add_command("scenarios", _run_scenarios, tables_help)
    scenarios.add_argument(
        "--plans", help="a Parquet table to use in place of adoption_plans"
    )
    least_cost = add_command("least-cost", _run_least_cost, tables_help)
    least_cost.add_argument(
        "--cuts", type=int, nargs="+", default=CUT_PERCENTS, metavar="PERCENT"
    )
    forecast_commands = [
        scenarios,
        least_cost,
        add_command("baseline", _run_baseline, tables_help),
        add_command("inventory", _publish_inventory, tables_help),
        add_command("export", _export, tables_help),
    ]
    for command in forecast_commands:
        command.add_argument(
            "--from-catalog",
            action="store_true",
            help="the input is a store of ingested workbooks",
        )
    add_command("repair", _repair, tables_help)
    impacts = add_command("uptake-impacts", _run_uptake_impacts, tables_help)
    impacts.add_argument(
        "--default-lifetime", type=float, help="years, where a study states none"
    )
    for command in (*forecast_commands, impacts):
        command.add_argument(
            "--repairs", help="a store of the job repair, whose sheets to use"
        )
    add_command("record-history", _record_history, tables_help)
    baseline_as_of = add_command("baseline-as-of", _run_baseline_as_of, None)
    baseline_as_of.add_argument(
        "--history", required=True, help="a store of the job record-history"
    )
    baseline_as_of.add_argument(
        "--at",
        required=True,
        type=datetime.fromisoformat,
        help="an ISO time, by default in UTC",
    )
    uptake = add_command("uptake", _run_uptake, tables_help)
    for field in dataclasses.fields(Uptake):
        option = f"--{field.name.replace('_', '-')}"
        uptake.add_argument(option, type=float, help=f"default {field.default}")
    load_csv = add_command("load-csv", _load_csv, "a folder of CSV files")
    load_csv.add_argument("--sheet", required=True, choices=_SHEETS_BY_TABLE)
    for command in (
        add_command("update-catalog", _update_catalog, tables_help),
        add_command("merge-revisions", _merge_revisions, tables_help),
        add_command("refresh-baseline", _refresh_baseline, tables_help),
    ):
        command.add_argument("--batches", type=int, default=DEFAULT_BATCHES)
    watch_revisions = add_command("watch-revisions", _watch_revisions, tables_help)
    watch_revisions.add_argument(
        "--inbox", required=True, help="where Parquet revisions land"
    )
    watch_revisions.add_argument(
        "--keep", required=True, choices=["stock", "emissions", "alerts", "activity"]
    )
    watch_revisions.add_argument(
        "--forget-after", help="how long repeats can come, as in '30 days'"
    )
    for command in (watch_workbooks, watch_revisions):
        command.add_argument("--files-per-batch", type=int, default=1000)
        command.add_argument(
            "--once", action="store_true", help="stop when nothing is left"
        )
    add_command("compact", _compact, None)
    return parser


def _add_assumption_args(command: ArgumentParser) -> None:
    add_arg = command.add_argument_group("assumptions").add_argument
    mapping_options = {"type": _parse_key_float, "action": "append"}
    add_arg(
        "--horizon",
        type=int,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="default 2025 2030",
    )
    add_arg("--base-year", type=int, help="default: the first year of the horizon")
    add_arg("--stock-type", dest="stock_name", help=f"default '{DEFAULTS.stock_name}'")
    add_arg("--excluded-demand", help=f"default '{DEFAULTS.excluded_demand}'")
    add_arg(
        "--factor",
        dest="emission_factors",
        metavar="FUEL=FACTOR",
        help="once per fuel",
        **mapping_options,
    )
    add_arg(
        "--adopt",
        dest="adoption_rates",
        metavar="TECHNOLOGY=RATE",
        help="for workbooks",
        **mapping_options,
    )
    add_arg("--share-tolerance", type=float, help=f"default {DEFAULTS.share_tolerance}")


def _parse_key_value(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if not (name and value):
        raise argparse.ArgumentTypeError(f"'{text}' is not of the form KEY=VALUE")
    return name, value


def _parse_key_float(text: str) -> tuple[str, float]:
    name, _, number = text.rpartition("=")
    if not name:
        raise argparse.ArgumentTypeError(f"'{text}' is not of the form NAME=NUMBER")
    return name, float(number)


def _get_cli_overrides(args: Namespace, config_cls: type) -> dict:
    """Return the dataclass field values that were set on the command line."""
    values = {
        field.name: getattr(args, field.name, None)
        for field in dataclasses.fields(config_cls)
    }
    return {
        name: dict(value) if isinstance(value, list) else value
        for name, value in values.items()
        if value is not None
    }


def _assumptions(args: Namespace) -> Assumptions:
    first, last = getattr(args, "horizon", None) or (
        DEFAULTS.first_year,
        DEFAULTS.last_year,
    )
    horizon = {"first_year": first, "last_year": last, "base_year": first}
    return Assumptions(**horizon | _get_cli_overrides(args, Assumptions))


def _tables(args: Namespace, store: TableStore) -> Tables:
    if getattr(args, "from_catalog", False):
        tables = load_stored_studies(
            TableStore(store.spark, args.input), args.assumptions
        )
    else:
        years = [*SHEET_YEARS, *args.assumptions.years]
        tables = TableFolder(store.spark, args.input, range(min(years), max(years) + 1))
    if getattr(args, "repairs", None):
        return with_repairs(tables, TableStore(store.spark, args.repairs))
    return tables


def _files(args: Namespace, store: TableStore) -> DataFrame:
    return workbooks.read_workbook_folder(store.spark, args.input, args.id_pattern)


def _run_stream(writer: DataStreamWriter, args: Namespace) -> None:
    if args.once:
        run_available_now(writer)
    else:
        writer.start().awaitTermination()


def _run_workbooks(args: Namespace, store: TableStore) -> None:
    """Validate new workbooks, and compute their baseline and adoption scenario."""
    run_workbooks(_files(args, store), store, args.assumptions)


def _ingest_workbooks(args: Namespace, store: TableStore) -> None:
    """Load new workbooks into validated, typed long tables."""
    workbook_catalog.ingest_workbooks(_files(args, store), store, args.assumptions)


def _watch_workbooks(args: Namespace, store: TableStore) -> None:
    """Process workbooks as they arrive, and keep the latest result for each."""
    options = {
        name: getattr(args, name)
        for name in ("files_per_batch", "id_pattern", "by_name")
    }
    _run_stream(
        watch_workbook_folder(args.input, store, args.assumptions, **options), args
    )


def _validate_sheets(args: Namespace, store: TableStore) -> None:
    """Validate each exported workbook, and mark it as accepted or rejected."""
    rows = _tables(args, store)["sheet_rows"]
    exported_sheets.run_workbook_validation(
        rows, store, args.assumptions, strict=args.strict
    )


def _validate_studies(args: Namespace, store: TableStore) -> None:
    """Validate each study in the typed sheets, and mark it as accepted or rejected."""
    forecasts.run_study_validation(
        _tables(args, store), store, args.assumptions, strict=args.strict
    )


def _run_baseline(args: Namespace, store: TableStore) -> None:
    """Validate the studies, and compute their baseline fuel use and emissions."""
    forecasts.run_baseline(_tables(args, store), store, args.assumptions)


def _run_scenarios(args: Namespace, store: TableStore) -> None:
    """Validate the scenarios, and compute the fuel use of their technologies."""
    tables = _tables(args, store)
    if args.plans:
        plans = read_table_at(store.spark, args.plans, "adoption_plans")
        tables = ChainMap({"adoption_plans": plans}, tables)
    forecasts.run_scenarios(tables, store, args.assumptions)


def _publish_inventory(args: Namespace, store: TableStore) -> None:
    """Publish the detailed baseline emissions."""
    publishing.publish_inventory(_tables(args, store), store, args.assumptions)


def _export(args: Namespace, store: TableStore) -> None:
    """Export baseline fuel use as CSV files with one column per year."""
    publishing.export_consumption(_tables(args, store), store, args.assumptions)
    print(f"The CSV files are in {store.location('consumption_csv')}")


def _run_least_cost(args: Namespace, store: TableStore) -> None:
    """Select each study's least-cost measures for final-year emission reduction targets."""
    forecasts.plan_least_cost(_tables(args, store), store, args.assumptions, args.cuts)


def _run_uptake(args: Namespace, store: TableStore) -> None:
    """Derive adoption paths from stock turnover and new customers."""
    rows = _tables(args, store)["sheet_rows"]
    exported_sheets.forecast_uptake(rows, store, args.assumptions, args.uptake)


def _run_uptake_impacts(args: Namespace, store: TableStore) -> None:
    """Validate the studies, model equipment turnover, and compare fuel, emissions and spending."""
    lifetime = args.uptake.default_lifetime
    forecasts.run_uptake(_tables(args, store), store, args.assumptions, lifetime)


def _repair(args: Namespace, store: TableStore) -> None:
    """Clean the baseline sheets, log every change, and validate the studies again."""
    repair_studies(_tables(args, store), store, args.assumptions)


def _record_history(args: Namespace, store: TableStore) -> None:
    """Store the version history of each stock cell and the emissions impact of each edit."""
    record_history(_tables(args, store), store, args.assumptions)


def _run_baseline_as_of(args: Namespace, store: TableStore) -> None:
    """Reproduce yearly baseline emissions as of a given timestamp from the stored history."""
    reproduce_baseline(TableStore(store.spark, args.history), store, args.at)


def _load_csv(args: Namespace, store: TableStore) -> None:
    """Load an annual sheet from CSV files into long form."""
    publishing.load_csv_sheet(args.input, store, _SHEETS_BY_TABLE[args.sheet])


def _update_catalog(args: Namespace, store: TableStore) -> None:
    """Replace each stored workbook with its latest valid upload."""
    uploads = workbooks.read_uploads(store.spark, args.input)
    workbook_catalog.update_catalog(uploads, store, args.assumptions, args.batches)


def _merge_revisions(args: Namespace, store: TableStore) -> None:
    """Merge new cell edits into the stored stock."""
    stock_updates.merge_revisions(_tables(args, store), store, args.batches)


def _refresh_baseline(args: Namespace, store: TableStore) -> None:
    """Merge new cell edits, and refresh the affected baseline results."""
    stock_updates.refresh_baseline(
        _tables(args, store), store, args.assumptions, args.batches
    )


def _watch_revisions(args: Namespace, store: TableStore) -> None:
    """Consume a stream of cell edits, and incrementally update the selected output."""
    edits = stream_table(
        store.spark, args.inbox, "stock_revisions", args.files_per_batch
    )
    tables = _tables(args, store)
    state_options = {"forget_after": args.forget_after}
    match args.keep:
        case "stock":
            writer = revisions.track_latest_stock(edits, store, **state_options)
        case "emissions":
            writer = revisions.track_zone_emissions(
                edits, tables, store, args.assumptions
            )
        case "alerts":
            writer = revisions.validate_revision_stream(
                edits, tables["stock"], store, **state_options
            )
        case "activity":
            writer = revisions.track_daily_activity(
                edits, store, args.assumptions, **state_options
            )
    _run_stream(writer, args)


def _compact(_: Namespace, store: TableStore) -> None:
    """Compact fragmented tables."""
    store.compact()
