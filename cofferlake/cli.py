"""Command-line interface. Commands exit with status 1 if a load or check fails, so schedulers can detect failures."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cofferlake.gold import queries as gold
from cofferlake.history import queries as history
from cofferlake.history.snapshots import take_snapshot
from cofferlake.incremental import queries as incremental
from cofferlake.incremental.load_log import load_log
from cofferlake.incremental.schedule import Run
from cofferlake.incremental.totals import recompute_monthly_totals
from cofferlake.kpis import queries as kpis
from cofferlake.learning import queries as learning
from cofferlake.plans.build import build, build_gated, inventory
from cofferlake.plans.catalog import MODELS
from cofferlake.plans.deliveries import load_and_publish
from cofferlake.plans.purge import purge
from cofferlake.plans.refresh import full_refresh, refresh_downstream
from cofferlake.plans.scheduled import run_and_check
from cofferlake.plans.warehouse import Warehouse
from cofferlake.quality import queries as quality
from cofferlake.quality.suite import (
    FailureCounts,
    get_model_checks,
    run_checks,
    upsert_report,
)
from cofferlake.reports import queries as reports
from cofferlake.rules import Rules
from cofferlake.session import start_session
from cofferlake.silver import queries as silver
from cofferlake.sources import lines
from cofferlake.sources.bronze import Bronze
from cofferlake.sources.database import Database
from cofferlake.sources.declarations import ACCOUNT, RATES, TRANSACTION
from cofferlake.sources.extracts import parquet_source, read_parquet_stream
from cofferlake.sources.queries import extract_database, load_rates
from cofferlake.streaming import accounts, monitor, transactions

STREAMS = {
    "account-merge": (ACCOUNT, accounts.merge_accounts),
    "account-history": (ACCOUNT, accounts.maintain_history),
    "transaction-append": (TRANSACTION, transactions.append_transactions),
    "monthly-kpis": (TRANSACTION, transactions.maintain_monthly_kpis),
    "daily-flows": (TRANSACTION, transactions.maintain_daily_flows),
    "quality-monitor": (TRANSACTION, monitor.monitor_quality),
}

# All predefined queries that can run against an existing warehouse.
QUERIES = {
    name: query
    for module in (silver, gold, kpis, incremental, history, quality, reports, learning)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__
    and name[0] != "_"
    and "data" in inspect.signature(query).parameters
}

# Query argument parsers, keyed by the type of the parameter's default value. Durations are in seconds.
ARGUMENT_PARSERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: lambda seconds: timedelta(seconds=float(seconds)),
}

MAX_DISPLAY_ROWS = 50

Options = argparse.Namespace


def _ingest(warehouse: Warehouse, options: Options) -> bool:
    """Copy the extracts in --source into Bronze, resuming after the tables that are there."""
    bronze = Bronze(warehouse.spark, warehouse.root)
    statuses = bronze.ingest(warehouse.source, options.replace)
    for name, row_count in bronze.row_counts().collect():
        print(
            f"{name:20}{statuses[name]:14}{'missing' if row_count is None else row_count}"
        )
    return "FAILED" not in statuses.values()


def _extract(warehouse: Warehouse, options: Options) -> bool:
    """Copy the raw tables from a database into Bronze."""
    database = Database(warehouse.spark, **json.loads(options.connection.read_text()))
    counts_df = extract_database(database, Bronze(warehouse.spark, warehouse.root))
    _show(counts_df)
    return counts_df.where("NOT is_complete").isEmpty()


def _load_files(warehouse: Warehouse, options: Options) -> bool:
    """Add comma-separated files of accounts or transactions to Bronze, and skip those loaded before."""
    spark = warehouse.spark
    bronze = Bronze(warehouse.spark, warehouse.root)
    table = ACCOUNT if options.kind == "accounts" else TRANSACTION
    if table is ACCOUNT:
        parsed_df = lines.parse_by_header(
            lines.read_lines_with_header(spark, options.path), table, options.time
        )
    else:
        parsed_df = lines.parse_by_position(
            lines.read_lines(spark, options.path), table
        )
    if options.publish:
        _require_bronze(options)
        report_df = load_and_publish(warehouse, {table: parsed_df}, options.time)
    else:
        report_df = lines.load_files(bronze, {table: parsed_df}, options.time)
    file_counts = dict(report_df.groupBy("status").count().collect())
    print(
        f"{file_counts.get('LOADED', 0)} files loaded, {file_counts.get('SKIPPED', 0)} skipped"
    )
    _show(lines.read_stored_lines(bronze, table).groupBy("status").count())
    return True


def _seed(warehouse: Warehouse, options: Options) -> bool:
    """Replace the exchange rates with those in a comma-separated file."""
    _show(load_rates(warehouse, options.path))
    return _report_failures(run_checks(warehouse, get_model_checks(["fx_rates"])))


def _build(warehouse: Warehouse, options: Options) -> bool:
    """Build every model from the raw tables, take a snapshot and run all checks."""
    if options.gated:
        result = build_gated(warehouse, options.time)
        for model_result in result.models.values():
            print(f"{model_result.model:26}{model_result.status}")
        return result.passed
    failure_counts = build(warehouse, options.time)
    _show(inventory(warehouse))
    return _report_failures(failure_counts)


def _run(warehouse: Warehouse, options: Options) -> bool:
    """Perform one scheduled run and all checks. To finish one that stopped, repeat it with the same --time."""
    failure_counts = run_and_check(
        warehouse, Run(options.time, options.landed_before), options.monthly_totals
    )
    _show(load_log(warehouse).read().orderBy("run_time", ascending=False))
    return _report_failures(failure_counts)


def _publish(warehouse: Warehouse, options: Options) -> bool:
    """Rebuild the named models in full."""
    if options.downstream:
        _show(refresh_downstream(warehouse, options.models).where("was_rebuilt"))
        return True
    warehouse.publish_all(options.models)
    if "stg_hist_transactional" in options.models:
        recompute_monthly_totals(warehouse)
    return True


def _snapshot(warehouse: Warehouse, options: Options) -> bool:
    """Extend the account history with the Silver accounts as they are."""
    take_snapshot(warehouse, Run(options.time))
    return True


def _refresh(warehouse: Warehouse, _: Options) -> bool:
    """Reload Silver accounts and transactions in full, to recover what the scheduled runs missed."""
    _show(full_refresh(warehouse).groupBy("model", "change_kind").count())
    return True


def _purge(warehouse: Warehouse, options: Options) -> bool:
    """Delete long-closed accounts, with their cards and transactions, from Bronze and all that is built on it."""
    _require_bronze(options)
    _show(purge(warehouse, options.closed_before))
    return True


def _check(warehouse: Warehouse, options: Options) -> bool:
    """Run the checks of the named models, or of all, and enter them in the report."""
    failure_counts = run_checks(warehouse, get_model_checks(options.models or MODELS))
    upsert_report(warehouse, failure_counts)
    return _report_failures(failure_counts)


def _stream(warehouse: Warehouse, options: Options) -> bool:
    """Run a streaming job on the files in --source, continuing where it last stopped."""
    table, job = STREAMS[options.job]
    stream_df = read_parquet_stream(
        warehouse.spark, options.source, table, options.files_per_batch
    )
    job(stream_df, warehouse, options.every).awaitTermination()
    return True


def _query(warehouse: Warehouse, options: Options) -> bool:
    """Run a ready-made query."""
    query = QUERIES[options.name]
    param_types = {
        name: type(parameter.default)
        for name, parameter in inspect.signature(query).parameters.items()
    }
    kwargs = {}
    for name, _, raw_value in (
        argument.partition("=") for argument in options.arguments
    ):
        if param_types.get(name) not in ARGUMENT_PARSERS:
            raise SystemExit(
                f"{options.name} has no argument {name} that can be set here"
            )
        kwargs[name] = ARGUMENT_PARSERS[param_types[name]](raw_value)
    return _output_result(query(warehouse.spark, warehouse, **kwargs), options.output)


def _sql(warehouse: Warehouse, options: Options) -> bool:
    """Run a Spark SQL query in which every model is a table."""
    warehouse.register_views()
    return _output_result(warehouse.spark.sql(options.query), options.output)


def _superseded(warehouse: Warehouse, _: Options) -> bool:
    """List the folders and files that no table uses any more, for a retention job to remove."""
    for path in warehouse.superseded_paths():
        print(path)
    return True


def _require_bronze(options: Options) -> None:
    if options.source:
        raise SystemExit(
            "this changes Bronze and builds on it, so it cannot be used with --source"
        )


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _output_result(df: DataFrame, output_path: str | None) -> bool:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)
    return True


def _report_failures(failure_counts: FailureCounts) -> bool:
    failed_checks = {check: count for check, count in failure_counts.items() if count}
    for check, count in failed_checks.items():
        print(f"FAIL {check.name} on {check.model}.{check.column}: {count}")
    print(
        f"{len(failure_counts) - len(failed_checks)} of {len(failure_counts)} checks passed"
    )
    return not failed_checks


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--warehouse", required=True, help="the folder in which the warehouse is kept"
    )
    common.add_argument(
        "--time",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="of this run; default: now",
    )
    common.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the reporting date; default: the day of --time",
    )
    common.add_argument(
        "--lookback-days",
        type=float,
        default=Rules.lookback.days,
        help="for late transactions",
    )
    parser = argparse.ArgumentParser(
        prog="cofferlake", description="A retail banking warehouse on PySpark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        action: Callable[[Warehouse, Options], bool],
        needs_source: bool = False,
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, parents=[common], help=action.__doc__, description=action.__doc__
        )
        subparser.add_argument(
            "--source",
            required=needs_source,
            help="a folder of Parquet extracts, in place of Bronze",
        )
        subparser.set_defaults(action=action)
        return subparser.add_argument

    add_argument = add_command("ingest", _ingest, needs_source=True)
    add_argument(
        "--replace", action="store_true", help="also reload the tables that are there"
    )
    add_argument = add_command("extract", _extract)
    add_argument(
        "connection",
        type=Path,
        help="a JSON file with url, and optionally properties, table_names and connections",
    )
    add_argument = add_command("load-files", _load_files)
    add_argument("kind", choices=["accounts", "transactions"])
    add_argument("path")
    add_argument(
        "--publish",
        action="store_true",
        help="then bring Silver, Gold and the KPIs up to date",
    )
    add_argument = add_command("seed", _seed)
    add_argument("path")
    add_argument = add_command("build", _build)
    add_argument(
        "--gated",
        action="store_true",
        help="build nothing on top of a model that fails its checks",
    )
    add_argument = add_command("run", _run)
    add_argument(
        "--landed-before",
        type=datetime.fromisoformat,
        help="ignore rows delivered from this time on",
    )
    add_argument(
        "--monthly-totals",
        action="store_true",
        help="from now on, log the months that each run restates",
    )
    add_argument = add_command("publish", _publish)
    add_argument("models", nargs="+", choices=list(MODELS), metavar="model")
    add_argument(
        "--downstream",
        action="store_true",
        help="also rebuild all that is built on them",
    )
    add_command("snapshot", _snapshot)
    add_command("refresh", _refresh)
    add_argument = add_command("purge", _purge)
    add_argument(
        "closed_before",
        type=datetime.fromisoformat,
        help="the time before which an account must have closed",
    )
    add_argument = add_command("check", _check)
    add_argument("--models", nargs="+", choices=list(MODELS), metavar="model")
    add_argument = add_command("stream", _stream, needs_source=True)
    add_argument("job", choices=list(STREAMS))
    add_argument(
        "--every", help="keep running and look for files this often, e.g. '1 minute'"
    )
    add_argument("--files-per-batch", type=int)
    add_argument = add_command("query", _query)
    add_argument(
        "name", choices=list(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    add_argument(
        "arguments",
        nargs="*",
        metavar="argument=value",
        help="as in the query's signature, e.g. year=2024",
    )
    add_argument("--output", help="a new folder to write the whole result to")
    add_argument = add_command("sql", _sql)
    add_argument("query")
    add_argument("--output", help="a new folder to write the whole result to")
    add_command("superseded", _superseded)
    return parser


def _open_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    """Open the warehouse, reading from --source if set, otherwise from its Bronze tables and seeded exchange rates."""
    rules = Rules(
        as_of=options.as_of or options.time.date(),
        lookback=timedelta(days=options.lookback_days),
    )
    if options.source:
        return Warehouse(
            spark, parquet_source(spark, options.source), options.warehouse, rules
        )
    warehouse = Warehouse(
        spark, Bronze(spark, options.warehouse).read, options.warehouse, rules
    )
    return replace(
        warehouse,
        source=lambda table: (
            warehouse.table("fx_rates").read()
            if table is RATES
            else warehouse.source(table)
        ),
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("cofferlake").setLevel(logging.INFO)
    return (
        0 if options.action(_open_warehouse(start_session(), options), options) else 1
    )
