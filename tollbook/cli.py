"""Command-line interface. A command exits with status 1 if it finds a problem that needs operator attention."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, datetime

from tollbook import catalog
from tollbook.ingest import accounting, validation
from tollbook.ingest.loading import OnError
from tollbook.lifecycle import archive, clustering, retention
from tollbook.plans import etl, schedule
from tollbook.reporting import views
from tollbook.session import build_session
from tollbook.sources.deliveries import list_deliveries
from tollbook.storage.warehouse import Warehouse
from tollbook.streaming import file_load

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tollbook").setLevel(logging.INFO)
    try:
        needs_attention = options.command(options)
    except (FileNotFoundError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 1 if needs_attention else 0


def _run_etl(options: argparse.Namespace) -> bool:
    """Validate and load CSV deliveries, check quality, publish the views and apply retention."""
    report = etl.run_etl(
        _warehouse(options),
        options.input,
        options.as_of,
        options.retention,
        options.months,
        on_error=options.on_error,
        reload=options.reload,
        cluster=options.cluster,
    )
    print(json.dumps(asdict(report), default=str))
    return report.files_failed > 0


def _validate(options: argparse.Namespace) -> None:
    """Check that deliveries exist and that their first lines have nine fields, without loading them."""
    validation.validate_input(build_session(), options.input)


def _backfill(options: argparse.Namespace) -> None:
    """Backfill one ETL run per unprocessed delivery, as of its file modification time."""
    warehouse = _warehouse(options)
    deliveries = list_deliveries(warehouse.spark, options.input)
    run_history = schedule.catch_up(
        warehouse, deliveries, options.retention, options.months
    )
    run_history.orderBy("received_at", "file_id", ascending=False).show(truncate=False)


def _watch(options: argparse.Namespace) -> None:
    """Load CSV deliveries as they arrive in a directory, quarantining invalid lines."""
    file_load.load_on_arrival(
        _warehouse(options), options.input, options.every
    ).awaitTermination()


def _expire(options: argparse.Namespace) -> None:
    """Delete events older than the retention period."""
    cutoff = retention.cutoff(options.as_of or datetime.now(UTC), options.months)
    if options.archive:
        archive.archive_and_delete(_warehouse(options), cutoff)
    else:
        retention.delete_before(_warehouse(options).facts, cutoff)


def _cluster(options: argparse.Namespace) -> None:
    """Compact and cluster the fact table for faster lookups."""
    clustering.cluster(_warehouse(options).facts, options.month)


def _audit(options: argparse.Namespace) -> bool:
    """Verify that stored events are unique, correctly keyed and in the right partition; print the months that fail."""
    failed_months = (
        accounting.audit_constraints(_warehouse(options).facts.read())
        .filter("NOT is_sound")
        .collect()
    )
    for month in sorted(failed_months):
        print(json.dumps(month.asDict()))
    return bool(failed_months)


def _show_table(options: argparse.Namespace) -> None:
    """Print the first rows of a warehouse table or reporting view."""
    warehouse = _warehouse(options)
    views.publish(warehouse)
    warehouse.read(options.table).show(options.rows, truncate=False)


def _list_jobs(_: argparse.Namespace) -> None:
    """List the named jobs."""
    for name, job in catalog.jobs().items():
        print(f"{name:28} {inspect.getdoc(job)}")


def _run_job(options: argparse.Namespace) -> None:
    """Run a named job on a dataset directory, and print or save its result."""
    result = catalog.jobs()[options.job](build_session(), options.dataset)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse, options.database)


def _build_parser() -> argparse.ArgumentParser:
    argument_specs = {
        "input": {"help": "a CSV file, a glob, or a folder of deliveries"},
        "table": {"help": f"for example alerts or {views.USAGE_DISTRIBUTION_VIEW}"},
        "job": {
            "choices": catalog.jobs(),
            "metavar": "job",
            "help": "one of those that the jobs command lists",
        },
        "dataset": {"help": "the folder of input tables"},
        "--warehouse": {
            "required": True,
            "help": "the folder of the warehouse's tables",
        },
        "--database": {
            "default": "tollbook",
            "help": "its name in the Spark catalog (default: %(default)s)",
        },
        "--as-of": {
            "type": datetime.fromisoformat,
            "help": "the clock, in ISO form; UTC unless stated (default: now)",
        },
        "--retention": {
            "action": "store_true",
            "help": "delete expired events at the end of a run",
        },
        "--months": {
            "type": int,
            "default": retention.DEFAULT_RETENTION_MONTHS,
            "help": "months to keep (default: %(default)s)",
        },
        "--on-error": {
            "choices": [policy.value for policy in OnError],
            "default": OnError.REJECT,
            "help": "stop, leave out an invalid file, or leave out only its bad lines (default: %(default)s)",
        },
        "--reload": {
            "action": "store_true",
            "help": "also read the files that earlier runs loaded",
        },
        "--cluster": {
            "action": "store_true",
            "help": "reorganise the months that gained events",
        },
        "--every": {
            "help": "keep running and look this often, as in '5 minutes' (default: look once)"
        },
        "--archive": {
            "action": "store_true",
            "help": "keep daily totals of what is deleted",
        },
        "--month": {
            "action": "append",
            "metavar": "YYYY-MM",
            "help": "only this month; may be repeated",
        },
        "--output": {"help": "a new folder for the result, as Parquet"},
        "--rows": {
            "type": int,
            "default": 20,
            "help": "how many rows to print (default: %(default)s)",
        },
    }
    parser = argparse.ArgumentParser(
        prog="tollbook", description="A usage-billing warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Callable, *argument_names: str) -> None:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in argument_names:
            subparser.add_argument(argument, **argument_specs[argument])

    warehouse_args = ("--warehouse", "--database")
    add_command(
        "etl",
        _run_etl,
        "input",
        *warehouse_args,
        "--as-of",
        "--retention",
        "--months",
        "--on-error",
        "--reload",
        "--cluster",
    )
    add_command("validate", _validate, "input")
    add_command(
        "catch-up", _backfill, "input", *warehouse_args, "--retention", "--months"
    )
    add_command("watch", _watch, "input", *warehouse_args, "--every")
    add_command("expire", _expire, *warehouse_args, "--as-of", "--months", "--archive")
    add_command("cluster", _cluster, *warehouse_args, "--month")
    add_command("audit", _audit, *warehouse_args)
    add_command("show", _show_table, "table", *warehouse_args, "--rows")
    add_command("jobs", _list_jobs)
    add_command("run", _run_job, "job", "dataset", "--output", "--rows")
    return parser
