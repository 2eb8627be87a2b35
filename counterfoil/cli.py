"""Command-line interface: reconcile two export folders, or run a single job on a folder of tables."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from counterfoil.functions.numbers import ALL_RULES
from counterfoil.jobs import all_jobs, get_job_description
from counterfoil.operators.dedup import (
    LEDGER_KEYS_PER_SUPPLIER,
    PORTAL_KEYS_PER_SUPPLIER,
)
from counterfoil.operators.detail import MatchOptions
from counterfoil.plans.run import ReconciliationRun, StepFailedError, reconcile_folders
from counterfoil.session import build_session
from counterfoil.sinks.reports import FORMATS
from counterfoil.storage.scratch import scratch_scope
from counterfoil.storage.tables import Warehouse


def _reconcile(arguments: argparse.Namespace) -> str:
    dedup_keys = (
        (LEDGER_KEYS_PER_SUPPLIER, PORTAL_KEYS_PER_SUPPLIER)
        if arguments.per_supplier
        else ()
    )
    warehouse = Warehouse(build_session(), arguments.out_dir)
    run = ReconciliationRun(
        warehouse,
        MatchOptions(*dedup_keys, rules=arguments.rules),
        strict=arguments.strict,
    )
    if arguments.resume:
        run = replace(run, run_id=arguments.resume)
    return reconcile_folders(
        arguments.portal_dir, arguments.ledger_dir, run, arguments.format
    )


@scratch_scope()
def _run_job(arguments: argparse.Namespace) -> str:
    spark = build_session()
    job = all_jobs()[arguments.command]
    _, *param_names = inspect.signature(job).parameters
    result = job(spark, **{name: getattr(arguments, name) for name in param_names})
    result_dir = Warehouse(spark, arguments.out_dir).new_folder(
        f"results/{arguments.command}"
    )
    result.write.parquet(result_dir)
    return result_dir


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI option for each job parameter with a non-None default, typed from its default or annotation."""
    for name, parameter in inspect.signature(job).parameters.items():
        default = parameter.default
        if default is parameter.empty or default is None:
            continue
        if isinstance(default, bool):
            kwargs = {"action": argparse.BooleanOptionalAction}
        elif isinstance(default, tuple):
            kwargs = {"nargs": "+"}
        else:
            kwargs = {
                "type": (
                    type(default).fromisoformat
                    if isinstance(default, date)
                    else parameter.annotation
                )
            }
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            default=default,
            help="default: %(default)s",
            **kwargs,
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a ``reconcile`` subcommand and one subcommand per job."""
    parser = argparse.ArgumentParser(prog="counterfoil", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    run_parser = subparsers.add_parser(
        "reconcile", help=get_job_description(reconcile_folders)
    )
    run_parser.add_argument("portal_dir", help="folder of the portal's CSV exports")
    run_parser.add_argument("ledger_dir", help="folder of the ledger's workbooks")
    run_parser.add_argument(
        "out_dir", help="folder for the tables and the published reports"
    )
    run_parser.add_argument(
        "--format", choices=FORMATS, default="csv", help="format of the reports"
    )
    run_parser.add_argument(
        "--per-supplier",
        action="store_true",
        help="keep invoices whose number two suppliers share",
    )
    run_parser.add_argument(
        "--rules",
        nargs="+",
        choices=ALL_RULES,
        default=ALL_RULES,
        help="number rules to match by",
    )
    run_parser.add_argument(
        "--strict", action="store_true", help="fail on an unreadable date or amount"
    )
    run_parser.add_argument(
        "--resume",
        metavar="RUN_ID",
        help="finish a run that stopped, given the same arguments",
    )
    run_parser.set_defaults(handler=_reconcile)

    for name, job in all_jobs().items():
        job_parser = subparsers.add_parser(
            name, help=get_job_description(job), description=inspect.getdoc(job)
        )
        job_parser.add_argument("data_dir", help="folder of the input tables")
        job_parser.add_argument(
            "out_dir", help="folder for the result and for whatever else the job stores"
        )
        _add_job_options(job_parser, job)
        job_parser.set_defaults(handler=_run_job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print its output directory."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        print(arguments.handler(arguments))
    except StepFailedError as exc:
        print(exc, file=sys.stderr)
        return 1
    return 0
