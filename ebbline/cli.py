"""The command line: run, resume or preview retention, or run a ready-made job."""

import argparse
import math
import pkgutil
import sys
import time
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from ebbline.errors import RetentionError
from ebbline.model import FAILED, RUNNING
from ebbline.plans.compaction import compact
from ebbline.plans.dry_run import dry_run, preflight, make_warehouse_opener
from ebbline.plans.hooks import Hooks
from ebbline.plans.policy_store import PolicyStore
from ebbline.plans.runner import RetentionRun
from ebbline.queries import all_jobs
from ebbline.session import build_session
from ebbline.sources.warehouse import Warehouse

EXIT_REJECTED = 1
EXIT_POLICY_FAILED = 3
EXIT_INCOMPLETE = 4

_MAX_ROWS_SHOWN = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    try:
        return args.command(build_session(dict(args.conf)), args)
    except RetentionError as error:
        print(error, file=sys.stderr)
        return EXIT_REJECTED


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, metavar: str, help_text: str
) -> None:
    parser.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar=metavar,
        help=help_text,
    )


def _build_parser() -> argparse.ArgumentParser:
    session_options = argparse.ArgumentParser(add_help=False)
    _add_key_value_option(session_options, "--conf", "KEY=VALUE", "a Spark setting")
    session_options.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )

    store_options = argparse.ArgumentParser(add_help=False, parents=[session_options])
    store_options.add_argument(
        "--database", required=True, help="the database with the policy table"
    )
    store_options.add_argument(
        "--location", help="where to create that database if it is missing"
    )
    _add_key_value_option(
        store_options,
        "--namespace",
        "CATALOG.SCHEMA=DATABASE",
        "where a namespace's tables are",
    )
    store_options.add_argument(
        "--any-namespace",
        action="store_true",
        help="all other namespaces mean --database",
    )
    store_options.add_argument(
        "--dispose", metavar="MODULE:FUNCTION", help="what destroys a superseded file"
    )
    _add_key_value_option(
        store_options,
        "--copy",
        "TABLE=PATH",
        "Parquet data to copy in if the table is missing",
    )
    store_options.add_argument(
        "--policies", help="Parquet policies to start with if there are none yet"
    )

    clock_options = argparse.ArgumentParser(add_help=False)
    clock_options.add_argument(
        "--as-of", type=datetime.fromisoformat, help="the clock; by default, now"
    )

    run_options = argparse.ArgumentParser(add_help=False, parents=[store_options])
    run_options.add_argument("name", help="the run's name, new for every run")
    _add_key_value_option(
        run_options, "--hook", "NAME=MODULE:FUNCTION", "a hook that policies may name"
    )
    run_options.add_argument(
        "--allow-sql-hooks", action="store_true", help="run other hooks as SQL"
    )
    run_options.add_argument(
        "--strict-rules", action="store_true", help="fail on unusable rule values"
    )
    run_options.add_argument(
        "--keep-duplicates",
        action="store_true",
        help="let new views show repeated rows",
    )
    run_options.add_argument(
        "--width", type=int, default=RetentionRun.width, help="policies at a time"
    )
    run_options.add_argument(
        "--minutes", type=float, default=math.inf, help="start no policy after this"
    )

    parser = argparse.ArgumentParser(prog="ebbline", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    run_parser = subparsers.add_parser(
        "run", parents=[run_options, clock_options], help="apply all active policies"
    )
    run_parser.set_defaults(command=_cmd_run, resume=False)
    resume_parser = subparsers.add_parser(
        "resume", parents=[run_options], help="finish a stopped run"
    )
    resume_parser.set_defaults(command=_cmd_run, resume=True, as_of=None)
    dry_run_parser = subparsers.add_parser(
        "dry-run",
        parents=[store_options, clock_options],
        help="count the rows that are due",
    )
    dry_run_parser.set_defaults(command=_cmd_dry_run)
    preflight_parser = subparsers.add_parser(
        "preflight", parents=[store_options], help="predict failures from the catalog"
    )
    preflight_parser.set_defaults(command=_cmd_preflight)
    compact_parser = subparsers.add_parser(
        "compact", parents=[store_options], help="merge a table's small files"
    )
    compact_parser.add_argument("table", help="a table of --database")
    compact_parser.add_argument(
        "--target-mib", type=int, default=128, help="the size of the merged files"
    )
    compact_parser.set_defaults(command=_cmd_compact)
    leftovers_parser = subparsers.add_parser(
        "leftovers",
        parents=[store_options],
        help="list the folders that are yours to clear",
    )
    leftovers_parser.set_defaults(command=_cmd_leftovers)
    job_parser = subparsers.add_parser(
        "job", parents=[session_options], help="run a ready-made job on a folder"
    )
    job_parser.add_argument(
        "job", choices=sorted(all_jobs()), metavar="JOB", help="one of: %(choices)s"
    )
    job_parser.add_argument("folder", help="the folder with the Parquet tables")
    job_parser.set_defaults(command=_cmd_job)
    return parser


def _open_store(spark: SparkSession, args: argparse.Namespace) -> PolicyStore:
    if args.location:
        Warehouse.create(spark, args.database, args.location)
    namespaces = {
        tuple(name.split(".", 1)): database for name, database in args.namespace
    }
    dispose = args.dispose and pkgutil.resolve_name(args.dispose)
    store = PolicyStore(
        Warehouse(
            spark,
            args.database,
            namespaces,
            any_namespace=args.any_namespace,
            dispose=dispose,
        )
    )
    if args.copy:
        store.warehouse.load(
            {name: spark.read.parquet(path) for name, path in args.copy}
        )
    if args.policies:
        store.install(spark.read.parquet(args.policies))
    return store


def _write_or_show(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(_MAX_ROWS_SHOWN, truncate=60)


def _cmd_run(spark: SparkSession, args: argparse.Namespace) -> int:
    hooks = Hooks(args.allow_sql_hooks)
    for name, path in args.hook:
        hooks.register(name, pkgutil.resolve_name(path))
    run = RetentionRun(
        _open_store(spark, args),
        args.name,
        hooks,
        width=args.width,
        strict_rules=args.strict_rules,
        distinct_views=not args.keep_duplicates,
        report_clock=None if args.as_of else datetime.now,
    )
    deadline = time.monotonic() + 60 * args.minutes

    def is_past_deadline() -> bool:
        return time.monotonic() >= deadline

    finished = (
        run.resume(is_past_deadline)
        if args.resume
        else run.run(args.as_of or datetime.now(), is_past_deadline)
    )
    final_reports_df = run.reports().filter(col("state") != RUNNING)
    error_col = coalesce("reason", "system_error").alias("error")
    summary_df = final_reports_df.select(
        "run_position", "policy_id", "state", "moved_rows", "purged_rows", error_col
    )
    _write_or_show(summary_df.orderBy("run_position"), args)
    if not finished:
        return EXIT_INCOMPLETE
    return (
        0
        if final_reports_df.filter(col("state") == FAILED).isEmpty()
        else EXIT_POLICY_FAILED
    )


def _cmd_dry_run(spark: SparkSession, args: argparse.Namespace) -> int:
    store = _open_store(spark, args)
    as_of = args.as_of or datetime.now()
    _write_or_show(
        dry_run(store.policies.read(), make_warehouse_opener(store.warehouse), as_of),
        args,
    )
    return 0


def _cmd_preflight(spark: SparkSession, args: argparse.Namespace) -> int:
    _write_or_show(preflight(_open_store(spark, args)), args)
    return 0


def _cmd_compact(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = _open_store(spark, args).warehouse
    _write_or_show(
        compact(warehouse, warehouse.table(args.table), args.target_mib << 20), args
    )
    return 0


def _cmd_leftovers(spark: SparkSession, args: argparse.Namespace) -> int:
    for folder in _open_store(spark, args).warehouse.leftovers():
        print(folder)
    return 0


def _cmd_job(spark: SparkSession, args: argparse.Namespace) -> int:
    _write_or_show(all_jobs()[args.job](spark, args.folder), args)
    return 0
