"""Command-line interface with one subcommand per job, plus ``query`` for reports.

Each subcommand's options and help text are generated from the job's signature and docstring.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import os
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from addrforge import plans, streaming
from addrforge.errors import AddrforgeError
from addrforge.plans import address_base, publishing, syncing, upkeep
from addrforge.plans.cities import backfill, registry, seed
from addrforge.plans.faces import export as face_export
from addrforge.plans.faces import load as face_load
from addrforge.plans.faces import spatial
from addrforge.plans.ledger import reports as ledger_reports
from addrforge.plans.ledger import updates
from addrforge.plans.postal import load as postal_load
from addrforge.plans.postal import publish
from addrforge.plans.postal import reports as postal_reports
from addrforge.plans.service import access, deletion, extracts, quality, restore
from addrforge.plans.streets import load as street_load
from addrforge.plans.streets import names
from addrforge.plans.waves import Pace
from addrforge.session import build_session
from addrforge.sources.jdbc import JdbcTable
from addrforge.sources.scratch import temporary_scratch
from addrforge.sources.warehouse import Warehouse
from addrforge.streaming import audit, feeds
from addrforge.streaming import faces as face_streams
from addrforge.streaming import postal as postal_streams
from addrforge.streaming.journals import Snapshots

JOBS: dict[str, Callable] = {
    "build": address_base.run_address_base,
    "seed": seed.run_seed,
    "dedup-cities": seed.run_city_dedup,
    "repair-cities": seed.run_city_repair,
    "backfill": backfill.run_backfill,
    "backfill-from-list": backfill.run_list_backfill,
    "backfill-until-stable": backfill.run_backfill_until_stable,
    "export-registry": registry.run_registry_export,
    "train-city-matcher": registry.run_matcher_training,
    "load-postal": postal_load.run_postal_load,
    "stage-postal": postal_load.run_postal_staging,
    "triage-postal-rows": postal_reports.run_row_triage,
    "publish-postal": publish.run_publish,
    "publish-base": publishing.run_base_publish,
    "publish-spatial": spatial.run_spatial_publish,
    "sync": syncing.run_sync,
    "import-base": publishing.run_base_import,
    "address-directory": publish.run_directory,
    "load-streets": street_load.run_street_load,
    "merge-streets": names.run_spelling_merge,
    "predict-street-types": names.run_type_prediction,
    "load-faces": face_load.run_face_load,
    "stage-faces": face_load.run_face_staging,
    "export-faces": face_export.run_face_export,
    "register-runs": updates.run_registration,
    "log-steps": updates.run_step_logging,
    "roll-back": updates.run_rollback,
    "fix-environments": updates.run_environment_fix,
    "report-drift": ledger_reports.run_drift_report,
    "audit-schema": quality.run_schema_audit,
    "restore": restore.run_restore,
    "type-table": restore.run_typing,
    "delete-marked": deletion.run_deletion,
    "clear-audit": deletion.run_audit_clearing,
    "export-companies": extracts.run_company_export,
    "seed-roles": access.run_role_seed,
    "stream-postal": postal_streams.run_postal_upserts,
    "stream-quality": postal_streams.run_delivery_quality,
    "stream-faces": face_streams.run_face_watch,
    "stream-audit-counts": audit.run_audit_counts,
    "stream-denials": audit.run_request_tallies,
    "stream-bursts": audit.run_login_bursts,
    "show": upkeep.run_show,
    "compact": upkeep.run_compaction,
}


def _delimiter(text: str) -> str:
    return "\t" if text.lower() in ("tab", "\\t") else text


def _comma_list(text: str) -> list[str]:
    return text.replace(",", " ").split()


def _flag_option(help_text: str) -> dict:
    return {"action": "store_true", "help": help_text}


# Job parameters that map directly to a CLI option of the same name.
_SIMPLE_OPTIONS = {
    "root": {
        "help": "a delivery (folder or .parquet table), or the job's own folder or file"
    },
    "folder": {"help": "the folder to write files to"},
    "table": {"help": "the table to work on"},
    "ufs": {"type": _comma_list, "help": "only these states, separated by commas"},
    "delimiter": {
        "type": _delimiter,
        "help": "one character, 'tab', or 'sniff' by field counts",
    },
    "limit": {"type": int, "help": "only the first files by path, for a trial"},
    "batch_size": {"type": int, "help": "rows per transaction in a database"},
    "max_commits": {
        "type": int,
        "help": "stop after this many commits; run again to go on",
    },
    "every": {
        "help": "keep running and look for input at this interval, such as '5 minutes'"
    },
    "poll_seconds": {
        "type": float,
        "help": "keep running and look for files at this interval",
    },
    "state_partitions": {
        "type": int,
        "help": "parts of the stream's state; fixed at first start",
    },
    "environment": {"help": "an environment of the run ledger"},
    "search": {"help": "only packages whose name contains this, ignoring case"},
    "batch_date": {"help": "only packages of this batch, written DD.MM.YYYY"},
    "stop_after": {"help": "the last stage to run for now"},
    "strict": _flag_option("fail on bad input instead of setting it aside"),
    "dry_run": _flag_option("count the changes and write nothing"),
    "brazilian_states": _flag_option(
        "take Brazil's 27 states instead of reading a state file"
    ),
    "keep_codes": _flag_option("let delivered cities keep their official codes"),
    "repair": _flag_option(
        "move what pointed to a removed duplicate city to its survivor"
    ),
    "skip_parents": _flag_option("do not link districts to their seats"),
    "allow_unknown_city": _flag_option("also load files whose code no city holds"),
    "sniff": _flag_option("tell delimiters from the field counts of many lines"),
    "never_run": _flag_option("leave out failed and rolled-back packages"),
    "with_catalog": _flag_option(
        "also list all roles and permissions with their holders"
    ),
    "collapse_failures": _flag_option("read failed and rolled-back runs as applied"),
}

# Job parameters that take a streaming DataFrame, mapped to the source table name.
_STREAMS = {"rows": "postal_rows", "events": "log_events"}


def find_queries() -> dict[str, Callable]:
    """Discover the public functions that take ``(spark, data_dir)`` and return a DataFrame."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
        if list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
    }


def _add_simple_option(
    parser: argparse.ArgumentParser, name: str, required: bool = False
) -> None:
    flag = "--" + name.replace("_", "-")
    parser.add_argument(
        flag, required=required, default=argparse.SUPPRESS, **_SIMPLE_OPTIONS[name]
    )


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    add = parser.add_argument
    for name, parameter in inspect.signature(job).parameters.items():
        if name in _SIMPLE_OPTIONS:
            _add_simple_option(
                parser, name, required=parameter.default is parameter.empty
            )
        elif name == "warehouse":
            add(
                "--warehouse",
                required=True,
                help="the folder that receives the commits",
            )
            add("--source", help="the tables that a new warehouse starts from")
        elif name == "as_of":
            add(
                "--as-of",
                type=datetime.fromisoformat,
                help="the UTC time to stamp rows with",
            )
        elif name == "pace":
            add("--files-per-commit", type=int, help="commit this many files at a time")
            add("--max-commits", dest="commits", **_SIMPLE_OPTIONS["max_commits"])
        elif name == "snapshots":
            interval_help = "seconds between the snapshots of a running stream"
            add(
                "--snapshot-seconds",
                type=float,
                default=Snapshots.seconds,
                help=interval_help,
            )
            add(
                "--discard-old",
                **_flag_option("remove this run's own files once they are replaced"),
            )
        elif name == "target":
            target_help = "a folder, or a JDBC URL ($JDBC_USER, $JDBC_PASSWORD)"
            add("--to", "--from", required=True, help=target_help)
            add(
                "--jdbc-table",
                default="{table}",
                help="its name there, such as geo.{table}",
            )
        elif name == "migration":
            key_fields = ("PACKAGE", "FILE", "ENVIRONMENT")
            add(
                "--record-as",
                nargs=3,
                metavar=key_fields,
                help="register this run in the ledger",
            )
            add("--notes", help="notes for the run that is registered")
        elif name in _STREAMS:
            add("--inbox", required=True, help="the folder that the input arrives in")
        if name in (*_STREAMS, "files_per_batch"):
            add("--files-per-batch", type=int, default=feeds.FILES_PER_BATCH)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="addrforge", description="Address data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job).replace("``", "")
        job_parser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_job_options(job_parser, job)

    queries = find_queries()
    query_parser = subparsers.add_parser(
        "query", help="Show or save the result of a query."
    )
    query_parser.add_argument(
        "name", choices=sorted(queries), metavar="NAME", help="one of %(choices)s"
    )
    query_parser.add_argument(
        "--data", required=True, help="a data folder or a warehouse"
    )
    query_parser.add_argument(
        "--output", help="save the whole result as Parquet in this new folder"
    )
    query_params = {
        name for func in queries.values() for name in inspect.signature(func).parameters
    }
    for name in sorted(query_params & _SIMPLE_OPTIONS.keys()):
        _add_simple_option(query_parser, name)
    return parser


def _resolve_job_argument(
    spark: SparkSession, name: str, args: argparse.Namespace
) -> object:
    """Build a job argument from the session or CLI options, or return None if not applicable."""
    if name == "spark":
        return spark
    if name == "warehouse":
        return Warehouse(spark, args.source, args.warehouse)
    if name == "as_of":
        return args.as_of or datetime.now(timezone.utc).replace(
            tzinfo=None, microsecond=0
        )
    if name == "migration":
        return args.record_as and updates.Migration(*args.record_as, args.notes)
    if name == "pace":
        return Pace(args.files_per_commit, args.commits)
    if name == "snapshots":
        return Snapshots(args.snapshot_seconds, args.discard_old)
    if name == "target" and args.to.startswith("jdbc:"):
        credentials = {
            key: os.environ.get(f"JDBC_{key.upper()}") for key in ("user", "password")
        }
        return JdbcTable(
            args.to, args.jdbc_table, {k: v for k, v in credentials.items() if v}
        )
    if name == "target":
        return args.to
    if name == "files_per_batch":
        return args.files_per_batch
    if name in _STREAMS:
        return feeds.read_parquet_stream(
            spark, args.inbox, _STREAMS[name], args.files_per_batch
        )
    return None


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0 on success, or 1 if the job raises an ``AddrforgeError``."""
    parser = build_parser()
    args = parser.parse_args(argv)
    is_query = args.command == "query"
    func = find_queries()[args.name] if is_query else JOBS[args.command]
    parameters = inspect.signature(func).parameters
    simple_args = {
        name: value for name, value in vars(args).items() if name in _SIMPLE_OPTIONS
    }
    if unsupported := sorted(simple_args.keys() - parameters.keys()):
        parser.error(f"this query has no use for {', '.join(unsupported)}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("addrforge").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"addrforge {args.command}"
    )
    try:
        with temporary_scratch(spark):
            if is_query:
                result = func(spark, args.data, **simple_args)
            else:
                resolved = {
                    name: _resolve_job_argument(spark, name, args)
                    for name in parameters
                }
                result = func(
                    **simple_args,
                    **{k: v for k, v in resolved.items() if v is not None},
                )
            if is_query and args.output:
                result.write.parquet(args.output)
            elif isinstance(result, DataFrame):
                result.show(truncate=60)
    except AddrforgeError as error:
        print(f"addrforge: {error}", file=sys.stderr)
        return 1
    return 0
