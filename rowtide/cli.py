"""Command-line interface: ``python -m rowtide <command>``."""

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rowtide import plans
from rowtide.exports.archive import export_archive
from rowtide.exports.loading import load_exports
from rowtide.exports.options import ExportOptions
from rowtide.exports.outputs import EXPORT, ExportRoot
from rowtide.exports.ranges import resolve_source_ranges
from rowtide.exports.staged import export_staged
from rowtide.exports.writing import summarize
from rowtide.session import build_session
from rowtide.sources import staged
from rowtide.sources.archive import list_log_files
from rowtide.sources.catalog import build_catalog
from rowtide.streaming.archive import ArchiveExport
from rowtide.streaming.feed import FeedExport
from rowtide.streaming.runner import RunLimits

_NON_JOB_MODULES = ("inputs", "sql")
_OPTION_HELP = {
    "start": "FILE[:POSITION] at which to begin",
    "stop": "FILE[:POSITION] before which to end",
    "gtid_set": "executed transactions to skip; takes the place of --start",
    "include_event_types": "comma-separated type names, such as WriteRows,ExtWriteRows",
    "excluded_dbs": "comma-separated databases",
    "excluded_objects": "comma-separated db.table or *.table",
    "wrapped_values": 'render values in the wrapped form, such as "Float(1.5)"',
}


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the jobs defined in ``rowtide.plans``, keyed by ``module.function``."""
    module_names = (
        info.name
        for info in pkgutil.iter_modules(plans.__path__)
        if info.name not in _NON_JOB_MODULES
    )
    modules = (
        importlib.import_module(f"{plans.__name__}.{name}") for name in module_names
    )
    return {
        f"{module.__name__.rpartition('.')[2]}.{name}": job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(levelname)s %(message)s")
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        descriptions = {
            name: inspect.getdoc(job).splitlines()[0]
            for name, job in discover_jobs().items()
        }
        print(
            "\n".join(
                f"{name:36} {description}" for name, description in descriptions.items()
            )
        )
    elif args.command == "run":
        _run(discover_jobs()[args.job], args.input, args.output)
    elif args.command == "load-exports":
        loaded = load_exports(_get_or_create_session(), args.input, args.output)
        print(
            f"{loaded.changes().count()} events loaded, {loaded.quarantine().count()} folders quarantined"
        )
    else:
        try:
            options = ExportOptions(
                **{name: getattr(args, name) for name in _OPTION_HELP}
            )
        except ValueError as error:
            parser.error(str(error))
        _print_summary(_run_export(_get_or_create_session(), args, options))


def _run(job: Callable[..., DataFrame], data_dir: str, output_dir: str) -> None:
    job_kwargs = (
        {"output": f"{output_dir}/written"}
        if "output" in inspect.signature(job).parameters
        else {}
    )
    job(_get_or_create_session(), data_dir, **job_kwargs).write.parquet(
        f"{output_dir}/result"
    )


def _print_summary(root: ExportRoot) -> None:
    for export in summarize(root).orderBy(*EXPORT).toLocalIterator():
        partition_path = (
            f"source_id={export.source_id}/export_folder={export.export_folder}"
        )
        print(f"{partition_path}: {export.event_count} events, {export.row_count} rows")


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _run_export(
    spark: SparkSession, args: argparse.Namespace, options: ExportOptions
) -> ExportRoot:
    catalog = build_catalog(spark.read.parquet(args.catalog))
    ranges = _ranges(spark, args)
    input_dir, output_dir = args.input, args.output
    if args.command == "export-archive":
        return export_archive(
            spark,
            input_dir,
            catalog,
            output_dir,
            options,
            resume=args.resume,
            ranges=ranges,
        )
    if args.command == "export-staged":
        return export_staged(
            *staged.read_all_deliveries(spark, input_dir),
            catalog,
            output_dir,
            options,
            ranges,
        )
    job_class = ArchiveExport if args.command == "follow-archive" else FeedExport
    job = job_class(spark, output_dir, catalog, options, ranges)
    job.run(
        input_dir, RunLimits(args.max_seconds, not args.catch_up, args.bytes_per_batch)
    )
    return job.exports


def _ranges(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    if not args.per_source:
        return None
    files_df = (
        list_log_files(spark, args.input) if args.command.endswith("archive") else None
    )
    return resolve_source_ranges(
        spark.read.csv(args.per_source, header=True, multiLine=True), files_df
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rowtide", description="Change-data-capture jobs for MySQL binary logs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the ready-made jobs")
    run_parser = subparsers.add_parser(
        "run", help="run a ready-made job and write its result as Parquet"
    )
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument("--input", required=True, help="folder of capture tables")
    run_parser.add_argument(
        "--output",
        required=True,
        help="new folder: gets result/ and, if the job writes, written/",
    )
    load_parser = subparsers.add_parser(
        "load-exports", help="load the folders of many exports into one change table"
    )
    load_parser.add_argument("--input", required=True, help="folder of exports")
    load_parser.add_argument(
        "--output", required=True, help="folder for the change table and schema history"
    )

    export_commands = {
        "export-archive": "export the log files under INPUT/<source_id>/",
        "export-staged": "export the staged tables in INPUT",
        "follow-archive": "export log files as they arrive under INPUT/<source_id>/",
        "follow-feed": "export replica packets as they arrive in INPUT/feed_packets.parquet/",
    }
    for name, description in export_commands.items():
        command = subparsers.add_parser(name, help=description, description=description)
        command.add_argument("--input", required=True)
        command.add_argument(
            "--catalog", required=True, help="Parquet table of the column catalog"
        )
        command.add_argument("--output", required=True, help="folder for the exports")
        command.add_argument(
            "--per-source",
            help="CSV of source_id and its own start (may be 'now'), stop or gtid_set",
        )
        for option in dataclasses.fields(ExportOptions):
            kwargs = (
                {"action": "store_true"}
                if option.type is bool
                else {"default": option.default}
            )
            command.add_argument(
                f"--{option.name.replace('_', '-')}",
                help=_OPTION_HELP[option.name],
                **kwargs,
            )
        if name == "export-archive":
            command.add_argument(
                "--resume",
                action="store_true",
                help="start where the exports in OUTPUT end",
            )
        if name.startswith("follow"):
            command.add_argument(
                "--max-seconds",
                type=float,
                default=RunLimits.max_seconds,
                help="0 for no limit",
            )
            command.add_argument(
                "--catch-up",
                action="store_true",
                help="end as soon as the input at hand is done",
            )
            command.add_argument(
                "--bytes-per-batch",
                type=int,
                default=RunLimits.bytes_per_batch,
                help="0 for all",
            )
    return parser
