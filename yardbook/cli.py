"""Command-line interface: ``python -m yardbook <job> --option ...``.

Each job's options are generated from its function signature, and its help text from its docstring.
"""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from yardbook.jobs import acquisition, dashboard, ingest, maintenance, sweep
from yardbook.operators.selection import LABEL_LISTS, WINDOWS, Selection
from yardbook.operators.summary import display_summary
from yardbook.plans.registry import discover_queries
from yardbook.session import cluster_session, local_session
from yardbook.sources.editions import publish
from yardbook.streaming.follow import follow
from yardbook.streaming.reports import watch_reports


def run_query(
    spark: SparkSession, name: str, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run a registered query on a data directory, and publish the result if ``out`` is given."""
    result_df = discover_queries()[name](spark, data_dir)
    return publish(result_df, out) if out else result_df


JOBS: dict[str, Callable] = {
    "start-ledger": acquisition.start_ledger,
    "import-ledger": acquisition.import_ledger,
    "plan": acquisition.plan_downloads,
    "record": acquisition.record_downloads,
    "acquire": acquisition.run_acquisition,
    "triage": ingest.triage_files,
    "ingest": ingest.ingest,
    "sweep": sweep.sweep_folder,
    "load": ingest.load_reports,
    "catch-up": ingest.ingest_by_month,
    "correct": ingest.apply_corrections,
    "watch": watch_reports,
    "follow": follow,
    "refresh-summary": ingest.refresh_summary,
    "refresh-totals": maintenance.refresh_weekly_totals,
    "import-lots": maintenance.import_lots,
    "import-csv": maintenance.import_history_csv,
    "migrate": maintenance.migrate_history,
    "export-csv": maintenance.export_history_csv,
    "split": maintenance.split_by_category,
    "compact": maintenance.compact_history,
    "superseded": maintenance.list_superseded,
    "dashboard": dashboard.run_dashboard,
    "export": dashboard.export_selection,
    "query": run_query,
}


def _add_selection_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--as-of", type=date.fromisoformat, default=date.today())
    parser.add_argument("--window-days", type=int, default=WINDOWS[0])
    for name in LABEL_LISTS.values():
        parser.add_argument(
            f"--{name.replace('_', '-')}", nargs="+", default=(), metavar="LABEL"
        )


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    annotation = parameter.annotation
    if annotation is Selection:
        _add_selection_arguments(parser)
    elif annotation is bool:
        parser.add_argument(flag, action="store_true")
    elif parameter.name == "name":
        names = list(discover_queries())
        parser.add_argument(
            "name", choices=names, metavar="NAME", help=", ".join(names)
        )
    else:
        parser.add_argument(
            flag,
            type=date.fromisoformat if annotation is date else str,
            nargs="+" if annotation == Sequence[str] else None,
            choices=get_args(annotation) if get_origin(annotation) is Literal else None,
            required=parameter.default is parameter.empty,
            default=parameter.default,
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="yardbook", description="Saleyard price jobs on Spark."
    )
    parser.add_argument(
        "--local", metavar="CORES", help="run on this machine, not by spark-submit"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def _show(result: object) -> None:
    if isinstance(result, dashboard.Dashboard):
        _show(result.export)
    elif isinstance(result, dashboard.Export):
        _show(
            display_summary(result.summary, headings=True)
            .orderBy("position")
            .drop("position")
        )
    elif isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(40, truncate=40)
    elif isinstance(result, list):
        print(*result, sep="\n")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    cores = options.pop("local")
    if "as_of" in options:
        filters = {
            field.name: options.pop(field.name)
            for field in dataclasses.fields(Selection)
        }
        options["selection"] = Selection(**filters)
    _show(job(local_session(cores) if cores else cluster_session(), **options))
