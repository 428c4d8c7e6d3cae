"""Command-line interface with one subcommand per job and options generated from each job's signature."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridloom.jobs import (
    edits,
    exports,
    heatmaps,
    intake,
    ledger,
    maintenance,
    passes,
    reports,
    results,
)
from gridloom.models import failures, run_time, textures
from gridloom.operators.records import Routes
from gridloom.plans.catalog import all_queries
from gridloom.session import build_session
from gridloom.sources.stored import overwrite_table
from gridloom.streaming import gateway, grids, routing, runs

# argparse settings by parameter annotation. All other types are parsed as strings.
OPTION_TYPES = {
    int: {"type": int},
    float: {"type": float},
    datetime: {"type": datetime.fromisoformat},
    Sequence[int]: {"type": int, "nargs": "*"},
    Routes: {"type": json.loads},
}


def query(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query on a data directory and write the result if an output path is given."""
    result = all_queries()[name](spark, data)
    return overwrite_table(result, output) if output else result


JOBS = (
    query,
    intake.route_requests,
    ledger.update_ledger,
    results.load_engine_results,
    results.load_sweep_output,
    reports.write_timing_report,
    reports.write_client_sketches,
    reports.write_region_nesting,
    passes.run_sparse_pass,
    passes.run_dense_pass,
    passes.report_dense_pass,
    passes.repeat_rule,
    edits.apply_edits,
    edits.write_edit_history,
    edits.read_boards_as_of,
    edits.read_board_changes,
    heatmaps.update_heatmap,
    exports.export_dense_rows,
    exports.export_stretches,
    exports.export_tiles,
    exports.export_window_text,
    exports.export_dense_text,
    routing.route_arriving_requests,
    grids.follow_heatmap,
    grids.follow_cell_state,
    grids.follow_isolated_cells,
    gateway.follow_request_rates,
    gateway.follow_reply_timeouts,
    gateway.follow_client_sessions,
    gateway.follow_responses,
    runs.follow_run_progress,
    run_time.train_run_time_model,
    failures.train_failure_model,
    textures.train_kind_model,
    textures.cluster_textures,
    maintenance.show_table,
    maintenance.compact_table,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gridloom", description="Run a query, batch job, stream or model."
    )
    parser.add_argument(
        "--master",
        help="the Spark master; by default the one given to spark-submit, else local",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        help="how many rows of the result to print (default: 20)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in JOBS:
        description = inspect.getdoc(job)
        name, summary = job.__name__.replace("_", "-"), description.splitlines()[0]
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(subparser, job)
    query_help = (
        f"  {name}\n      {inspect.getdoc(query_fn)}"
        for name, query_fn in all_queries().items()
    )
    subparsers.choices["query"].epilog = "\n".join(["queries:", *query_help])
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job to completion and print a sample of its result."""
    job_kwargs = {
        param.name: getattr(args, param.name) for param in _get_job_parameters(args.job)
    }
    result = args.job(spark, **job_kwargs)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif not isinstance(result, DataFrame):
        print(*result, sep="\n")
    elif args.show:
        result.show(args.show)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    run(build_session(args.master), args)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading Spark session."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    subparser.set_defaults(job=job)
    for param in _get_job_parameters(job):
        option_kwargs = dict(OPTION_TYPES.get(param.annotation, {}))
        if job is query and param.name == "name":
            option_kwargs.update(
                choices=sorted(all_queries()),
                metavar="NAME",
                help="one of the queries below",
            )
        if param.default is param.empty:
            option_kwargs.update(required=True)
        else:
            option_kwargs.update(default=param.default, help="default: %(default)s")
        subparser.add_argument(f"--{param.name.replace('_', '-')}", **option_kwargs)
