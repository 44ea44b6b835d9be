"""Command-line interface. Each job is a subcommand whose options are generated from the job's parameters."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import is_dataclass
from typing import Any, Literal, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from driftline.jobs import dashboard, detect, flow, ingest, learn, live, upkeep
from driftline.plans.catalog import QUERIES
from driftline.session import build_session
from driftline.storage.snapshots import publish_table
from driftline.streaming.runner import RunningJob


def query(spark: SparkSession, name: str, data: str) -> DataFrame:
    """Run a named query on a data directory. Use the ``queries`` command to list the available queries."""
    if name not in QUERIES:
        raise ValueError(f"no query is named {name!r}")
    return QUERIES[name](spark, data)


JOBS = (
    ingest.acquire_bars,
    ingest.check_exports,
    ingest.prepare_feed,
    ingest.extend_feed,
    ingest.adjust_history,
    ingest.export_bars,
    ingest.validate_bars,
    ingest.load_history,
    ingest.merge_exports,
    detect.detect_history,
    detect.detect_by_profile,
    detect.sweep_profiles,
    detect.store_punctual_windows,
    detect.backfill_late_windows,
    detect.exports_to_suggestions,
    flow.trades_to_dashboard,
    live.ingest_feed,
    live.watch_combined,
    live.watch_by_symbol,
    live.watch,
    live.track_series_ewma,
    live.track_trend_changes,
    live.score_feed,
    live.keep_suggestions,
    live.land_ticks,
    live.keep_windows,
    live.ticks_to_indicators,
    live.send_alerts,
    live.report_silences,
    live.report_ticks_outside_bar,
    dashboard.chart,
    dashboard.compare_ewmas,
    dashboard.suggest,
    dashboard.suggest_from_recent,
    dashboard.check_results,
    dashboard.compact_results,
    learn.learn_moves,
    learn.calibrate_thresholds,
    learn.train_classifier,
    learn.classify_bars,
    learn.rank_shapes,
    upkeep.list_expired,
    query,
)

# Help text for shared options. Job-specific options are documented in each job's docstring.
OPTION_HELP = {
    "bars": "Parquet table of delivered one-minute bars",
    "ticks": "Parquet table of trades",
    "watchlist": "Parquet table of the followed symbols",
    "profiles": "Parquet table of detector profiles",
    "verdicts": "Parquet table of the analysts' verdicts",
    "actions": "Parquet table of splits and dividends",
    "exports": "folder of raw exports",
    "feed": "folder of bar files",
    "results": "folder of nine-field result files",
    "source": "folder in which the bars arrive",
    "output": "folder to write to",
    "quarantine": "folder for what cannot be used",
    "checkpoint": "folder from which the stream resumes",
    "length": "how long a window lasts",
    "slide": "time from one window's start to the next",
    "delay": "how long a stream waits for late rows",
    "alpha": "EWMA weight of the newest value",
    "threshold": "z-score beyond which a window is flagged",
    "k": "deviations from the mean to each band",
    "min_periods": "fewest values for a window to be reported",
    "once": "process what has arrived and stop",
    "max_files": "most files per micro-batch",
    "max_file_age": "pass over files this much older than the newest; by default none is",
    "kept_versions": "how many of the table's latest versions stay readable",
    "partitions": "tasks that share the stream's state",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.job is None:
        for name, query_func in QUERIES.items():
            print(f"{name}: {_get_help_summary(query_func)}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        job_kwargs = _build_call_kwargs(args.job, args)
        result = args.job(
            build_session(f"driftline {args.command}", args.master), **job_kwargs
        )
    except ValueError as error:
        parser.error(str(error))

    if isinstance(result, RunningJob):
        result.wait()
        result = result.read() if result.read else None
    if result is not None and args.save:
        result = publish_table(result, args.save)
    if result is not None and args.show:
        result.show(args.show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "driftline", description="Drift and anomaly detection on price series."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("queries", help="List the named queries.").set_defaults(
        job=None
    )
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=_get_help_summary(job),
            description=job.__doc__,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="also store the returned rows there as Parquet",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows to print (default: 20)",
        )
    return parser


def _get_help_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")


def _iter_parameters(func: Callable) -> Iterator[tuple[str, Any, Any]]:
    """Yield the name, type and default of each parameter of a job or settings class, excluding the SparkSession."""
    type_hints = get_type_hints(func)
    for name, parameter in inspect.signature(func).parameters.items():
        if type_hints[name] is not SparkSession:
            yield name, type_hints[name], parameter.default


def _add_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    for name, param_type, default in _iter_parameters(func):
        flag = "--" + name.replace("_", "-")
        help_text = OPTION_HELP.get(name, "")
        if is_dataclass(param_type):
            _add_options(parser, param_type)
        elif default is inspect.Parameter.empty:
            parser.add_argument(
                flag, required=True, help=help_text, **_get_argparse_kwargs(param_type)
            )
        else:
            help_with_default = (
                f"{help_text} (default: {default})" if default else help_text
            )
            parser.add_argument(
                flag,
                default=default,
                help=help_with_default,
                **_get_argparse_kwargs(param_type),
            )


def _get_argparse_kwargs(param_type: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for parsing a value of the given type."""
    if param_type is bool:
        return {"action": "store_true"}
    if get_origin(param_type) is Literal:
        return {"choices": get_args(param_type)}
    if get_origin(param_type) is Sequence:
        return {"nargs": "+", "type": get_args(param_type)[0]}
    return {"type": get_args(param_type)[0] if get_args(param_type) else param_type}


def _build_call_kwargs(func: Callable, args: argparse.Namespace) -> dict[str, Any]:
    return {
        name: (
            param_type(**_build_call_kwargs(param_type, args))
            if is_dataclass(param_type)
            else getattr(args, name)
        )
        for name, param_type, _ in _iter_parameters(func)
    }
