"""Command-line interface with one subcommand per job and options derived from the job's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import SparkSession

from tickframe.ml.boosting import BoostingParams
from tickframe.ml.store import use_model
from tickframe.plans import (
    archive,
    end_to_end,
    inference,
    ingest,
    maintenance,
    publishing,
    recurring,
    side_by_side,
    training,
)
from tickframe.queries.catalog import QUERIES, run_query
from tickframe.runtime import build_session
from tickframe.sources.views import save_view
from tickframe.streaming import features, predictions, quotes
from tickframe.streaming.files import Pace

JOBS: dict[str, Callable] = {
    "quarantine": ingest.quarantine_payloads,
    "backfill": ingest.backfill,
    "refresh": ingest.refresh,
    "logged-refresh": ingest.logged_refresh,
    "replay": ingest.replay_runs,
    "import-features": maintenance.import_features,
    "upsert-batches": maintenance.upsert_batches,
    "append-batches": maintenance.append_batches,
    "catch-up": maintenance.catch_up,
    "fill-holes": maintenance.fill_holes,
    "repair-labels": maintenance.repair_labels,
    "audit": maintenance.audit_features,
    "compact": maintenance.compact_features,
    "import-ticks": recurring.import_ticks,
    "daily-run": recurring.daily_run,
    "save-view": save_view,
    "train": training.train_model,
    "train-view": training.train_from_view,
    "retrain": training.retrain_model,
    "use-model": use_model,
    "evaluate-day": inference.evaluate_day,
    "evaluate-days": inference.evaluate_days,
    "forecast": inference.publish_forecast,
    "publish-models": side_by_side.publish_models,
    "publish-predictions": publishing.publish_predictions,
    "publish-metrics": publishing.publish_metrics,
    "import-reports": archive.import_reports,
    "end-to-end": end_to_end.payloads_to_reports,
    "stream-quotes": quotes.stream_quotes,
    "stream-hourly": quotes.stream_hourly,
    "stream-gaps": quotes.stream_gaps,
    "stream-truth": quotes.stream_truth,
    "stream-features": features.stream_features,
    "stream-new-features": features.stream_new_features,
    "stream-scores": predictions.stream_scores,
    "stream-metrics": predictions.stream_metrics,
    "query": run_query,
}


def _parse_comma_list(text: str) -> list[str]:
    return text.split(",")


def _parse_model_list(text: str) -> list[tuple[str, int]]:
    return [
        (name, int(version))
        for name, _, version in (
            model.rpartition(":") for model in _parse_comma_list(text)
        )
    ]


# Type converter and help text for each job parameter.
_ARGUMENTS = {
    "source": (str, "Parquet file or folder to read"),
    "table_path": (str, "the table that the job keeps or reads"),
    "model_path": (str, "folder of the saved models"),
    "report_path": (str, "folder of the daily reports"),
    "output_path": (str, "folder for the tables that the job writes"),
    "history_path": (str, "the stored history of ticks"),
    "forecast_path": (str, "the table of all runs' forecasts"),
    "view_path": (str, "folder of the stored training views"),
    "view_name": (str, "the view's name"),
    "view_version": (int, "the view's version"),
    "inputs": (
        _parse_comma_list,
        "the model inputs in order, separated by commas (default: all 33)",
    ),
    "label": (str, "the label column (default: %(default)s)"),
    "archive_path": (str, "folder of old daily reports"),
    "asset": (str, "the asset, if the folder holds only its dates"),
    "log_path": (str, "folder to which the log of each run is added"),
    "findings_path": (str, "new folder for the findings"),
    "quarantine_path": (str, "folder for failed payloads"),
    "rejects_path": (str, "folder for rows that don't fit the table"),
    "checkpoint": (str, "folder in which the stream keeps its progress and state"),
    "data_dir": (str, "folder that holds the input tables"),
    "result_path": (str, "new folder for the result as Parquet"),
    "days_window": (
        int,
        "read the payloads that asked for this many days (default: %(default)s)",
    ),
    "grace_hours": (
        float,
        "how long after its end an hour may still get a tick (default: %(default)s)",
    ),
    "late_hours": (
        int,
        "how many of an asset's newest hourly quotes a tick may still change (default: %(default)s)",
    ),
    "target_bytes": (int, "the size to merge files toward (default: %(default)s)"),
    "cutoff": (
        datetime.fromisoformat,
        "see only the ticks that had landed by this UTC time (default: all)",
    ),
    "model_name": (
        str,
        "the name under which the model is saved (default: %(default)s)",
    ),
    "model_version": (int, "default: the highest"),
    "models": (
        _parse_model_list,
        "NAME:VERSION, separated by commas (default: all that the table can feed)",
    ),
    "name_in_use": (str, "the name to mark as in use (default: the store's)"),
    "day": (
        date.fromisoformat,
        "UTC date (default: two days before the table's latest)",
    ),
    "first_day": (date.fromisoformat, "first UTC date (default: the table's first)"),
    "last_day": (date.fromisoformat, "last UTC date (default: the table's last)"),
    "generated_at": (datetime.fromisoformat, "run time to record (default: now)"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    job = JOBS[command]
    for name, config_cls in (("params", BoostingParams), ("pace", Pace)):
        if name in inspect.signature(job).parameters:
            options[name] = config_cls(
                **{field.name: options.pop(field.name) for field in fields(config_cls)}
            )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickframe").setLevel(logging.INFO)
    job(spark or build_session(f"tickframe {command}"), **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tickframe", description="Market features and direction models on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name,
            help=_summary(job),
            description=inspect.getdoc(job),
            formatter_class=argparse.RawTextHelpFormatter,
        )
        for param in list(inspect.signature(job).parameters.values())[1:]:
            _add_options(subparser, param)
    return parser


def _summary(function: Callable) -> str:
    """Return the first line of the function's docstring, escaped for use as argparse help text."""
    return inspect.getdoc(function).splitlines()[0].replace("%", "%%")


def _add_options(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    if param.name == "params":
        for field in fields(BoostingParams):
            parser.add_argument(
                _flag(field.name),
                type=field.type,
                default=field.default,
                help="default: %(default)s",
            )
    elif param.name == "pace":
        parser.add_argument(
            "--max-files",
            type=int,
            help="most files per batch (default: all that have landed)",
        )
        parser.add_argument(
            "--every",
            help="keep running at an interval such as '5 minutes' (default: run once)",
        )
    elif param.name == "repair":
        parser.add_argument(
            "--repair",
            action="store_true",
            help="mend the table (default: only report)",
        )
    elif param.name == "name":
        query_help = "\n".join(
            f"{name}: {_summary(query)}" for name, query in QUERIES.items()
        )
        parser.add_argument("name", choices=QUERIES, metavar="NAME", help=query_help)
    else:
        arg_type, help_text = _ARGUMENTS[param.name]
        is_required = param.default is param.empty
        default = None if is_required else param.default
        parser.add_argument(
            _flag(param.name),
            type=arg_type,
            required=is_required,
            default=default,
            help=help_text,
        )


def _flag(name: str) -> str:
    return "--" + name.replace("_", "-")
