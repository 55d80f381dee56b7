"""CLI for running the weekly forecast, a data load or a single job. Cluster settings come from the Spark config."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from cartcast.jobs.listing import get_all_jobs
from cartcast.models.settings import PRODUCTION, QUICK, BoostingSettings
from cartcast.periods import Cutoff
from cartcast.plans.datasets import FORECAST_INPUTS
from cartcast.plans.forecast import forecast_global, forecast_per_category
from cartcast.sources.deliveries import load_files
from cartcast.sources.exports import overwrite_parquet
from cartcast.sources.tables import FORMATS, ShopTables
from cartcast.storage.blocks import BlockStore
from cartcast.storage.files import FileSystemClient

PRESETS = {"production": PRODUCTION, "quick": QUICK}
WINDOW_LENGTH_OPTIONS = ("feature_days", "candidate_days", "label_days")


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cartcast").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cartcast", description="Purchase forecasting for an online shop."
    )
    subparsers = parser.add_subparsers(required=True)

    forecast_parser = subparsers.add_parser(
        "forecast",
        help="go from the four input tables to the score and selection files",
    )
    forecast_parser.set_defaults(command=_run_forecast_command)
    for table in FORECAST_INPUTS:
        forecast_parser.add_argument(
            f"--{table}", required=True, help=f"file or folder with the {table}"
        )
    forecast_parser.add_argument(
        "--format", choices=FORMATS, default="parquet", help="format of the inputs"
    )
    forecast_parser.add_argument(
        "--output", required=True, help="folder for scores, selection and report"
    )
    forecast_parser.add_argument(
        "--store",
        help="folder for blocks and models; by default under spark.checkpoint.dir",
    )
    forecast_parser.add_argument(
        "--per-category", action="store_true", help="fit one model per category"
    )
    _add_forecast_options(forecast_parser, dates_required=True)

    load_parser = subparsers.add_parser(
        "load",
        help="load delivered CSV files of any layout, and set faulty lines aside",
    )
    load_parser.set_defaults(command=_run_load_command)
    load_parser.add_argument("feed", choices=FORECAST_INPUTS)
    load_parser.add_argument("--files", required=True, help="file, folder or glob")
    load_parser.add_argument(
        "--output",
        required=True,
        help="folder for the typed table and the rejected lines",
    )

    run_parser = subparsers.add_parser(
        "run", help="run one job over a folder of Parquet tables"
    )
    run_parser.set_defaults(command=_run_job_command)
    run_parser.add_argument("job", choices=get_all_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="folder that holds <table>.parquet"
    )
    run_parser.add_argument(
        "--output",
        help="folder for what the job writes, or else for its result; without it, show rows",
    )
    run_parser.add_argument(
        "--grid",
        type=json.loads,
        help='settings to search, as in {"max_depth": [5, 7]}',
    )
    run_parser.add_argument(
        "--distinct-truth",
        action="store_true",
        default=None,
        help="count a repeated purchase once",
    )
    _add_forecast_options(run_parser, dates_required=False)

    subparsers.add_parser("list", help="list the jobs").set_defaults(
        command=_run_list_command
    )
    return parser


def _add_forecast_options(
    parser: argparse.ArgumentParser, dates_required: bool
) -> None:
    window_group = parser.add_argument_group("windows")
    date_kwargs = {"type": date.fromisoformat, "required": dates_required}
    window_group.add_argument(
        "--cutoff",
        dest="day",
        help="first day of the window to forecast",
        **date_kwargs,
    )
    window_group.add_argument(
        "--history-start", help="first day of the conversion ratios", **date_kwargs
    )
    for name in WINDOW_LENGTH_OPTIONS:
        window_group.add_argument(
            _to_cli_flag(name), type=int, help=f"by default {getattr(Cutoff, name)}"
        )

    model_group = parser.add_argument_group("model")
    model_group.add_argument(
        "--settings",
        help="production (the default), quick, or the report.json of a search or fit",
    )
    for name, value in asdict(PRODUCTION).items():
        model_group.add_argument(
            _to_cli_flag(name),
            type=type(value),
            help=f"overrides the settings; in production {value}",
        )
    model_group.add_argument(
        "--selection-size",
        type=int,
        help="how many triples a forecast per category selects",
    )


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _get_provided_options(options: argparse.Namespace, *names: str) -> dict[str, Any]:
    return {
        name: getattr(options, name)
        for name in names
        if getattr(options, name) is not None
    }


def _get_spark_session() -> SparkSession:
    builder = SparkSession.builder.appName("cartcast").config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", True
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


def _build_boosting_settings(options: argparse.Namespace) -> BoostingSettings:
    preset_or_path = options.settings or "production"
    base_settings = PRESETS.get(preset_or_path) or BoostingSettings(
        **FileSystemClient(_get_spark_session()).read_json(preset_or_path)["settings"]
    )
    return replace(
        base_settings, **_get_provided_options(options, *asdict(base_settings))
    )


def _run_forecast_command(options: argparse.Namespace) -> None:
    selection_kwargs = _get_provided_options(options, "selection_size")
    if selection_kwargs and not options.per_category:
        raise SystemExit(
            "--selection-size needs --per-category; one model selects by a tuned threshold"
        )
    spark = _get_spark_session()
    tables = ShopTables(
        spark,
        {table: getattr(options, table) for table in FORECAST_INPUTS},
        options.format,
    )
    forecast_fn = forecast_per_category if options.per_category else forecast_global
    cutoff = Cutoff(
        **_get_provided_options(options, "day", "history_start", *WINDOW_LENGTH_OPTIONS)
    )
    result = forecast_fn(
        tables,
        cutoff,
        options.output,
        _build_boosting_settings(options),
        BlockStore(spark, options.store),
        **selection_kwargs,
    )
    print(json.dumps(result.report, indent=2, default=str))


def _run_load_command(options: argparse.Namespace) -> None:
    result = load_files(
        _get_spark_session(), options.files, options.feed, options.output
    )
    print(
        json.dumps(
            {"accepted": result.accepted.count(), "rejected": result.rejected.count()}
        )
    )


def _run_job_command(options: argparse.Namespace) -> None:
    job = get_all_jobs()[options.job]
    job_params = inspect.signature(job).parameters
    job_kwargs = _get_provided_options(
        options, "selection_size", "grid", "distinct_truth"
    )
    if window_overrides := _get_provided_options(
        options, "day", "history_start", *WINDOW_LENGTH_OPTIONS
    ):
        job_kwargs["cutoff"] = (
            replace(job_params["cutoff"].default, **window_overrides)
            if "cutoff" in job_params
            else None
        )
    if _get_provided_options(options, "settings", *asdict(PRODUCTION)):
        job_kwargs["settings"] = _build_boosting_settings(options)
    if unsupported_args := [name for name in job_kwargs if name not in job_params]:
        raise SystemExit(f"{options.job} takes no {unsupported_args[0]}")
    if "output_dir" in job_params:
        job_kwargs["output_dir"] = options.output

    result_df = job(_get_spark_session(), options.data, **job_kwargs)
    if options.output is None:
        result_df.show()
    elif "output_dir" not in job_params:
        overwrite_parquet(result_df, options.output, options.job)


def _run_list_command(_: argparse.Namespace) -> None:
    for name, job in get_all_jobs().items():
        print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
