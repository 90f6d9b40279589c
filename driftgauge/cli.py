"""The command line: run the depth job, train and score apart, land CSV files, or run a report."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from driftgauge import plans
from driftgauge.config import (
    AUTUMN_2024_DEPTHS,
    BASIC,
    DEFAULT_FOREST,
    DEFAULT_SETTINGS,
    DEFAULT_TIMEZONE,
    EXTENDED,
    ForestSettings,
    InputSettings,
)
from driftgauge.errors import InputError
from driftgauge.jobs.saved_model import score_unlabelled, train_model
from driftgauge.jobs.snow_depth import OutputPaths, run_depth_job
from driftgauge.session import build_session
from driftgauge.sources import tables
from driftgauge.sources.csv_files import read_csv_inputs
from driftgauge.sources.inputs import Inputs
from driftgauge.storage.sinks import overwrite_table

log = logging.getLogger("driftgauge")

PRESETS = {preset.name: preset for preset in (BASIC, EXTENDED)}


def get_report_builders() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in `plans` that take a `data_dir` and return a DataFrame, keyed by name."""
    builders = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, func in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            signature = inspect.signature(func)
            is_builder = (
                "data_dir" in signature.parameters
                and signature.return_annotation is DataFrame
            )
            if is_builder and not name.startswith("_"):
                builders[name] = func
    return builders


def _resolve_settings(spark: SparkSession, args: argparse.Namespace) -> InputSettings:
    """Apply command-line overrides to the settings stored with the tables, or to the defaults."""

    def apply_overrides[T](settings: T, **options) -> T:
        overrides = {
            name: value for name, value in options.items() if value is not None
        }
        return replace(
            settings,
            **{
                name: tuple(v) if isinstance(v, list) else v
                for name, v in overrides.items()
            },
        )

    base_settings = (
        tables.read_settings(spark, args.tables) if args.tables else DEFAULT_SETTINGS
    )
    time_options = {
        "patterns": args.time_format,
        "short_years": args.short_years,
        "day_first_over_12": args.day_first,
    }
    return apply_overrides(
        base_settings,
        zone=args.zone,
        sheet_layout=apply_overrides(
            base_settings.sheet_layout,
            key_column=args.key_column,
            actual_columns=args.actual_columns,
        ),
        time_formats=apply_overrides(base_settings.time_formats, **time_options),
    )


def _load_inputs(
    spark: SparkSession, args: argparse.Namespace, labelled_only: bool = False
) -> Inputs:
    settings = _resolve_settings(spark, args)
    if args.tables:
        return tables.read_inputs(spark, args.tables, settings)
    if not args.sheet:
        raise InputError("--sensor-folder needs --sheet")
    auxiliary_args = args.auxiliary_file, args.auxiliary_depths
    return read_csv_inputs(
        spark, args.sensor_folder, args.sheet, *auxiliary_args, settings, labelled_only
    )


def _forest(args: argparse.Namespace) -> ForestSettings:
    return ForestSettings(args.trees, args.max_depth, args.seed, args.max_bins)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    output_paths = OutputPaths.under(args.out, args.max_parts)
    inputs = _load_inputs(spark, args, labelled_only=True)
    run_depth_job(
        inputs,
        output_paths,
        PRESETS[args.preset],
        _forest(args),
        args.folds,
        args.validation,
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    train_model(
        _load_inputs(spark, args, labelled_only=True),
        args.model,
        PRESETS[args.preset],
        _forest(args),
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    score_unlabelled(_load_inputs(spark, args), args.model, args.out, args.max_parts)


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    tables.write_inputs(_load_inputs(spark, args), args.out)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    report_df = get_report_builders()[args.name](spark, args.tables)
    (overwrite_table(report_df, args.out) if args.out else report_df).show(
        truncate=False
    )


def _build_input_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--sensor-folder", help="folder of sensor CSV files")
    source_group.add_argument(
        "--tables", help="folder of landing tables, in place of CSV files"
    )
    parser.add_argument("--sheet", help="headerless CSV of hand-measured depths")
    parser.add_argument("--auxiliary-file", help="sensor CSV of the auxiliary plot")
    parser.add_argument(
        "--auxiliary-depths",
        default=AUTUMN_2024_DEPTHS,
        help="CSV of date and inches at that plot (default: those measured in autumn 2024)",
    )
    settings_group = parser.add_argument_group(
        "settings, which `land` stores with the tables"
    )
    settings_group.add_argument(
        "--zone",
        help=f"time zone whose midnight ends a local day (default: {DEFAULT_TIMEZONE})",
    )
    settings_group.add_argument(
        "--key-column", type=int, help="the sheet's column of site keys, counted from 0"
    )
    settings_group.add_argument(
        "--actual-columns",
        type=int,
        nargs="+",
        help="the sheet's columns of measured depths",
    )
    settings_group.add_argument(
        "--time-format",
        action="append",
        help="a further spelling, such as 'M/d/yyyy h:mm a'",
    )
    bool_action = argparse.BooleanOptionalAction
    settings_group.add_argument(
        "--short-years",
        action=bool_action,
        help="whether 1/5/25 is a date (default: it is)",
    )
    settings_group.add_argument(
        "--day-first",
        action=bool_action,
        help="whether 13/5/2025 is a date (default: it is not)",
    )
    return parser


def _build_preset_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("--preset", choices=PRESETS, default=EXTENDED.name)
    return parser


def _build_forest_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("--trees", type=int, default=DEFAULT_FOREST.n_trees)
    parser.add_argument("--max-depth", type=int, default=DEFAULT_FOREST.max_depth)
    parser.add_argument("--seed", type=int, default=DEFAULT_FOREST.seed)
    parser.add_argument("--max-bins", type=int, default=DEFAULT_FOREST.max_bins)
    return parser


def _build_csv_output_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument(
        "--max-parts", type=int, help="CSV parts per output; 1 for a single file"
    )
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the top-level argument parser. Each subcommand sets `action` to its handler."""
    parser = argparse.ArgumentParser(prog="driftgauge", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, help_text: str, *parents: argparse.ArgumentParser
    ):
        subparser = subparsers.add_parser(name, help=help_text, parents=parents)
        subparser.set_defaults(action=handler)
        return subparser

    input_parser = _build_input_parser()
    preset_parser = _build_preset_parser()
    forest_parser = _build_forest_parser()
    output_parser = _build_csv_output_parser()

    run_parser = add_command(
        "run",
        _run,
        "train, validate and predict",
        input_parser,
        preset_parser,
        forest_parser,
        output_parser,
    )
    run_parser.add_argument(
        "--folds", type=int, help="validate in folds rather than leave-one-out"
    )
    run_parser.add_argument("--no-validation", dest="validation", action="store_false")

    train_parser = add_command(
        "train",
        _train,
        "train a model and save it",
        input_parser,
        preset_parser,
        forest_parser,
    )
    train_parser.add_argument(
        "--model", required=True, help="folder to save the model in"
    )

    score_parser = add_command(
        "score", _score, "predict the files without labels", input_parser, output_parser
    )
    score_parser.add_argument("--model", required=True, help="folder of a saved model")

    land_parser = add_command(
        "land", _land, "turn CSV files into landing tables", input_parser
    )
    land_parser.add_argument("--out", required=True, help="folder for the new tables")

    report_parser = add_command("report", _report, "run one plan over landing tables")
    report_parser.add_argument(
        "name",
        choices=sorted(get_report_builders()),
        metavar="NAME",
        help="%(choices)s",
    )
    report_parser.add_argument(
        "--tables", required=True, help="folder of landing tables"
    )
    report_parser.add_argument("--out", help="Parquet table to replace with the result")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return the exit code: 0 on success, 1 on an `InputError`."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.action(build_session("driftgauge"), args)
    except InputError as error:
        log.error("%s", error)
        return 1
    return 0
