"""CLI with one subcommand per query, job and stream, exposing its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from surgecast.errors import SurgecastError
from surgecast.jobs import (
    backfill,
    experiments,
    feature_table,
    ingest,
    model_import,
    pull_import,
    series_serving,
    serving,
    trained_routes,
    training,
    watch_outlook,
    weekly_table,
)
from surgecast.models import boosting, mllib
from surgecast.operators.records import Selection
from surgecast.plans import cleaning, evaluation, explanation, features, forecasting
from surgecast.session import get_session
from surgecast.sources.stored import StoredTable
from surgecast.streaming import outlook, records, requests, responses

_MODULES = (
    *(cleaning, features, forecasting, evaluation, explanation),
    *(
        ingest,
        pull_import,
        weekly_table,
        feature_table,
        serving,
        watch_outlook,
        backfill,
    ),
    *(model_import, training, trained_routes, series_serving, experiments),
    *(records, outlook, responses, requests),
)
COMMANDS: dict[str, Callable] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
STREAMS: dict[str, Callable] = {
    "follow_outlook": outlook.OutlookStream.from_tables,
    "follow_dashboard": outlook.DashboardStream.from_tables,
    "follow_clean_weeks": records.CleanWeeksStream,
    "follow_series_state": records.SeriesStateStream,
    "follow_response_weeks": responses.ResponseWeeksStream,
    "follow_source_health": responses.SourceHealthStream,
    "follow_risk_changes": responses.RiskChangeStream.from_tables,
    "follow_requests": requests.RequestStream.from_tables,
}

_TRAINERS_BY_NAME = {"histogram": boosting.fit_models, "mllib": mllib.fit_models}
# Argparse settings by parameter name. Parameters that are not listed keep their defaults.
_OPTIONS = {
    "data_dir": {"help": "folder of the input tables"},
    "landing_dir": {"help": "folder in which files land"},
    "out_dir": {"help": "folder for the tables that the job writes"},
    "model_dir": {"help": "folder of trained models"},
    "model_set": {"help": "name of the model set"},
    "horizon": {"type": int, "help": "weeks ahead"},
    "period": {"type": int, "help": "weeks of history on the chart"},
    "run_year": {"type": int, "help": "year in which open ranges end"},
    "run_date": {
        "type": date.fromisoformat,
        "help": "date with which outputs are stamped",
    },
    "run_dates": {"type": date.fromisoformat, "nargs": "+", "help": "dates to rebuild"},
    "cutoff": {"type": date.fromisoformat, "help": "first day of the pulls to apply"},
    "geocodes": {"type": int, "nargs": "+", "help": "only these places"},
    "diseases": {"nargs": "+", "help": "only these diseases"},
    "weeks": {
        "type": int,
        "nargs": 2,
        "metavar": "YYYYWW",
        "help": "first and last week",
    },
    "l1": {"type": float, "help": "L1 penalty on leaf values"},
    "l2": {"type": float, "help": "L2 penalty on leaf values"},
    "embargo": {
        "action": "store_true",
        "help": "keep test-year targets out of validation fits",
    },
    "resume": {"action": "store_true", "help": "skip what an earlier run has finished"},
    "trainer": {"choices": _TRAINERS_BY_NAME, "help": "how pooled models are boosted"},
    "max_shard_rows": {
        "type": int,
        "help": "rows per training task; the models stay the same",
    },
}
# Parameters that are built from multiple options.
_OPTION_GROUPS = {"only": Selection._fields, "trainer": ("trainer", "max_shard_rows")}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Expected errors print a message and exit with status 1."""
    options = vars(_build_parser().parse_args(argv))
    name = options.pop("command").replace("-", "_")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("surgecast").setLevel(logging.INFO)
    spark = get_session(options.pop("local_cores"))
    if filters := {
        field: options.pop(field) for field in Selection._fields if field in options
    }:
        options["only"] = Selection(**filters)
    try:
        if name in STREAMS:
            _run_stream(STREAMS[name], spark=spark, **options)
        else:
            _run(COMMANDS[name], spark=spark, **options)
    except SurgecastError as error:
        raise SystemExit(f"surgecast: {error}") from error


def _run(command: Callable, save: str | None, **options) -> None:
    if "trainer" in options:
        options["trainer"] = _TRAINERS_BY_NAME[options["trainer"]]
    if shard_rows := options.pop("max_shard_rows", None):
        if options.get("trainer") is mllib.fit_models:
            raise SurgecastError(
                "--max-shard-rows applies to the histogram trainer only"
            )
        options["trainer"] = partial(boosting.fit_models, max_shard_rows=shard_rows)
    result = command(**options)
    if result is not None:
        if save:
            result = StoredTable(result.sparkSession, save).replace(result)
        result.show()


def _run_stream(job_factory: Callable, **options) -> None:
    source_keys = ("landing_dir", "every", "files_per_batch", "file_format")
    source_options = {key: options.pop(key) for key in source_keys}
    job_factory(**options).start(**source_options).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "surgecast", description="Four-week outbreak forecasts."
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine with so many threads"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = _add_command(subparsers, name, function)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="also store the result as a table"
        )
    for name, job_factory in STREAMS.items():
        subparser = _add_command(subparsers, name, job_factory)
        subparser.add_argument(
            "--landing-dir", required=True, **_OPTIONS["landing_dir"]
        )
        subparser.add_argument(
            "--every", help="such as '1 hour'; without it, take what has landed"
        )
        subparser.add_argument("--files-per-batch", type=int)
        subparser.add_argument(
            "--file-format", choices=("parquet", "json"), default="parquet"
        )
    return parser


def _add_command(subparsers, name: str, function: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(function).replace("``", "")
    summary = description.splitlines()[0].replace("%", "%%")
    subparser = subparsers.add_parser(
        name.replace("_", "-"), help=summary, description=description
    )
    for parameter in inspect.signature(function).parameters.values():
        for option in filter(
            _OPTIONS.get, _OPTION_GROUPS.get(parameter.name, [parameter.name])
        ):
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **_OPTIONS[option],
            )
    return subparser
