"""The command line: train or apply a claim model, load a CSV delivery, or run a query."""

import argparse
import dataclasses
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from claimfold import queries
from claimfold.plans import (
    depthwise_job,
    forest_job,
    leafwise_job,
    scoring_job,
    selection_job,
    shadow_job,
    stacked_job,
)
from claimfold.schema import KEY, LABELLED_SCHEMA, SCORING_SCHEMA
from claimfold.session import build_session
from claimfold.sources.csv_lines import load_lines, read_lines
from claimfold.sources.outputs import OutputFolder

JOBS = {
    "forest": forest_job,
    "leafwise": leafwise_job,
    "depthwise": depthwise_job,
    "stacked": stacked_job,
    "selection": selection_job,
    "shadow": shadow_job,
}
SCHEMAS = {"labelled": LABELLED_SCHEMA, "scoring": SCORING_SCHEMA}

_SOURCE_HELP = "a Parquet path, a path ending in .csv, csv:PATH or table:NAME"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("claimfold").setLevel(logging.INFO)
    options.run(options)


def get_available_queries() -> dict[str, Callable]:
    """Return the public functions of the query modules, keyed by name."""
    names = [module.name for module in pkgutil.iter_modules(queries.__path__)]
    modules = [
        import_module(f"{queries.__name__}.{name}")
        for name in names
        if "sql" not in name
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def apply_setting_override[T](settings: T, override: str) -> T:
    """Return nested settings after an assignment such as ``boosting.rounds=200``."""
    path, separator, raw_value = override.partition("=")
    name, _, subpath = path.partition(".")
    field_names = [field.name for field in dataclasses.fields(settings)]
    if not separator or name not in field_names:
        raise SystemExit(
            f"Expected NAME=VALUE with a name from {field_names}, not {override!r}."
        )
    if dataclasses.is_dataclass(current := getattr(settings, name)):
        value = apply_setting_override(current, f"{subpath}={raw_value}")
    else:
        try:
            value = json.loads(raw_value)
        except json.JSONDecodeError:
            value = raw_value
    return dataclasses.replace(settings, **{name: value})


def _train(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    settings = job.Settings()
    for override in options.set:
        settings = apply_setting_override(settings, override)
    spark = build_session(options.master)
    job.run(spark, options.train, options.test, options.output, settings).show(5)


def _score(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    scoring_job.run(
        spark, options.job_dir, options.policies, options.output, options.key
    ).show(5)


def _load(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    valid_df, rejected_df = load_lines(
        read_lines(spark, options.files), SCHEMAS[options.kind]
    )
    outputs = OutputFolder(spark, options.output)
    n_rejected = outputs.write_table(f"{options.kind}_quarantine", rejected_df).count()
    n_valid = outputs.write_table(options.kind, valid_df).count()
    print(f"{n_valid} lines loaded, {n_rejected} quarantined")


def _query(options: argparse.Namespace) -> None:
    query = get_available_queries().get(options.name)
    if query is None:
        raise SystemExit(
            f"There is no query {options.name!r}; 'claimfold list' shows them all."
        )
    spark = build_session(options.master)
    writes_files = "output_dir" in inspect.signature(query).parameters
    result_df = query(spark, options.data_dir, *[options.output] * writes_files)
    if options.output:
        result_df = OutputFolder(spark, options.output).write_table(
            options.name, result_df
        )
    result_df.show()


def _list(_options: argparse.Namespace) -> None:
    for name, query in sorted(get_available_queries().items()):
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="claimfold", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not give one"
    )
    commands = parser.add_subparsers(required=True)

    train = commands.add_parser("train", help="run a whole claim job")
    train.add_argument("job", choices=JOBS)
    train.add_argument(
        "--train", required=True, help=f"labelled policies: {_SOURCE_HELP}"
    )
    train.add_argument(
        "--test", required=True, help=f"policies to score: {_SOURCE_HELP}"
    )
    train.add_argument(
        "--output", required=True, help="the folder for the job's results"
    )
    train.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    train.set_defaults(run=_train)

    score = commands.add_parser("score", help="score policies with a trained job")
    score.add_argument("job_dir", help="the output folder of the training run")
    score.add_argument("--policies", required=True, help=_SOURCE_HELP)
    score.add_argument("--output", required=True, help="the folder for the predictions")
    score.add_argument("--key", default=KEY, help="the column that names a row")
    score.set_defaults(run=_score)

    load = commands.add_parser(
        "load", help="load raw CSV files, quarantining bad lines"
    )
    load.add_argument("kind", choices=SCHEMAS)
    load.add_argument("--files", required=True, help="a file, a folder or a pattern")
    load.add_argument("--output", required=True, help="the folder for both tables")
    load.set_defaults(run=_load)

    query = commands.add_parser("query", help="run a ready-made query")
    query.add_argument("name")
    query.add_argument("--data-dir", required=True, help="the folder of Parquet tables")
    query.add_argument(
        "--output", help="the folder for the result and any files written"
    )
    query.set_defaults(run=_query)

    commands.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_list
    )
    return parser
