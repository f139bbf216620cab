"""Command-line interface: ``python -m paysieve JOB SOURCE [options]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from paysieve import errors, plans, streaming
from paysieve.models.learners import LEARNERS_BY_NAME, override_learner
from paysieve.session import get_session

Job = Callable[..., DataFrame]

# Job parameter types that can be passed as CLI options. Other types require the Python API.
_OPTION_TYPES = {"str": str, "str | None": str, "int": int, "float": float}

_HELP = {
    "data_dir": "the folder that holds the Parquet tables",
    "source": "a data folder, a CSV file or a folder of CSV files",
    "landing_dir": "the folder in which CSV files arrive",
    "output_dir": "where the job writes; default: a new folder in spark.checkpoint.dir",
    "bundle_dir": "the folder of the saved model bundle",
    "warehouse_dir": "the folder that holds the nine CSV tables",
    "date_format": "the layout of CSV dates, such as dd/MM/yyyy; default: inferred for each file",
    "quarantine": "set unreadable CSV lines aside instead of failing",
    "fail_on_bad_date": "fail on an unreadable date instead of setting its line aside",
    "keep_extra": "keep the source's further columns and use them as features",
    "remove_superseded": "delete the publication that this run makes and then replaces",
    "model": "the name of the one saved model to use",
}


def jobs() -> dict[str, Job]:
    """Return all jobs exported by the ``plans`` and ``streaming`` modules, keyed by name."""
    modules = (
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
    )
    return {
        name: getattr(m, name) for m in modules for name in getattr(m, "__all__", ())
    }


def build_parser(offered: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "paysieve", description="Run a job and show its result."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted((offered or jobs()).items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)

        _, source, *parameters = inspect.signature(job).parameters.values()
        subparser.add_argument(source.name, help=_HELP[source.name])
        for parameter in parameters:
            _add_options(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="PATH", default="", help="store the result there"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="rows to print"
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    annotation = parameter.annotation
    help_text = _HELP.get(parameter.name, f"default: {parameter.default}")
    if annotation in _OPTION_TYPES:
        required = parameter.default is parameter.empty
        parser.add_argument(
            flag, type=_OPTION_TYPES[annotation], required=required, help=help_text
        )
    elif annotation == "bool":
        parser.add_argument(flag, action="store_true", help=help_text)
    elif parameter.name in ("learner", "learners") and annotation != "Logistic":
        parser.add_argument("--depth", type=int, help="the depth of the trees")
        if "Learner" in annotation:
            parser.add_argument(
                "--learner", choices=LEARNERS_BY_NAME, help="the kind to train"
            )


def _resolve_learner_options(job: Job, options: dict) -> dict:
    """Map ``--learner`` and ``--depth`` to the job's ``learner`` or ``learners`` argument."""
    name = options.pop("learner", None)
    depth = options.pop("depth", None)
    if not (name or depth):
        return options
    parameters = inspect.signature(job).parameters
    if "learner" in parameters:
        return options | {
            "learner": override_learner(parameters["learner"].default, name, depth)
        }
    selected = (
        learner
        for learner in parameters["learners"].default
        if name in (None, learner.name)
    )
    return options | {
        "learners": [override_learner(learner, depth=depth) for learner in selected]
    }


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    parser = build_parser(offered)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    num_rows = options.pop("show")

    logging.basicConfig(format="paysieve: %(message)s")
    logging.getLogger("paysieve").setLevel(logging.INFO)
    spark = get_session()
    try:
        result = job(spark, **_resolve_learner_options(job, options))
    except errors.PaysieveError as error:
        parser.exit(1, f"paysieve: {error}\n")
    if save_path:
        result.write.parquet(save_path)
        result = spark.read.parquet(save_path)
    result.show(num_rows, truncate=60)
