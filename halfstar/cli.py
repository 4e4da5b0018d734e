"""Command-line interface: run a job on a directory of tables, and show or save the result."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar.plans import (
    evaluation,
    exploration,
    modelling,
    movies,
    selection,
    serving,
    splitting,
    study,
    suggestions,
)
from halfstar.session import build_session
from halfstar.streaming import jobs as streams

Job = Callable[..., DataFrame]

JOB_MODULES = (
    study,
    exploration,
    movies,
    splitting,
    modelling,
    evaluation,
    selection,
    serving,
    suggestions,
    streams,
)


def grid(text: str) -> dict[str, list[float]]:
    """Parse candidate penalties per effect, e.g. ``movie=3/5/7,user=10``."""
    entries = (part.split("=") for part in text.split(","))
    return {
        effect.strip(): list(map(float, values.split("/")))
        for effect, values in entries
    }


def penalties(text: str) -> dict[str, float]:
    """Parse one penalty per effect, e.g. ``movie=5,user=10``."""
    return {effect: penalty for effect, (penalty,) in grid(text).items()}


def models(text: str) -> dict[str, dict[str, list[float]] | None]:
    """Parse model names with optional penalty grids, e.g. ``genre movie_user:movie=3/5``."""
    parts = (part.partition(":") for part in text.split())
    return {
        name: grid(grid_spec) if grid_spec else None for name, _, grid_spec in parts
    }


# argparse settings for each additional job parameter.
OPTIONS = {
    "output_dir": {"required": True, "help": "where the job stores tables"},
    "seed": {"type": int, "help": "seed of the random draws"},
    "penalties": {
        "type": penalties,
        "help": "other penalties, such as movie=5,user=10",
    },
    "grid": {
        "type": grid,
        "help": "other penalties to try, such as movie=3/5/7,user=10",
    },
    "models": {
        "type": models,
        "help": "the models to try, such as 'genre movie_user:movie=3/5'",
    },
    "split_dir": {"help": "use the split that three_way_split stored here"},
    "choice_dir": {
        "help": "use the penalties that an earlier job chose and stored here"
    },
    "model_dir": {"help": "use the model that an earlier job stored here"},
    "share": {
        "type": float,
        "help": "the share of the users that one movie may be suggested to",
    },
    "coverage": {
        "type": float,
        "help": "the share of ratings that must lie in their range",
    },
    "max_edits": {"type": int, "help": "by how many edits two titles may differ"},
    "min_users": {
        "type": int,
        "help": "how many users must rate a movie on the same day",
    },
    "min_events": {
        "type": int,
        "help": "how many movies a user must rate in step with others",
    },
    "min_share": {
        "type": float,
        "help": "the share of all sittings that a pattern must occur in",
    },
    "max_length": {"type": int, "help": "the most movies in a pattern"},
}


def main(argv: Sequence[str] | None = None, jobs: Sequence[Job] | None = None) -> None:
    """Parse the command line and run the selected job. ``jobs`` defaults to the rating jobs."""
    options = vars(_build_parser(jobs or list_jobs()).parse_args(argv))
    job = options.pop("job")
    input_dir = options.pop("folder")
    output_path = options.pop("save")
    logging.basicConfig()
    logging.getLogger("halfstar").setLevel(logging.INFO)
    result_df = job(
        SparkSession.getActiveSession() or build_session(), input_dir, **options
    )
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)


def _build_parser(jobs: Sequence[Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="halfstar", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in jobs:
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(
            job.__name__, help=summary, description=description
        )
        parameters = inspect.signature(job).parameters
        _, input_param, *extra_params = parameters
        command.set_defaults(job=job)
        command.add_argument(
            "folder", metavar=input_param.upper(), help="where the inputs are"
        )
        command.add_argument(
            "--save", metavar="PATH", help="write the result as new Parquet table"
        )
        for name in extra_params:
            default = parameters[name].default
            command.add_argument(
                f"--{name.replace('_', '-')}", default=default, **OPTIONS[name]
            )
    return parser


def list_jobs() -> list[Job]:
    """Return the public functions defined in the job modules."""
    return [
        job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    ]
