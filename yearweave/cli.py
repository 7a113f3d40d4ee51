"""Run one job: `python -m yearweave JOB INPUT_DIR [--output DIR] [--save DIR]`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from yearweave.plans.analysis import jobs as analysis
from yearweave.plans.archive import jobs as archive
from yearweave.plans.feed import jobs as feed
from yearweave.plans.indicators import jobs as indicators
from yearweave.plans.metadata import jobs as metadata
from yearweave.plans.names import jobs as names
from yearweave.plans.panel import jobs as panel
from yearweave.plans.quality import jobs as quality
from yearweave.plans.rebuild import jobs as rebuild
from yearweave.plans.release import jobs as release
from yearweave.plans.release.artifacts import ChecksFailed
from yearweave.session import build_session
from yearweave.streaming import jobs as streaming

_MODULES = (
    feed,
    streaming,
    names,
    panel,
    indicators,
    metadata,
    quality,
    release,
    rebuild,
    archive,
    analysis,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}

# Maps each configurable job parameter to its CLI flag and help text.
_OPTIONS = {
    "output_dir": ("--output", "the folder for the files or tables that the job keeps"),
    "channel": ("--channel", "only the catalog entries of this channel"),
    "namespace": ("--namespace", "only the catalog entries of this namespace"),
    "dataset": ("--dataset", "only the catalog entries of this dataset"),
    "catalog_dir": ("--catalog", "the folder in which the catalog's paths lie"),
    "destination": ("--destination", "the public folder to which files are delivered"),
    "provider": ("--provider", "the provider whose newest edition is previewed"),
    "address": ("--address", "the key of the file that lists a delivered release"),
    "load_name": (
        "--load",
        "a name for the load, so that a second run does not store it again",
    ),
    "exhaustive": (
        "--exhaustive",
        "try sums of any number of places, however long that takes",
    ),
}
_BOOLEAN_FLAGS = ("exhaustive",)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job named on the command line, then save or show its result.

    Return exit code 1 if a release was rejected or any result row has `passed` set to false.
    """
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    options = {
        name: value for name in _OPTIONS if (value := getattr(args, name)) is not None
    }
    if unsupported := options.keys() - inspect.signature(job).parameters.keys():
        parser.error(
            f"{args.job} does not take {', '.join(_OPTIONS[name][0] for name in unsupported)}"
        )

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        result = job(
            build_session(args.job, args.local_cores), args.input_dir, **options
        )
    except ChecksFailed as exc:
        logging.error("Nothing published: %s", exc)
        return 1
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=60)

    if job is release.publish_release:
        return int(result.isEmpty())
    return int("passed" in result.columns and not result.filter("NOT passed").isEmpty())


def _build_parser() -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="yearweave",
        description="Build, check and publish yearly statistics by place.",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs listed below"
    )
    parser.add_argument("input_dir", help="the folder with the input tables")
    for name, (flag, help_text) in _OPTIONS.items():
        action = "store_true" if name in _BOOLEAN_FLAGS else "store"
        parser.add_argument(
            flag, dest=name, action=action, default=None, help=help_text
        )
    parser.add_argument(
        "--save", help="a new folder for the result as Parquet, else it is shown"
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on so many cores of this machine"
    )
    return parser
