"""Turn raw road-collision exports into typed, quality-checked tables."""

import importlib
import inspect
import json
import logging
import pkgutil
import sys
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from roadsieve import plans
from roadsieve.operators.conform import MissingColumnsError
from roadsieve.plans.gold.districts import run_gold
from roadsieve.plans.landing.archiving import load_landed
from roadsieve.plans.silver.run import RunResult, backfill_silver, run_silver
from roadsieve.session import build_session
from roadsieve.sources import filesystem
from roadsieve.streaming.job import read_file_stream
from roadsieve.streaming.matching import CrashMatches
from roadsieve.streaming.redeliveries import FirstDeliveries, LatestRecords
from roadsieve.streaming.routing import DailyQuality, SilverStream

_STREAMING_JOBS = {
    job.__name__: job
    for job in (
        SilverStream,
        DailyQuality,
        FirstDeliveries,
        LatestRecords,
        CrashMatches,
    )
}


def get_archive_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the jobs that read an archive, keyed by names such as ``gold.yearly_metrics``."""
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            is_job = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "archive_path",
            ]
            if (
                is_job
                and function.__module__ == module_info.name
                and not name.startswith("_")
            ):
                jobs[f"{module_info.name.split('.')[2]}.{name}"] = function
    return dict(sorted(jobs.items()))


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. On invalid user input, print the error and return exit status 2."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("roadsieve").setLevel(logging.INFO)
    try:
        options.pop("command")(**options)
    except (FileNotFoundError, MissingColumnsError, ValueError) as error:
        print(f"roadsieve: {error}", file=sys.stderr)
        return 2
    return 0


def _build_parser() -> ArgumentParser:
    root, dataset, snapshot, run_date = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    root.add_argument(
        "--root",
        required=True,
        help="the folder that holds bronze/, silver/ and the other layers",
    )
    dataset.add_argument(
        "--dataset", "-d", default="vehicles", help="default: %(default)s"
    )
    dataset.add_argument("--version", "-v", default="v1", help="default: %(default)s")
    snapshot.add_argument(
        "--variant",
        default="full",
        help="the landing folder to read; default: %(default)s",
    )
    snapshot.add_argument(
        "--current-year",
        type=int,
        help="build years up to one later are valid; default: this year",
    )
    run_date.add_argument("--run-date", help="YYYY-MM-DD; default: today")

    parser = ArgumentParser(prog="roadsieve", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable[..., None],
        help_text: str,
        *parents: ArgumentParser,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=help_text)
        subparser.set_defaults(command=handler)
        return subparser

    run = add_command(
        "run",
        _run,
        "turn the newest CSV snapshot into Silver",
        root,
        dataset,
        snapshot,
        run_date,
    )
    run.add_argument(
        "--dry-run", action="store_true", help="report the metrics and write nothing"
    )
    add_command(
        "backfill",
        _backfill,
        "replay all CSV snapshots as dated runs",
        root,
        dataset,
        snapshot,
    )
    add_command(
        "gold",
        _gold,
        "run both datasets, then total them by year and district",
        root,
        snapshot,
        run_date,
    )
    load = add_command(
        "load", _load, "add newly landed CSV snapshots to an archive", root, dataset
    )
    load.add_argument(
        "--archive", required=True, help="the folder that holds the archive's tables"
    )

    add_command("jobs", _list_jobs, "list the jobs that read an archive")
    job = add_command("job", _run_job, "run one of those jobs")
    job.add_argument("name")
    job.add_argument(
        "--archive", required=True, help="the folder that holds the archive's tables"
    )
    job.add_argument(
        "--output",
        help="a new folder for the result as Parquet; default: print its first rows",
    )
    job.add_argument(
        "--set",
        dest="settings",
        action="append",
        default=[],
        type=_setting,
        metavar="PARAMETER=VALUE",
    )

    stream = add_command("stream", _stream, "start or resume a streaming job")
    stream.add_argument("name", choices=_STREAMING_JOBS)
    stream.add_argument(
        "--path", required=True, help="the folder for the job's checkpoint and tables"
    )
    stream.add_argument(
        "--inbox",
        dest="inboxes",
        action="append",
        required=True,
        help="a folder of arriving Parquet",
    )
    stream.add_argument(
        "--every",
        help="keep running, with a batch at this interval; default: stop when caught up",
    )
    return parser


def _setting(text: str) -> tuple[str, Any]:
    """Parse a ``PARAMETER=VALUE`` pair, decoding the value as JSON and falling back to a string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _print_run_report(result: RunResult) -> None:
    print(f"Snapshot: {result.snapshot}")
    result.metrics.report.show(1_000, truncate=False)


def _run(**options: Any) -> None:
    _print_run_report(run_silver(build_session(), **options))


def _backfill(**options: Any) -> None:
    for result in backfill_silver(build_session(), **options):
        _print_run_report(result)


def _gold(**options: Any) -> None:
    run_gold(build_session(), **options).show()


def _load(**options: Any) -> None:
    load_landed(build_session(), **options)


def _list_jobs() -> None:
    for name, job in get_archive_jobs().items():
        parameters = list(inspect.signature(job).parameters.values())[2:]
        print(
            " ".join(
                [
                    name,
                    *(
                        f"[{parameter.name}={json.dumps(parameter.default)}]"
                        for parameter in parameters
                    ),
                ]
            )
        )
        print(f"    {inspect.getdoc(job).splitlines()[0].replace('``', '')}")


def _run_job(
    name: str, archive: str, output: str | None, settings: list[tuple[str, Any]]
) -> None:
    job = get_archive_jobs().get(name)
    if job is None:
        raise ValueError(f"unknown job {name}; 'roadsieve jobs' lists them")
    if (
        unknown_params := dict(settings).keys()
        - list(inspect.signature(job).parameters)[2:]
    ):
        raise ValueError(f"{name} has no parameter {', '.join(sorted(unknown_params))}")
    spark = build_session()
    if not filesystem.exists(spark, archive):
        raise FileNotFoundError(f"there is no archive at {archive}")
    result_df = job(spark, archive, **dict(settings))
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=60)


def _stream(name: str, path: str, inboxes: list[str], every: str | None) -> None:
    job = _STREAMING_JOBS[name](build_session(), path)
    if len(inboxes) != len(job.inputs):
        raise ValueError(
            f"{name} needs one --inbox for each of: {', '.join(job.inputs)}"
        )
    input_streams = (
        read_file_stream(job.spark, inbox, table)
        for inbox, table in zip(inboxes, job.inputs)
    )
    job.start(*input_streams, every=every).awaitTermination()
