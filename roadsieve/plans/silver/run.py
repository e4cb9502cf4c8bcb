"""Bronze-to-Silver pipeline: read the latest CSV snapshot and write Silver, quarantine and a metrics report."""

import logging
import re
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import SparkSession

from roadsieve.datasets import Dataset, find_dataset
from roadsieve.operators.conform import conform, require_columns, select_renamed
from roadsieve.operators.metrics import RunMetrics
from roadsieve.operators.quality import Evaluation, evaluate
from roadsieve.session import cached, materialize_locally
from roadsieve.sources.csv_text import read_csv_text, read_header
from roadsieve.sources.lake import Lake
from roadsieve.sources.snapshots import list_snapshots, newest_snapshot

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunResult:
    """The input snapshot path and metrics of a run."""

    snapshot: str
    metrics: RunMetrics


def _log_output(output: str) -> None:
    log.info("wrote %s", output)


def run_silver(
    spark: SparkSession,
    root: str,
    *,
    dataset: str = "vehicles",
    version: str = "v1",
    variant: str = "full",
    run_date: str | None = None,
    dry_run: bool = False,
    current_year: int | None = None,
    on_written: Callable[[str], None] = _log_output,
) -> RunResult:
    """Process the latest snapshot in ``bronze/DATASET/VARIANT`` under ``root``.

    ``variant`` selects only the input; all variants write to the same outputs. ``run_date`` defaults to today. A dry
    run computes the same metrics without writing to the lake. ``current_year`` bounds the valid vehicle years and
    defaults to the current calendar year, not the run date's. ``on_written`` is called after each output is written.

    Invalid arguments, a missing snapshot, missing columns and malformed records all fail the run before any write.
    Each write overwrites its target, so an interrupted run can be safely rerun. The metrics report is written last.
    """
    lake = Lake(spark, root, find_dataset(dataset, version))
    run_date = validate_run_date(run_date)
    snapshot = newest_snapshot(spark, lake.landing_folder(variant)).path
    evaluation = evaluate_snapshot(
        spark, snapshot, lake.dataset, run_date, current_year
    )
    return RunResult(
        snapshot,
        (
            _materialize_metrics(evaluation)
            if dry_run
            else _publish(lake, evaluation, on_written)
        ),
    )


def backfill_silver(
    spark: SparkSession,
    root: str,
    *,
    dataset: str = "vehicles",
    version: str = "v1",
    variant: str = "full",
    current_year: int | None = None,
) -> list[RunResult]:
    """Replay every snapshot, oldest first, using its modification date (UTC) as the run date.

    Each snapshot is a full run, so a day's latest snapshot overwrites that day's earlier results. All headers are
    validated before the first write. A malformed snapshot stops the backfill, leaving Silver with the output of the
    last successful run.
    """
    lake = Lake(spark, root, find_dataset(dataset, version))
    snapshots = list_snapshots(spark, lake.landing_folder(variant))[::-1]
    for snapshot in snapshots:
        require_columns(read_header(spark, snapshot.path), lake.dataset.header_names)
    results = []
    for snapshot in snapshots:
        run_date = snapshot.modified_at.date().isoformat()
        evaluation = evaluate_snapshot(
            spark, snapshot.path, lake.dataset, run_date, current_year
        )
        results.append(
            RunResult(snapshot.path, _publish(lake, evaluation, _log_output))
        )
    return results


def evaluate_snapshot(
    spark: SparkSession,
    path: str,
    dataset: Dataset,
    run_date: str | None = None,
    current_year: int | None = None,
) -> Evaluation:
    """Read one CSV snapshot, validate and cast its columns, and apply the dataset's quality rules."""
    log.info("reading %s", path)
    raw_df = select_renamed(read_csv_text(spark, path), dataset.header_names)
    return evaluate(
        conform(raw_df, dataset.fields), dataset.rules(current_year), run_date
    )


def validate_run_date(run_date: str | None) -> str:
    """Return the validated run date, defaulting to today.

    The run date determines which directories are overwritten, so only a valid ``YYYY-MM-DD`` date is accepted.
    """
    if not run_date:
        return date.today().isoformat()
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", run_date):
        raise ValueError(f"the run date must be written YYYY-MM-DD, not {run_date!r}")
    return date.fromisoformat(run_date).isoformat()


def _materialize_metrics(evaluation: Evaluation) -> RunMetrics:
    """Eagerly scan all records and materialize the small table of outcome counts for reuse."""
    metrics = evaluation.metrics
    return replace(metrics, outcomes=materialize_locally(metrics.outcomes))


def _publish(
    lake: Lake, evaluation: Evaluation, on_written: Callable[[str], None]
) -> RunMetrics:
    with cached(evaluation.judged):
        # Counting first parses the whole snapshot, so a malformed record fails the run before Silver is overwritten.
        metrics = _materialize_metrics(evaluation)
        lake.write_silver(evaluation.clean)
        on_written("silver")
        lake.write_quarantine(evaluation.quarantine, evaluation.run_date)
        on_written("quarantine")
    lake.write_metrics(metrics)
    on_written("metrics")
    return metrics
