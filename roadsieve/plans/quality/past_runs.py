"""Reports, reconciliation and trend alerts for historical run metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from roadsieve.datasets import INVALID_YEAR, MISSING_ID
from roadsieve.operators.metrics import TOTALS
from roadsieve.sources.archive import Archive
from roadsieve.sources.lake import Lake
from roadsieve.sources.metrics_csv import write_reports

_TOTAL_COLUMNS = dict(
    zip(("rows_read", "clean_rows", "quarantine_rows", "discard_rows"), TOTALS)
)
_REASON_COLUMNS = {"year_reasons": INVALID_YEAR, "id_reasons": MISSING_ID}


def _as_decimal_sql(column: str) -> str:
    """Build SQL that casts a count to decimal, avoiding overflow and precision loss on huge, corrupt values."""
    return f"cast({column} AS decimal(20, 0))"


def write_past_reports(
    spark: SparkSession, archive_path: str, root: str | None = None
) -> DataFrame:
    """Write the archived totals and reason counts as one metrics report per run date, and read them back."""
    archive = Archive(spark, archive_path)
    lake = Lake.at(spark, root)
    summary = archive.table("run_totals").withColumnRenamed("metric_value", "value")
    by_reason = archive.table("run_reasons").withColumnRenamed("reason_count", "count")
    write_reports(
        lake.table("metrics/silver"),
        summary,
        by_reason,
        tasks=spark.sparkContext.defaultParallelism,
    )
    return lake.read_metrics()


def reconcile_metrics(spark: SparkSession, archive_path: str) -> DataFrame:
    """Pivot metrics to one row per run, taking the maximum of any duplicates, and add a reconciliation ``status``.

    The status is ``conflicting`` if a metric was stored with different values, ``incomplete`` if a total is missing,
    ``unbalanced`` if the route and reason counts are inconsistent, and ``ok`` otherwise.
    """
    archive = Archive(spark, archive_path)
    metrics = (
        archive.table("run_totals")
        .withColumnRenamed("metric_value", "value")
        .unionByName(
            archive.table("run_reasons").withColumnRenamed("reason_count", "value"),
            allowMissingColumns=True,
        )
    )
    pivot_exprs = {
        column: f"if(metric = '{name}', value, NULL)"
        for column, name in _TOTAL_COLUMNS.items()
    }
    pivot_exprs |= {
        column: f"if(reason = '{name}', value, NULL)"
        for column, name in _REASON_COLUMNS.items()
    }
    max_exprs = [
        F.expr(f"max({expr}) AS {column}") for column, expr in pivot_exprs.items()
    ]
    conflict_sql = " OR ".join(
        f"min({expr}) != max({expr})" for expr in pivot_exprs.values()
    )
    failed_rows_sql = f"{_as_decimal_sql('quarantine_rows')} + discard_rows"
    status_sql = f"""CASE
        WHEN conflicting THEN 'conflicting'
        WHEN {" OR ".join(f"{column} IS NULL" for column in _TOTAL_COLUMNS)} THEN 'incomplete'
        WHEN {failed_rows_sql} + clean_rows != rows_read
            OR id_reasons != discard_rows
            OR year_reasons NOT BETWEEN quarantine_rows AND {failed_rows_sql} THEN 'unbalanced'
        ELSE 'ok'
    END"""
    return (
        metrics.groupBy("run_date")
        .agg(*max_exprs, F.expr(conflict_sql).alias("conflicting"))
        .fillna(0, list(_REASON_COLUMNS))
        .withColumn("status", F.expr(status_sql))
        .drop("conflicting")
    )


def trend_alerts(
    spark: SparkSession, archive_path: str, baseline_runs: int = 7
) -> DataFrame:
    """Flag runs with more than twice the quarantine rate, or less than half the volume, of their trailing baseline.

    Runs that read no rows or are missing either total are excluded from both the output and the baselines.
    """
    runs = (
        Archive(spark, archive_path)
        .table("run_totals")
        .groupBy("run_date")
        .agg(
            *(
                F.expr(
                    f"max(metric_value) FILTER (WHERE metric = '{_TOTAL_COLUMNS[column]}') AS {column}"
                )
                for column in ("rows_read", "quarantine_rows")
            )
        )
        .filter("rows_read > 0 AND quarantine_rows IS NOT NULL")
    )
    # An unpartitioned window is safe here because there is at most one row per calendar day.
    baseline_window = Window.orderBy("run_date").rowsBetween(-baseline_runs, -1)
    return runs.withColumns(
        {
            "runs_before": count("*").over(baseline_window),
            "read_before": F.sum(F.expr(_as_decimal_sql("rows_read"))).over(
                baseline_window
            ),
            "quarantined_before": F.sum(
                F.expr(_as_decimal_sql("quarantine_rows"))
            ).over(baseline_window),
        }
    ).selectExpr(
        "run_date",
        "rows_read",
        "quarantine_rows",
        "quarantine_rows / rows_read AS quarantine_rate",
        "double(quarantined_before) / double(read_before) AS baseline_rate",
        "(quarantine_rows * read_before > 2 * quarantined_before * rows_read) IS TRUE AS rate_alert",
        f"(2 * runs_before * {_as_decimal_sql('rows_read')} < read_before) IS TRUE AS volume_alert",
    )
