"""Per-run route totals and reason counts, and the long-format report that combines them."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_first,
    explode,
    expr,
    lit,
    split,
)

from roadsieve.operators.rules import REASON_SEPARATOR, ROUTES

ROWS_READ = "total_rows_read"
TOTALS = (ROWS_READ, *(f"total_{route}" for route in ROUTES))
REASON_METRIC = "dq_reason_count"

REPORT_TYPES = {
    "run_date": "string",
    "metric": "string",
    "value": "bigint",
    "reason": "string",
    "count": "bigint",
}
OUTCOME_SCHEMA = "route string, dq_reasons string, records bigint"


def count_outcomes(annotated_df: DataFrame) -> DataFrame:
    """Count rows by route and combination of reasons. The result size is bounded by the rules, not the data volume."""
    return annotated_df.groupBy("route", "dq_reasons").agg(count("*").alias("records"))


@dataclass(frozen=True)
class RunMetrics:
    """All metrics for a run, derived from ``count_outcomes`` so that the records are scanned only once."""

    outcomes: DataFrame
    run_date: str

    @property
    def summary(self) -> DataFrame:
        """The total rows read and the total per route. Always four rows, including zero counts."""
        filters = ["true", *(f"route = '{route}'" for route in ROUTES)]
        totals_df = self.outcomes.selectExpr(
            *(
                f"coalesce(sum(records) FILTER (WHERE {cond}), 0) AS {name}"
                for name, cond in zip(TOTALS, filters)
            )
        )
        return totals_df.withColumn("run_date", lit(self.run_date)).unpivot(
            "run_date", TOTALS, "metric", "value"
        )

    @property
    def by_reason(self) -> DataFrame:
        """The row count per reason, most frequent first. A row with several reasons counts towards each."""
        reasons_df = self.outcomes.select(
            explode(split("dq_reasons", REASON_SEPARATOR)).alias("reason"), "records"
        )
        return (
            reasons_df.filter("reason != ''")
            .groupBy(lit(self.run_date).alias("run_date"), "reason")
            .agg(F.sum("records").alias("count"))
            .orderBy(desc("count"), "reason")
        )

    @property
    def report(self) -> DataFrame:
        """The summary followed by the reason counts."""
        return stack_report(self.summary, self.by_reason).orderBy(*report_order())


def stack_report(
    summary_df: DataFrame, reason_counts_df: DataFrame | None = None
) -> DataFrame:
    """Union the totals and reason counts of one or more runs into the ``REPORT_TYPES`` schema.

    Duplicate rows are preserved. Raises ``ValueError`` if an input lacks required columns.
    """
    report_df = _conform_to_report_schema(
        summary_df, "summary", ("run_date", "metric", "value")
    )
    if reason_counts_df is None:
        return report_df
    reasons_df = _conform_to_report_schema(
        reason_counts_df, "reason counts", ("run_date", "reason", "count")
    )
    return report_df.unionByName(
        reasons_df.withColumns({"metric": lit(REASON_METRIC), "value": col("count")})
    )


def report_order() -> list[Column]:
    """Return the sort order of a run's report: the four totals, any other totals, then reasons by descending count."""
    return [
        col("metric") == REASON_METRIC,
        expr(f"nullif(find_in_set(metric, '{','.join(TOTALS)}'), 0)").asc_nulls_last(),
        col("metric"),
        desc_nulls_first("count"),
        col("reason"),
    ]


def _conform_to_report_schema(
    df: DataFrame, input_name: str, required_columns: tuple[str, ...]
) -> DataFrame:
    columns = df.columns
    if missing := [name for name in required_columns if name not in columns]:
        raise ValueError(f"columns missing from the {input_name}: {', '.join(missing)}")
    return df.selectExpr(
        *(
            f"cast({name if name in columns else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in REPORT_TYPES.items()
        )
    )
