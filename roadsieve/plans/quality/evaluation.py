"""Evaluate data quality rules on whole tables, using default rules, configured rules or other years' bounds."""

import json
from collections.abc import Mapping, Sequence
from importlib.resources import files
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from roadsieve.datasets import CRASH_DAY, VEHICLES, vehicle_rules
from roadsieve.operators.conform import Field, conform
from roadsieve.operators.quality import Evaluation, annotate, evaluate
from roadsieve.operators.rules import ROUTES, rules_from_config
from roadsieve.sources.archive import VEHICLE_FIELDS, Archive


def _evaluate_feed(spark: SparkSession, archive_path: str) -> Evaluation:
    archive = Archive(spark, archive_path)
    return evaluate(
        archive.table("typed_vehicles"), archive.rules, archive.as_of.isoformat()
    )


def evaluate_feed(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return every row of the typed feed with its failure reasons, route and run date."""
    return _evaluate_feed(spark, archive_path).routed


def feed_route_totals(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return the typed feed's total row count and its row count per route."""
    return _evaluate_feed(spark, archive_path).metrics.summary


def feed_reason_counts(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return the typed feed's row count per failure reason, most frequent first."""
    return _evaluate_feed(spark, archive_path).metrics.by_reason


def evaluate_configured_rules(
    spark: SparkSession,
    archive_path: str,
    config: Sequence[Mapping[str, Any]] | None = None,
) -> DataFrame:
    """Apply a configured list of rules and return each vehicle record's failure reasons and route.

    ``config`` uses the ``rules_from_config`` format and defaults to ``extended_rules.json``. Rules can reference
    ``crash_year`` and any raw field, cleaned or cast as in Silver. The argument ``"next_year"`` resolves to the
    current year plus one.
    """
    archive = Archive(spark, archive_path)
    if config is None:
        config = json.loads(
            files(__package__).joinpath("extended_rules.json").read_text()
        )
    next_year = archive.as_of.year + 1
    rules = rules_from_config(
        {
            key: next_year if value == "next_year" else value
            for key, value in entry.items()
        }
        for entry in config
    )
    rule_columns = {column for rule in rules for column in rule.columns}
    extra_fields = [
        Field(name)
        for name in VEHICLE_FIELDS
        if name in rule_columns and name not in VEHICLES.columns
    ]
    typed_df = conform(
        archive.table("bronze_vehicles"),
        [*VEHICLES.fields, *extra_fields, CRASH_DAY],
        keep=["row_id"],
    )
    return annotate(
        typed_df.withColumn("crash_year", F.year("crash_day")), rules
    ).select("row_id", "dq_reasons", "route")


def year_bound_replay(
    spark: SparkSession, archive_path: str, years_around: int = 2
) -> DataFrame:
    """Compute the latest full snapshot's route totals as if it were run in each year around the current one.

    The year rule depends on the calendar year, so a backfill can route records differently from the original run;
    ``rerouted_rows`` counts those records. The snapshot is read once, and the rules are replayed on counts
    pre-aggregated by distinct rule input.
    """
    archive = Archive(spark, archive_path)
    counts = (
        archive.records(rows=archive.current_rows())
        .withColumns(
            {
                key: expr(f"nvl2({key}, true, NULL)")
                for key in ("unique_id", "collision_id")
            }
        )
        .groupBy(
            "unique_id", "collision_id", "vehicle_year", col("route").alias("actual")
        )
        .count()
    )
    year_structs = []
    for year in range(
        archive.as_of.year - years_around, archive.as_of.year + years_around + 1
    ):
        counts = annotate(counts, vehicle_rules(year)).withColumnRenamed(
            "route", f"in_{year}"
        )
        filters = {route: f"in_{year} = '{route}'" for route in ROUTES} | {
            "rerouted": f"in_{year} != actual"
        }
        aggs = (
            f"coalesce(sum(count) FILTER (WHERE {cond}), 0) AS {name}_rows"
            for name, cond in filters.items()
        )
        year_structs.append(f"struct({year} AS current_year, {', '.join(aggs)})")
    return counts.selectExpr(f"inline(array({', '.join(year_structs)}))")
