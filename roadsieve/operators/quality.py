"""Apply data quality rules to a typed table and route every row to clean, quarantine or discard."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, expr, lit, split

from roadsieve.functions.quoting import literal
from roadsieve.operators.conform import with_computed_columns
from roadsieve.operators.metrics import RunMetrics, count_outcomes
from roadsieve.operators.rules import CLEAN, DISCARD, QUARANTINE, REASON_SEPARATOR, Rule

# Differs from the public name so that an input column called "route" is preserved in the three output tables.
_ROUTE_COLUMN = "_route"


def _apply_rules(
    df: DataFrame, rules: Sequence[Rule], route_col: str, **audit_columns: Column
) -> DataFrame:
    """Add ``dq_reasons``, ``audit_columns`` and the route. Each rule gets a flag column, so it is evaluated once."""
    columns = df.columns
    active_rules = {
        f"_fails_{i}": adapted
        for i, rule in enumerate(rules)
        if (adapted := rule.adapted_to(columns))
    }
    helpers = {
        field.name: field.value()
        for rule in active_rules.values()
        for field in rule.helpers
    }
    lookups = {
        lookup.name: lookup for rule in active_rules.values() for lookup in rule.lookups
    }
    enriched_df = with_computed_columns(df, helpers)
    for lookup in lookups.values():
        enriched_df = lookup.added_to(enriched_df)

    def any_failure_sql(severity: str) -> str:
        return (
            " OR ".join(
                flag for flag, rule in active_rules.items() if rule.severity == severity
            )
            or "false"
        )

    code_exprs = (
        f"CASE WHEN {flag} THEN {literal(rule.code)} END"
        for flag, rule in active_rules.items()
    )
    reasons_sql = f"concat_ws({', '.join([literal(REASON_SEPARATOR), *code_exprs])})"
    route_sql = f"""CASE
        WHEN {any_failure_sql(DISCARD)} THEN '{DISCARD}'
        WHEN {any_failure_sql(QUARANTINE)} THEN '{QUARANTINE}'
        ELSE '{CLEAN}'
    END"""
    return (
        enriched_df.withColumns(
            {flag: rule.fails() for flag, rule in active_rules.items()}
        )
        .withColumns(
            {
                "dq_reasons": expr(reasons_sql),
                **audit_columns,
                route_col: expr(route_sql),
            }
        )
        .drop(*helpers, *lookups, *active_rules)
    )


def annotate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``dq_reasons``, the codes of all failed rules in rule order, and ``route``, set by the most severe failure.

    Rows are validated independently, so this also works on streams. Only a lookup too large to broadcast shuffles.
    """
    return _apply_rules(df, rules, "route")


def has_route(*routes: str) -> Column:
    """Return a predicate matching annotated rows assigned to any of ``routes``."""
    return col("route").isin(*routes)


def has_reason(code: str) -> Column:
    """Return a predicate matching annotated rows that failed the rule with this code."""
    return (col("dq_reasons") != "") & array_contains(
        split("dq_reasons", REASON_SEPARATOR), code
    )


def route_counts(*routes: str) -> list[Column]:
    """Return aggregates that count annotated rows per route, as ``clean_rows``, ``quarantine_rows`` and so on."""
    return [expr(f"count_if(route = '{route}') AS {route}_rows") for route in routes]


@dataclass(frozen=True)
class Evaluation:
    """Lazy views of a validated table. The three routes are disjoint and together contain every input row."""

    judged: DataFrame
    run_date: str

    def _take(self, route: str) -> DataFrame:
        return self.judged.filter(col(_ROUTE_COLUMN) == route).drop(_ROUTE_COLUMN)

    @property
    def routed(self) -> DataFrame:
        """All rows, with ``dq_reasons``, ``run_date`` and ``route``."""
        return self.judged.drop("route").withColumnRenamed(_ROUTE_COLUMN, "route")

    @property
    def clean(self) -> DataFrame:
        return self._take(CLEAN).drop("dq_reasons")

    @property
    def quarantine(self) -> DataFrame:
        return self._take(QUARANTINE)

    @property
    def discard(self) -> DataFrame:
        return self._take(DISCARD)

    @property
    def metrics(self) -> RunMetrics:
        """Route totals and reason counts."""
        return RunMetrics(count_outcomes(self.routed), self.run_date)


def evaluate(
    df: DataFrame, rules: Sequence[Rule], run_date: str | None = None
) -> Evaluation:
    """Validate a typed table against ``rules`` and add ``run_date``, which defaults to today if missing or empty.

    All other columns pass through unchanged; an existing ``dq_reasons`` or ``run_date`` column is overwritten.
    """
    run_date = run_date or date.today().isoformat()
    return Evaluation(
        _apply_rules(df, rules, _ROUTE_COLUMN, run_date=lit(run_date)), run_date
    )
