"""Declarative data quality rules, each with a reason code, required columns, a failure predicate and a severity."""

import hashlib
import json
import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    from_json,
    lit,
    try_element_at,
)

from roadsieve.functions.quoting import identifier
from roadsieve.functions.text import UNKNOWN
from roadsieve.operators.conform import INFERABLE_TYPES, TIDY_LABEL, Field
from roadsieve.operators.skew import skew_join
from roadsieve.operators.spelling import stand_in
from roadsieve.sources.parquet import read_table

CLEAN = "clean"
QUARANTINE = "quarantine"
DISCARD = "discard"
ROUTES = (CLEAN, QUARANTINE, DISCARD)

REASON_SEPARATOR = ";"


@dataclass(frozen=True)
class Lookup:
    """A lookup of the column ``given`` in the table at ``path``, adding the matching ``usual`` labels as ``name``."""

    name: str
    given: str
    path: str

    def added_to(self, df: DataFrame) -> DataFrame:
        """Left-join the lookup column onto ``df`` without duplicating rows. Unmatched labels get null."""
        key = f"{self.name}_key"
        pairs_df = read_table(
            df.sparkSession, self.path, "given string, usual string"
        ).dropna()
        lookup_df = pairs_df.groupBy(col("given").alias(key)).agg(
            collect_set("usual").alias(self.name)
        )
        keyed_df = df.withColumn(key, stand_in(self.given))
        # A stream cannot be sampled for hot keys.
        joined_df = (
            keyed_df.join(lookup_df, key, "left")
            if df.isStreaming
            else skew_join(keyed_df, lookup_df, [key], "left")
        )
        return joined_df.drop(key)


@dataclass(frozen=True)
class Rule:
    """A row-level data quality check.

    ``fails`` builds the failure predicate; a row passes if it evaluates to null. The rule is skipped if any of
    ``columns`` is missing, unless ``code_if_absent`` is set: then every row fails with that code. The predicate may
    also use ``helpers`` and ``lookups``, temporary parsed or joined columns that are dropped from the result.
    """

    code: str
    columns: tuple[str, ...]
    fails: Callable[[], Column]
    severity: str = QUARANTINE
    code_if_absent: str | None = None
    helpers: tuple[Field, ...] = ()
    lookups: tuple[Lookup, ...] = ()

    def __post_init__(self) -> None:
        if self.severity not in (QUARANTINE, DISCARD):
            raise ValueError(
                f"rule {self.code}: severity must be {QUARANTINE} or {DISCARD}, not {self.severity!r}"
            )
        for code in (self.code, self.code_if_absent or self.code):
            if not code or REASON_SEPARATOR in code:
                raise ValueError(
                    f"a reason code must not be empty or contain {REASON_SEPARATOR!r}: {code!r}"
                )

    def adapted_to(self, available_columns: Sequence[str]) -> "Rule | None":
        """Return the rule to apply to a table with these columns, or ``None`` if it should be skipped."""
        if set(self.columns) <= set(available_columns):
            return self
        return (
            Rule(self.code_if_absent, (), lambda: lit(True), self.severity)
            if self.code_if_absent
            else None
        )


def _quoted_col(column: str) -> Column:
    return col(identifier(column))


def _build_value_rule(
    code: str,
    column: str,
    is_valid: Callable[[Column], Column],
    *,
    read_as: str | None = None,
    optional: bool = False,
    **options: Any,
) -> Rule:
    """Build a single-column rule. ``read_as`` parses the value for validation only; ``optional`` allows nulls."""
    if read_as is not None and read_as not in INFERABLE_TYPES:
        raise ValueError(
            f"rule {code}: read_as must be one of {', '.join(INFERABLE_TYPES)}, not {read_as!r}"
        )
    helpers = (
        (Field(f"_{column}_as_{read_as}", INFERABLE_TYPES[read_as], column),)
        if read_as
        else ()
    )

    def fails() -> Column:
        is_invalid = ~is_valid(
            _quoted_col(helpers[0].name if helpers else column)
        ).eqNullSafe(True)
        return _quoted_col(column).isNotNull() & is_invalid if optional else is_invalid

    return Rule(code, (column,), fails, helpers=helpers, **options)


def required(code: str, columns: Sequence[str], **options: Any) -> Rule:
    """Require all of ``columns`` to be non-null."""
    return Rule(
        code,
        tuple(columns),
        lambda: reduce(operator.or_, (_quoted_col(c).isNull() for c in columns)),
        **options,
    )


def in_range(
    code: str, column: str, minimum: Any, maximum: Any, **options: Any
) -> Rule:
    """Require the value to be between ``minimum`` and ``maximum``, inclusive."""
    return _build_value_rule(
        code, column, lambda value: value.between(minimum, maximum), **options
    )


def allowed_values(
    code: str, column: str, values: Sequence[Any], **options: Any
) -> Rule:
    """Require the value to be one of ``values``."""
    return _build_value_rule(
        code, column, lambda value: value.isin(list(values)), **options
    )


def matches(code: str, column: str, pattern: str, **options: Any) -> Rule:
    """Require the entire value to match a regular expression."""
    return _build_value_rule(
        code, column, lambda value: value.rlike(rf"\A(?:{pattern})\z"), **options
    )


def readable(code: str, column: str, read_as: str, **options: Any) -> Rule:
    """Require the string to parse as the type ``read_as``: ``integer``, ``day`` or ``time``."""
    return _build_value_rule(
        code, column, lambda value: value.isNotNull(), read_as=read_as, **options
    )


def at_most(
    code: str, column: str, limit_column: str, slack: int = 0, **options: Any
) -> Rule:
    """Require the value to be at most ``limit_column`` plus ``slack``. The row passes if either column is null."""
    return Rule(
        code,
        (column, limit_column),
        lambda: _quoted_col(column) > _quoted_col(limit_column) + slack,
        **options,
    )


def depends_on(
    code: str,
    column: str,
    determinant: str,
    usual: Mapping[str, str] | str,
    **options: Any,
) -> Rule:
    """Check a functional dependency: the column's label must match the determinant's entry in ``usual``, if any.

    ``usual`` is a mapping, or the path of a Parquet table of any size with the columns ``given`` and ``usual``.
    Text must already be normalised. Missing labels pass, and long labels are listed by their ``stand_in`` hash.
    """
    determinant_field, dependent_field = helpers = tuple(
        Field(f"_{name}_as_label", TIDY_LABEL, name) for name in (determinant, column)
    )
    lookups = ()
    if isinstance(usual, str):
        digest = hashlib.sha256(json.dumps([determinant, usual]).encode()).hexdigest()
        lookups = (Lookup(f"_usual_{digest}", determinant_field.name, usual),)

    def expected_labels() -> Column:
        if lookups:
            return _quoted_col(lookups[0].name)
        label_map = from_json(lit(json.dumps(usual)), "map<string, string>")
        return array(try_element_at(label_map, stand_in(determinant_field.name)))

    def fails() -> Column:
        return (_quoted_col(dependent_field.name) != UNKNOWN) & ~array_contains(
            expected_labels(), stand_in(dependent_field.name)
        )

    return Rule(
        code, (column, determinant), fails, helpers=helpers, lookups=lookups, **options
    )


_CHECKS = {
    check.__name__: check
    for check in (
        required,
        in_range,
        allowed_values,
        matches,
        readable,
        at_most,
        depends_on,
    )
}


def rules_from_config(entries: Iterable[Mapping[str, Any]]) -> list[Rule]:
    """Build rules from config entries, such as a parsed JSON list, preserving their order.

    An entry's ``check`` names one of this module's rule builders, and its other keys are that builder's arguments.
    """
    rules = []
    for entry in entries:
        kwargs = dict(entry)
        check = kwargs.pop("check", None)
        if check not in _CHECKS:
            raise ValueError(
                f"rule {entry.get('code')}: check must be one of {', '.join(_CHECKS)}, not {check!r}"
            )
        try:
            rules.append(_CHECKS[check](**kwargs))
        except TypeError as error:
            raise ValueError(f"rule {entry.get('code')}: {error}") from error
    return rules
