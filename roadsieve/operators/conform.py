"""Conform raw string columns to a typed schema: validate, select, trim and parse."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when
from pyspark.sql.types import StringType

from roadsieve.functions import numbers, temporal, text
from roadsieve.functions.quoting import identifier

_COLUMNS_PER_METHOD = 4


class MissingColumnsError(KeyError):
    """Raised when a table lacks required columns; ``missing`` lists all of them."""

    def __init__(self, missing: Sequence[str]):
        super().__init__(missing)
        self.missing = list(missing)

    def __str__(self) -> str:
        return f"required columns are missing: {', '.join(self.missing)}"


@dataclass(frozen=True)
class FieldType:
    """A parser for raw strings and the SQL type it produces."""

    sql_type: str
    read: Callable[[str], Column]


RAW = FieldType("string", col)
TEXT = FieldType("string", text.tidy)
LABEL = FieldType("string", text.label)
TIDY_LABEL = FieldType("string", partial(text.label, is_tidy=True))
INTEGER = FieldType("bigint", numbers.integer)
DAY = FieldType("date", temporal.day)
TIME = FieldType("string", temporal.time_of_day)

# Types for which parsing can fail, keyed by the names used in configs and reports.
INFERABLE_TYPES = {"integer": INTEGER, "day": DAY, "time": TIME}


def infer_value_type(column: str) -> Column:
    """Return the name of the first type in ``INFERABLE_TYPES`` that the value parses as, falling back to ``text``."""
    inferred = coalesce(
        *(
            when(field_type.read(column).isNotNull(), name)
            for name, field_type in INFERABLE_TYPES.items()
        ),
        lit("text"),
    )
    return when(col(identifier(column)).rlike("[0-9]"), inferred).otherwise("text")


@dataclass(frozen=True)
class Field:
    """A typed column parsed from the raw column ``source``, which defaults to ``name``."""

    name: str
    kind: FieldType = TEXT
    source: str | None = None

    def value(self) -> Column:
        return self.kind.read(self.source or self.name)


def labels(*names: str) -> list[Field]:
    """Return a categorical field for each named column."""
    return [Field(name, LABEL) for name in names]


def require_columns(
    available_columns: Sequence[str], required_columns: Iterable[str]
) -> None:
    """Raise ``MissingColumnsError`` if any required column is missing. Unlike Spark, this is case-sensitive."""
    missing = [name for name in required_columns if name not in available_columns]
    if missing:
        raise MissingColumnsError(missing)


def select_renamed(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``renames`` (old name to new name), in mapping order.

    Columns are resolved by position, so a duplicate name resolves to its first occurrence, and names that differ
    only in case are not ambiguous.
    """
    columns = df.columns
    require_columns(columns, renames)
    positional_df = df.toDF(*(f"_{position}" for position in range(len(columns))))
    return positional_df.selectExpr(
        *(f"_{columns.index(old)} AS {identifier(new)}" for old, new in renames.items())
    )


def map_text_columns(df: DataFrame, transform: Callable[[str], Column]) -> DataFrame:
    """Apply ``transform`` to every string column in the schema."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: transform(name) for name in string_columns})


def trim_text_columns(df: DataFrame) -> DataFrame:
    """Strip leading and trailing Unicode whitespace from every string column."""
    return map_text_columns(df, text.trim)


def conform(
    raw_df: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns unchanged, followed by the typed ``fields``. Rows are not validated or dropped."""
    parsed = {
        f"_{field.name}": field.value()
        for field in fields
        if field.kind not in (RAW, TEXT)
    }
    columns = (
        (
            col(identifier(f"_{field.name}"))
            if f"_{field.name}" in parsed
            else field.value()
        ).alias(field.name)
        for field in fields
    )
    return with_computed_columns(raw_df, parsed).select(
        *map(identifier, keep), *columns
    )


def with_computed_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive expressions as new columns, each evaluated once per row in compiled code.

    Catalyst pushes a filter below a projection by inlining the projected expression into every predicate that
    references it, but it does not push down filters on generator outputs. The columns are therefore produced by
    single-row generators. Each generator also gets its own method in the generated code, which stays below the
    JVM's method size limit for compilation. Filters on other columns are still pushed down to the scan.
    """
    for batch in batched(columns.items(), _COLUMNS_PER_METHOD):
        df = df.select(
            "*", inline(array(struct(*(expr.alias(name) for name, expr in batch))))
        )
    return df
