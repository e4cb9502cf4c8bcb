"""Shared helpers for selecting document inputs and joining operator results back to them.

Each operator works on a narrow projection and returns the input rows with its result columns added. Other columns
pass through regardless of name, except that a result column overwrites an input column with the same name.
"""

from collections.abc import Callable, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct, xxhash64

from roadsieve.functions.quoting import identifier

# Composite key that identifies and orders documents, even when different texts share an id.
DOCUMENT_KEY_COLUMNS = ["id", "tag"]


def column(name: str) -> Column:
    """Reference a column by its literal name, quoting any special characters."""
    return col(identifier(name))


def document_key(id_col: str, text_col: str) -> dict[str, Column]:
    """Build the ``DOCUMENT_KEY_COLUMNS`` expressions from the input id and text columns."""
    return {"id": column(id_col).cast("long"), "tag": F.hash(column(text_col))}


def content_key(id_col: str, text_col: str) -> dict[str, Column]:
    """Build ``DOCUMENT_KEY_COLUMNS`` for results that depend only on the text. The id, if any, is only a salt."""
    return {"id": xxhash64(column(id_col)), "tag": xxhash64(column(text_col))}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression to its mapping key, for use in a ``select``."""
    return [expr.alias(name) for name, expr in columns.items()]


def select_valid_documents(docs_df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``id``, ``tag`` and ``text`` for rows whose id and text are both non-null."""
    texts_df = docs_df.select(
        *alias_columns(document_key(id_col, text_col)), column(text_col).alias("text")
    )
    return texts_df.filter("id IS NOT NULL AND text IS NOT NULL")


def join_results(
    docs_df: DataFrame,
    results_df: DataFrame,
    join_key: Mapping[str, Column],
    build_result_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``results_df`` to the documents and add the columns returned by ``build_result_columns``.

    The callback receives the result row as a struct, null if unmatched. ``results_df`` must be unique on the join key.
    """
    result_col, key_prefix = (
        f"{prefix}_{uuid4().hex}" for prefix in ("finding", "key")
    )
    # Compute the key before the join to avoid shuffling text that is only needed for the key.
    key_columns = {f"{key_prefix}_{field}": expr for field, expr in join_key.items()}
    join_conditions = [
        col(result_col)[field] == col(name)
        for field, name in zip(join_key, key_columns)
    ]
    joined_df = docs_df.withColumns(key_columns).join(
        results_df.select(struct("*").alias(result_col)), join_conditions, "left"
    )
    return joined_df.withColumns(build_result_columns(col(result_col))).drop(
        result_col, *key_columns
    )


def run_preserving_columns(
    docs_df: DataFrame,
    result_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a transform that adds ``result_cols`` and return only the input columns, even if their names collide."""
    temp_names = {
        name: f"own_{uuid4().hex}"
        for name in docs_df.columns
        if name.lower() in result_cols
    }
    transformed_df = transform(docs_df.withColumnsRenamed(temp_names))
    return transformed_df.select(
        *(column(temp_names.get(name, name)).alias(name) for name in docs_df.columns)
    )


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate a costly ``expr`` once and pass it to ``func``. Spark otherwise recomputes it per element in lambdas."""
    return F.transform(array(expr), func)[0]


def fingerprint(*columns: Column | str) -> list[Column]:
    """Return two independent hashes, ``high`` and ``low``. A single 64-bit hash would collide in a large corpus."""
    return [xxhash64(*columns).alias("high"), xxhash64(lit(1), *columns).alias("low")]
