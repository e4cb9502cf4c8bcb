"""Synthetic text generators and reference implementations for testing the corpus operators."""

import inspect
import random
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row, SparkSession

from tests.comparing import assert_rows

CONFLICTING_COLUMNS = (
    "id",
    "tag",
    "row",
    "start",
    "n",
    "leader",
    "rank",
    "features",
    "a.b",
)


def collect_and_check_passthrough(df: DataFrame) -> list[Row]:
    """Collect the rows, asserting that column names are unique and passthrough columns are unchanged."""
    rows = df.collect()
    assert len(set(df.columns)) == len(df.columns)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices("abcdeféß語", k=rng.randint(2, 7))) for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def apply_random_edits(
    rng: random.Random, items: Sequence[str], n_edits: int, alphabet: Sequence[str]
) -> list[str]:
    result = list(items)
    for _ in range(n_edits):
        index = rng.randrange(len(result) + 1)
        result[index : index + rng.randint(0, 1)] = rng.choices(
            alphabet, k=rng.randint(0, 1)
        )
    return result


def levenshtein(left: Sequence, right: Sequence) -> int:
    costs = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_item in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_item != right_item),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def reference_component_ids(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def assert_report_matches_sql(
    spark: SparkSession, report: Callable[..., DataFrame], corpus_dir: str
) -> None:
    connection = duckdb.connect()
    for table in ("documents", "embeddings", "benchmark"):
        connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
    sql = Path(inspect.getfile(report)).with_name(f"{report.__name__}.sql").read_text()
    expected = connection.sql(sql)
    actual = report(spark, corpus_dir)
    assert actual.columns == expected.columns
    assert_rows(actual, expected.fetchall())
