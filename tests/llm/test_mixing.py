"""Tests for source mixing: min-cost flow against exhaustive search, and sample sizes against targets."""

import random
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, nullif, split, transform

from roadsieve.llm.mixing import (
    compute_capped_targets,
    solve_min_cost_flow,
    mix_sources,
)
from roadsieve.llm.reports import source_mix
from tests.llm.texts import collect_and_check_passthrough

SCHEMA = "doc_id bigint, names string, size bigint"


def run_mix_sources(docs, weights, **options):
    sources = transform(split("names", ","), lambda name: nullif(name, lit("null")))
    return mix_sources(
        docs, weights, sources=sources, size=col("size"), key=col("doc_id"), **options
    )


def test_redistributes_excess_from_capped_sources():
    sizes = {"a": 10, "b": 90, "c": 900, None: 0, "d": 5}
    weights = {"a": 5, "b": 2, "c": 1, None: 5}
    assert compute_capped_targets(sizes, weights, 1000, 3) == {
        "a": 30,
        "b": 270,
        "c": 700,
        None: 0,
        "d": 0,
    }
    assert compute_capped_targets(sizes, weights, 10**6, 3)["c"] == 2700


@pytest.mark.parametrize("seed", range(12))
def test_solver_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    patterns = rng.sample(
        [("a",), ("b",), ("c",), ("a", "b"), ("b", "c"), ("a", "c")], 3
    )
    quotas = {source: rng.randint(0, 9) for source in "abc"}
    arcs = [(pattern, source) for pattern in patterns for source in pattern]

    def score_flow(amounts) -> tuple[bool, int, int]:
        flow_by_pattern = Counter()
        flow_by_source = Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            flow_by_pattern[pattern] += amount
            flow_by_source[source] += amount
        is_feasible = (
            min(amounts) >= 0
            and max(flow_by_pattern.values()) <= 8
            and flow_by_source <= Counter(quotas)
        )
        return (
            is_feasible,
            sum(amounts),
            -sum(amount * (amount + 1) for amount in flow_by_pattern.values()),
        )

    flow = solve_min_cost_flow(dict.fromkeys(patterns, 8), quotas, max_epochs=1)
    best_score = max(
        map(
            score_flow,
            product(*(range(min(quotas[source], 8) + 1) for _, source in arcs)),
        )
    )
    assert score_flow([flow[pattern][source] for pattern, source in arcs]) == best_score


def test_overlapping_sources_meet_targets_regardless_of_partitioning(
    documents, as_if_large
):
    rng = random.Random(1)
    doc_sources = rng.choices(
        ["web", "web,news", "news,web,web", "news,law", "law"],
        [70, 10, 5, 5, 10],
        k=20_000,
    )
    docs = documents(
        [
            (doc_id, sources, rng.randint(0, 50))
            for doc_id, sources in enumerate(doc_sources)
        ],
        SCHEMA,
    )
    weights = {"web": 1, "news": 1, "law": 1}
    mix = run_mix_sources(docs, weights)
    sampled_sizes, copy_counts = Counter(), Counter()
    for row in collect_and_check_passthrough(mix.copies):
        assert row.drawn_for in row.names
        sampled_sizes[row.drawn_for] += row.size
        copy_counts[row.doc_id] += 1
    assert all(
        abs(sampled_sizes[source] - target) <= 100
        for source, target in mix.targets.items()
    )
    epochs = defaultdict(set)
    for doc_id, sources in enumerate(doc_sources):
        epochs[sources].add(copy_counts[doc_id])
    assert epochs.pop("web") == {0, 1} and all(
        counts == {2, 3} for counts in epochs.values()
    )
    assert (
        Counter(
            row.doc_id
            for row in run_mix_sources(docs.repartition(7), weights).copies.collect()
        )
        == copy_counts
    )
    assert (
        Counter(
            row.doc_id
            for row in run_mix_sources(docs, weights, seed=1).copies.collect()
        )
        != copy_counts
    )


def test_edge_case_rows(documents):
    rows = [
        (1, "null", 5),
        (1, "null", 5),
        (None, "a", 4),
        (2, "b", None),
        (3, None, 9),
        (4, "unweighted", 10**12),
    ]
    mix = run_mix_sources(
        documents(rows, SCHEMA).withColumn("draws", lit(0)), {None: 1, "a": 1, "b": 1}
    )
    actual = sorted(
        (row.doc_id or 0, row.draws) for row in collect_and_check_passthrough(mix.rows)
    )
    assert actual == [
        (0, ["a"] * 3),
        (1, [None] * 3),
        (1, [None] * 3),
        (2, []),
        (3, []),
        (4, []),
    ]


def test_empty_input(documents):
    assert run_mix_sources(documents([], SCHEMA), {"a": 1}).copies.collect() == []


def test_report_on_sample_corpus(spark, sample_corpus, sample_texts):
    rows_by_source = defaultdict(list)
    for row in source_mix(spark, sample_corpus).collect():
        assert (
            row.size == len(sample_texts[row.doc_id].encode().split())
            and row.taken <= 3 * row.size
        )
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted(sizes))
    }
    targets = compute_capped_targets(sizes, weights, sum(sizes.values()), 3)
    assert sum(map(len, rows_by_source.values())) == len(sample_texts)
    for source, rows in rows_by_source.items():
        assert {(row.source_size, row.target) for row in rows} == {
            (sizes[source], targets[source])
        }
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2 + 1
        )
