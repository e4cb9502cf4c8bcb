"""Tests for near-duplicate detection against brute-force pairwise alignment, using synthetic texts."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from roadsieve.llm import order_minhash
from roadsieve.llm.alignment import edit_distance
from roadsieve.llm.groups import (
    EDGES_PER_TASK_SETTING,
    find_connected_components,
    join_pair_nodes,
)
from roadsieve.llm.order_minhash import drop_near_duplicates, mark_near_duplicates
from roadsieve.llm.reports import near_duplicate_classes
from roadsieve.operators.skew import HOT_ROWS_SETTING
from roadsieve.session import materialize
from roadsieve.sources import parquet
from tests.comparing import assert_rows
from tests.llm.texts import (
    collect_and_check_passthrough,
    apply_random_edits,
    levenshtein,
    generate_text,
    reference_component_ids,
    words,
)
from tests.test_physical_plans import explain_plan


def brute_force_classes(
    texts: dict[int, str | None], distance=levenshtein
) -> dict[int, int]:
    tokens_by_doc = {
        doc_id: text.lower().split()
        for doc_id, text in texts.items()
        if text and text.split()
    }
    shingles = {
        doc_id: [
            hash(tuple(tokens[start : start + 5]))
            for start in range(max(len(tokens) - 4, 1))
        ]
        for doc_id, tokens in tokens_by_doc.items()
    }
    shingle_sets = {doc_id: set(hashes) for doc_id, hashes in shingles.items()}

    def are_near_duplicates(left_id: int, right_id: int) -> bool:
        limit = max(len(shingles[left_id]), len(shingles[right_id])) // 5
        if (
            abs(len(shingles[left_id]) - len(shingles[right_id])) > limit
            or len(shingle_sets[left_id] - shingle_sets[right_id]) > limit
        ):
            return False
        return distance(shingles[left_id], shingles[right_id]) <= limit

    return reference_component_ids(
        texts,
        (pair for pair in combinations(shingles, 2) if are_near_duplicates(*pair)),
    )


def compute_duplicate_classes(
    documents, texts: dict[int, str | None]
) -> dict[int, int]:
    return {
        row.doc_id: row.class_id
        for row in collect_and_check_passthrough(
            mark_near_duplicates(documents(texts.items()))
        )
    }


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=14),
    st.lists(st.integers(0, 2), max_size=14),
    st.integers(0, 15),
)
def test_banded_edit_distance_matches_levenshtein_within_limit(left, right, limit):
    distance = levenshtein(left, right)
    assert edit_distance(np.array(left), np.array(right), limit) == (
        distance if distance <= limit else None
    )


def test_similarity_is_sensitive_to_order_and_repetition(documents):
    rng = random.Random(1)
    first = generate_text(rng, 100)
    second = generate_text(rng, 100)
    tokens = words(rng, 54)
    texts = {
        1: f"{first} {second}",
        2: f"{second} {first}",
        3: f"{first}\n\t{second}".replace("a", "A"),
        4: first,
        5: f"{first} {first}",
        6: " ".join(tokens),
        7: " ".join(tokens[:44]),
        8: " ".join(tokens[11:]),
    }
    assert compute_duplicate_classes(documents, texts) == {
        1: 1,
        2: 2,
        3: 1,
        4: 4,
        5: 5,
        6: 6,
        7: 6,
        8: 8,
    }


def test_large_clusters_and_shared_prefixes_match_brute_force(documents, as_if_large):
    rng = random.Random(2)
    base = words(rng, 70)
    shared_prefix = words(rng, 40)
    vocabulary = words(rng, 500)
    texts = [
        apply_random_edits(rng, base, rng.randint(2, 6), vocabulary) for _ in range(150)
    ]
    for _ in range(150):
        texts.append(shared_prefix + words(rng, 14))
        texts += [
            apply_random_edits(rng, texts[-1], 1, vocabulary)
            for _ in range(rng.randint(0, 1))
        ]
    texts.append(words(rng, 60))
    texts += (apply_random_edits(rng, texts[-1], 2, vocabulary) for _ in range(40))
    rng.shuffle(texts)
    texts_by_id = {doc_id: " ".join(text) for doc_id, text in enumerate(texts)}
    expected = brute_force_classes(texts_by_id)
    assert compute_duplicate_classes(documents, texts_by_id) == expected
    assert 150 < len(set(expected.values())) < len(texts) - 150


def test_edge_case_rows(documents):
    rng = random.Random(3)
    long_doc_tokens = words(rng, 120_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "two words"),
        (6, "Two  words"),
        (7, "words two"),
    ]
    rows += [
        (5, "two words"),
        (None, "two words"),
        (None, None),
        (9, " ".join(long_doc_tokens)),
    ]
    rows += [
        (8, " ".join(apply_random_edits(rng, long_doc_tokens, 200, ["x"]))),
        (7, "another text"),
    ]
    docs = documents(rows).withColumn("kept", lit("mine"))
    deduplicated_rows = collect_and_check_passthrough(drop_near_duplicates(docs))
    assert sorted(row.doc_id or 0 for row in deduplicated_rows) == [
        0,
        0,
        1,
        2,
        3,
        4,
        5,
        7,
        8,
    ]
    assert {row.kept for row in deduplicated_rows} == {"mine"}


def test_empty_input(documents):
    assert drop_near_duplicates(documents([])).collect() == []


@pytest.mark.parametrize(
    ("sizes", "used"), [((4096, 0), (128, 128)), ((16, 10_000), (16, 128))]
)
def test_caps_batch_sizes_and_restores_session_config(
    spark, documents, configure, monkeypatch, sizes, used
):
    keys = (
        "spark.sql.parquet.columnarReaderBatchSize",
        "spark.sql.execution.arrow.maxRecordsPerBatch",
    )
    docs = documents((doc_id, f"text {doc_id % 500}") for doc_id in range(1000))
    configure(dict(zip(keys, sizes)))
    original_store = parquet.store
    original_sketch = order_minhash._sketch
    observed_sizes = set()

    def get_batch_sizes() -> tuple[int, ...]:
        return tuple(int(spark.conf.get(key)) for key in keys)

    def store_spy(*args):
        observed_sizes.add(get_batch_sizes())
        return original_store(*args)

    def sketch_spy(texts, **kwargs):
        if len(texts) > used[1]:
            raise ValueError(f"{len(texts)} texts at once")
        return original_sketch(texts, **kwargs)

    monkeypatch.setattr(parquet, "store", store_spy)
    monkeypatch.setattr(order_minhash, "_sketch", sketch_spy)
    classes_df = mark_near_duplicates(docs).select("doc_id", "class_id")
    assert_rows(classes_df, [(doc_id, doc_id % 500) for doc_id in range(1000)])
    assert observed_sizes == {used} and get_batch_sizes() == sizes


def test_contracts_graph_when_edges_exceed_task_limit(table, configure):
    configure({EDGES_PER_TASK_SETTING: 40})
    nodes = random.Random(4).sample(range(1000), 200)
    edges = [
        edge for index, edge in enumerate(zip(nodes, nodes[1:])) if index % 70 != 69
    ]
    components_df = find_connected_components(
        table("one bigint, other bigint", *edges), materialize
    )
    assert_rows(components_df, list(reference_component_ids(nodes, edges).items()))


@pytest.mark.parametrize("pivot", [0, 1000, 1999])
def test_skewed_pair_join_is_salted_without_broadcast(spark, configure, pivot):
    configure(
        {
            HOT_ROWS_SETTING: 5,
            "spark.sql.shuffle.partitions": 8,
            "spark.sql.adaptive.enabled": "false",
        }
    )
    nodes_df = spark.range(2000).selectExpr("id", "-id AS value")
    pairs_df = nodes_df.selectExpr(
        f"least(id, {pivot}) AS left", f"greatest(id, {pivot}) AS right"
    )
    joined_df = join_pair_nodes(pairs_df, nodes_df)
    expected = [(left, right, -left, -right) for left, right in pairs_df.collect()]
    assert_rows(
        joined_df.select("left", "right", "left_value", "right_value"), expected
    )
    assert "Broadcast" not in explain_plan(joined_df) and "_salt" in explain_plan(
        joined_df
    )
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 800
    )


def test_report_on_sample_corpus(spark, sample_corpus, sample_texts):
    def compute_unbanded_distance(left: list[int], right: list[int]) -> int:
        return edit_distance(np.array(left), np.array(right), len(left) + len(right))

    expected = brute_force_classes(sample_texts, compute_unbanded_distance)
    rows = [
        (doc_id, class_id, doc_id == class_id) for doc_id, class_id in expected.items()
    ]
    assert_rows(near_duplicate_classes(spark, sample_corpus), rows)
