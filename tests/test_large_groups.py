"""Compare skew-handling operators with brute-force reference implementations on small datasets."""

import itertools
import random
import statistics
import time
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, spark_partition_id

from roadsieve.operators import bloom
from roadsieve.operators.components import connected_components, link_by_shared_key
from roadsieve.operators.grouping import (
    latest_per_key,
    median,
    quantile,
    ranked_histogram,
    top_per_group,
)
from roadsieve.operators.ordered import (
    SLICE_COLUMN,
    with_range_slices,
    with_running_aggregate,
)
from roadsieve.operators.skew import find_hot_keys, skew_join
from roadsieve.operators.spelling import one_edit_keys
from roadsieve.operators.versions import version_history
from roadsieve.plans.matching.makes import make_spelling_clusters
from tests.archives import vehicle, write_archive
from tests.comparing import assert_rows, rows_of


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("spread_by", [None, "n"])
def test_salted_join_matches_unsalted_join(table, as_if_large, how, spread_by):
    left_df = table(
        "k bigint, n bigint", *[([1, 1, None, 2, n][n % 5], n) for n in range(100)]
    )
    right_df = table(
        "k int, note string", (1, "a"), (1, "b"), (None, "c"), (4, "d"), (1_000, "e")
    )
    assert_rows(
        skew_join(left_df, right_df, ["k"], how, spread_by=spread_by),
        rows_of(left_df.join(right_df, "k", how)),
    )


def test_salted_join_distributes_hot_key_across_partitions(
    spark, as_if_large, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(3_200, numPartitions=32).selectExpr("if(id % 2 = 0, 0, id) AS id")
    joined_df = skew_join(df, spark.range(3_200), ["id"])
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3_200 and max(partition_sizes) < 800


def test_salt_bucket_count_scales_with_hot_key_size(spark, as_if_large, configure):
    configure({"spark.sql.shuffle.partitions": 4_000})
    sizes_df = spark.range(3_000, numPartitions=1).selectExpr(
        "id", "if(id = 0, 10000000, if(id < 1500, 10000, 1)) AS n"
    )
    num_buckets = find_hot_keys(sizes_df, ["id"], weight="n").pieces
    assert_rows(
        sizes_df.groupBy("n", num_buckets).count(),
        [(10_000_000, 4_096, 1), (10_000, 4, 1_499), (1, 1, 1_500)],
    )


def test_salting_is_deterministic_when_task_retry_reorders_rows(
    spark, as_if_large, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})

    def get_partition_assignments(value_expr):
        df = spark.range(800, numPartitions=8).selectExpr(
            "id DIV 800 AS id", f"{value_expr} AS n"
        )
        return rows_of(
            skew_join(df, spark.range(1), ["id"]).select("n", spark_partition_id())
        )

    assert get_partition_assignments("id") == get_partition_assignments(
        "id DIV 100 * 100 + 99 - id % 100"
    )


def test_salted_join_rejects_unsupported_join_type(spark):
    with pytest.raises(ValueError):
        skew_join(spark.range(1), spark.range(1), ["id"], "full")


def test_latest_per_key_preserves_entire_row(table):
    df = table(
        "row_id bigint, k int, a string, b string",
        (2, 1, None, "new"),
        (1, 1, "old", "old"),
        (0, None, "x"),
    )
    assert_rows(
        latest_per_key(df, ["k"], count("*")),
        [(2, 1, None, "new", 2), (0, None, "x", None, 1)],
    )


def test_top_per_group_rejects_limit_above_pushdown_threshold(spark):
    with pytest.raises(ValueError):
        top_per_group(spark.range(1), ["id"], [col("id")], 1_001, "rank")


def test_histogram_quantiles_are_exact(table):
    rng = random.Random(0)
    groups = {size: sorted(rng.choices(range(-3, 6), k=size)) for size in range(1, 22)}
    df = table(
        "k int, n int",
        *[(k, n) for k, values in groups.items() for n in [*values, None]],
    )
    assert_rows(
        ranked_histogram(df, ["k"], "n")
        .groupBy("k")
        .agg(quantile("n", 9, 10), median("n")),
        [
            (k, values[-(-9 * k // 10) - 1], float(statistics.median(values)))
            for k, values in groups.items()
        ],
    )


def test_running_aggregate_spans_balanced_range_slices_of_skewed_values(table):
    numbers = [
        -(2**63),
        *range(500),
        *range(2**40, 2**40 + 500),
        *range(2**63 - 5, 2**63),
    ]
    df = with_range_slices(table("n bigint", *[(n,) for n in numbers]), "n")
    assert df.groupBy(SLICE_COLUMN).count().agg(F.max("count")).first()[0] < 100

    result_df = with_running_aggregate(
        df, "last", expr("if(n % 97 = 0, n, NULL)"), ["n"], include_current=False
    )
    expected = [
        (n, max((m for m in numbers if m < n and m % 97 == 0), default=None))
        for n in numbers
    ]
    assert_rows(result_df.select("n", "last"), expected)


@pytest.mark.parametrize("change_chance", [0.0, 0.02, 0.3, 1.0])
def test_hot_key_version_history_matches_sequential_scan(
    table, as_if_large, change_chance
):
    rng, note, records = random.Random(0), "a", []
    for position in range(600):
        if rng.random() < change_chance:
            note = rng.choice(
                [candidate for candidate in ("a", "b", None) if candidate != note]
            )
        key = rng.choice([1, 1, 2, 100 + position // 3])
        records.append(
            (key, note, position**3, date(2025, 1, 1) + timedelta(rng.randrange(99)))
        )

    expected = []
    for key, key_records in itertools.groupby(
        sorted(records, key=lambda record: record[0]), lambda record: record[0]
    ):
        runs = [
            list(run)
            for _, run in itertools.groupby(key_records, lambda record: record[1])
        ]
        starts = [run[0][3] for run in runs] + [None]
        expected += [
            (key, run[0][1], n + 1, starts[n], starts[n + 1], len(run))
            for n, run in enumerate(runs)
        ]

    df = table("k int, note string, position bigint, seen date", *records)
    assert_rows(version_history(df, "k", ["note"], "position", "seen"), expected)


def reference_connected_components(edges):
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return [
        (node, min(component), len(component))
        for node, component in components.items()
        if len(component) > 1
    ]


def test_long_chain_forms_single_component(table):
    edges = [(n, n + 1) for n in range(500)]
    assert_rows(
        connected_components(table("node int, neighbour int", *edges)),
        reference_connected_components(edges),
    )


def test_connected_components_with_hub_self_loops_and_duplicate_edges(
    table, as_if_large
):
    rng = random.Random(0)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(60)] * 2
    edges += [(999, leaf) for leaf in range(140, 200)] + [(500, 500)]
    assert_rows(
        connected_components(table("node int, neighbour int", *edges)),
        reference_connected_components(edges),
    )


def test_shared_key_produces_star_graph_instead_of_all_pairs(table):
    nodes_df = table(
        "id int, k string",
        *[(n, "hot") for n in range(50)],
        (50, "alone"),
        (51, None),
        (52, None),
    )
    assert_rows(
        link_by_shared_key(nodes_df, "id", ["k"]), [(n, 0) for n in range(1, 50)]
    )


def test_strings_share_blocking_key_iff_within_edit_distance_one(table):
    def get_edits(word):
        operations = itertools.product(range(len(word) + 1), ("", *"ab🚗"), (0, 1))
        return {
            word[:pos] + replacement + word[pos + num_deleted :]
            for pos, replacement, num_deleted in operations
        }

    words = [
        "".join(chars)
        for length in range(1, 5)
        for chars in itertools.product("ab🚗", repeat=length)
    ]
    df = one_edit_keys(
        table("word string", *[(word,) for word in words]), "word", "word"
    )
    pairs_df = (
        df.join(df.withColumnRenamed("word", "other"), ["position", "rest"])
        .select("word", "other")
        .distinct()
    )
    assert_rows(
        pairs_df,
        [(word, other) for word in words for other in get_edits(word) & set(words)],
    )


def test_very_long_makes_are_clustered_in_linear_time(spark, tmp_path):
    long_make = "".join(random.Random(1).choices("ABCÉ🚗", k=100_000))
    makes = [
        long_make,
        long_make,
        long_make[:60_000] + long_make[60_001:],
        f"X{long_make[1:-1]}X",
    ]
    records = [vehicle(n, 1, n, vehicle_make=make) for n, make in enumerate(makes)]
    start_time = time.monotonic()
    clusters_df = make_spelling_clusters(
        spark, write_archive(tmp_path, bronze_vehicles=records)
    )
    assert_rows(
        clusters_df,
        [
            (long_make, 2, long_make, 2),
            (makes[2], 1, long_make, 2),
            (makes[3], 1, makes[3], 1),
        ],
    )
    assert time.monotonic() - start_time < 90


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = bloom.build_bloom_filter(spark.range(0, 100_000, 2), "id", 50_000)
    assert bloom_filter.count() <= 50_000 / 32 + 1
    probed_df = bloom.probe_bloom_filter(
        spark.range(100_000), "id", bloom_filter, "maybe"
    )
    hits = dict(probed_df.groupBy(expr("id % 2 = 0")).agg(count_if("maybe")).collect())
    assert hits[True] == 50_000 and hits[False] < 150
