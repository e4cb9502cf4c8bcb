"""Exact search for near-duplicate embeddings using dual cover tree traversal.

Spark builds and traverses the top levels of each label's tree. A cell that is too large for one task is split using
a few of its vectors as centres, and cell pairs are pruned if their centres are further apart than the threshold plus
both covering radii. Each leaf cell becomes a ``CoverTree``, and each candidate pair of trees is traversed in a task.
Identical vectors are deduplicated first, and tasks emit link counts and a spanning forest instead of every pair.

Pruning efficiency depends on the vectors' intrinsic dimension. For unstructured vectors the cost is quadratic in the
number of vectors per label, as with any exact method, but each unit of work stays bounded in size.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_repeat,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    first,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    row_number,
    size,
    sqrt,
    struct,
    to_json,
    transform,
    xxhash64,
    zeroifnull,
    zip_with,
)

from roadsieve.llm.cover_tree import CoverTree, find_close_pairs, cosine_to_max_distance
from roadsieve.llm.documents import column, join_results
from roadsieve.llm.groups import find_connected_components, find_local_components
from roadsieve.operators.skew import skew_join
from roadsieve.session import Materializer, materialize, temporary_tables

MIN_COSINE = 0.98
CELL_ROWS = 1536

_MAX_CHILDREN = 16
_TREE_SCHEMA = (
    "cell string, id array<long>, tag array<long>, copies array<long>, points array<double>,"
    " centre array<long>, radius array<double>, first_child array<long>, n_children array<long>"
)


def mark_similar_vectors(
    vectors_df: DataFrame,
    *,
    min_cosine: float = MIN_COSINE,
    cell_rows: int = CELL_ROWS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Link vectors with the same label whose double-precision cosine similarity is at least ``min_cosine``.

    Adds ``n_links`` (the number of other rows linked directly), ``component_id`` (the smallest id in the row's
    connected component) and ``kept`` (whether the row's id equals ``component_id``).

    A row has no links if its id, label or vector is null, or if the vector is empty, zero, or contains a null or
    non-finite value. Vectors of different lengths are not compared. Duplicate rows link to each other, and rows
    that share an id form a single graph node.
    """
    cell = _root_cell(label_col, vector_col)
    vector = column(vector_col)
    join_key = {"id": column(id_col).cast("long"), "given": xxhash64(cell, vector)}
    with temporary_tables(vectors_df.sparkSession) as materialize_temp:
        normalized_df = materialize_temp(
            _normalize_valid_vectors(vectors_df, id_col, vector_col, label_col)
        )
        points_df = materialize_temp(_deduplicate_vectors(normalized_df))
        tree_pairs_df = _build_tree_pairs(
            points_df, min_cosine, cell_rows, materialize_temp
        )
        summarize = partial(_summarize_links, min_cosine=min_cosine)
        link_summary_df = materialize_temp(
            tree_pairs_df.mapInArrow(
                summarize, "id long, tag long, n long, leader long"
            )
        )
        components_df = find_connected_components(
            link_summary_df.select("id", "leader"), materialize_temp
        ).toDF("id", "leader")
        linked_df = materialize_temp(
            points_df.join(
                link_summary_df.groupBy("id", "tag").agg(F.sum("n").alias("n")),
                ["id", "tag"],
                "left",
            )
            .join(components_df, "id", "left")
            .selectExpr(
                "tag",
                "check",
                "copies",
                "zeroifnull(n) + copies - 1 AS n",
                "coalesce(leader, id) AS leader",
            )
            .filter("n > 0")
        )
        results_df = materialize(
            skew_join(
                normalized_df.drop("unit"),
                linked_df,
                ["tag", "check"],
                counted_in="copies",
            )
            .select(
                *join_key,
                "n",
                F.min("leader").over(Window.partitionBy("id")).alias("leader"),
            )
            .distinct()
        )

    def build_result_columns(result: Column) -> dict[str, Column]:
        component_id = coalesce(result["leader"], join_key["id"])
        return {
            "n_links": zeroifnull(result["n"]),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(join_key["id"]),
        }

    return join_results(vectors_df, results_df, join_key, build_result_columns)


def find_similar_pairs(
    vectors_df: DataFrame,
    *,
    min_cosine: float = MIN_COSINE,
    cell_rows: int = CELL_ROWS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Return the links of ``mark_similar_vectors`` as ``left_id``, ``right_id`` and ``cosine``, smaller id first.

    Identical vectors are deduplicated and represented by their smallest id.
    """
    with temporary_tables(vectors_df.sparkSession) as materialize_temp:
        points_df = materialize_temp(
            _deduplicate_vectors(
                _normalize_valid_vectors(vectors_df, id_col, vector_col, label_col)
            )
        )
        tree_pairs_df = _build_tree_pairs(
            points_df, min_cosine, cell_rows, materialize_temp
        )
        return materialize(
            tree_pairs_df.mapInArrow(
                partial(_emit_pair_batches, min_cosine=min_cosine),
                "left_id long, right_id long, cosine double",
            )
        )


def _root_cell(label_col: str, vector_col: str) -> Column:
    return to_json(
        F.array(
            column(label_col).cast("string"), size(column(vector_col)).cast("string")
        )
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _euclidean_distance(left: Column, right: Column) -> Column:
    return sqrt(_array_sum(zip_with(left, right, lambda a, b: (a - b) * (a - b))))


def _divide_vector(vector: Column, divisor: Column) -> Column:
    return zip_with(vector, array_repeat(divisor, size(vector)), lambda a, b: a / b)


def _normalize_valid_vectors(
    vectors_df: DataFrame, id_col: str, vector_col: str, label_col: str
) -> DataFrame:
    """Return valid rows with their L2-normalized ``unit`` vector and its two hashes, ``tag`` and ``check``."""
    cell = _root_cell(label_col, vector_col)
    vector = column(vector_col)
    unit = col("unit")
    max_abs = greatest(array_max(unit), -array_min(unit))
    return (
        vectors_df.filter(column(id_col).isNotNull() & column(label_col).isNotNull())
        .select(
            column(id_col).cast("long").alias("id"),
            cell.alias("cell"),
            xxhash64(cell, vector).alias("given"),
            vector.cast("array<double>").alias("unit"),
        )
        .filter(forall(unit, isnotnull) & (max_abs > 0) & (max_abs < float("inf")))
        # Scale by the largest absolute value first to avoid overflow or underflow when squaring.
        .withColumn("unit", _divide_vector(unit, max_abs))
        .withColumn(
            "unit",
            _divide_vector(unit, sqrt(_array_sum(transform(unit, lambda x: x * x)))),
        )
        .withColumns({"tag": xxhash64("cell", unit), "check": xxhash64(unit, "cell")})
    )


def _deduplicate_vectors(normalized_df: DataFrame) -> DataFrame:
    return normalized_df.groupBy("cell", "tag", "check").agg(
        F.min("id").alias("id"), count("*").alias("copies"), first("unit").alias("unit")
    )


def _build_tree_pairs(
    points_df: DataFrame,
    min_cosine: float,
    cell_rows: int,
    materialize_temp: Materializer,
) -> DataFrame:
    """Return the ``left`` and ``right`` cover trees for every candidate cell pair, including self-pairs."""
    if not -1 <= min_cosine <= 1 or cell_rows < 1:
        raise ValueError(
            "min_cosine must lie between -1 and 1, and cell_rows must be positive"
        )
    cells_df = materialize_temp(points_df.groupBy("cell").count())
    pairs_df = cells_df.selectExpr("cell AS left", "cell AS right")
    # Unit vectors are at most 2 apart, so a radius of 2 around any of them covers the whole root cell.
    bounds_df = points_df.groupBy("cell").agg(
        first("unit").alias("centre"), lit(2.0).alias("radius")
    )
    leaf_point_dfs = []
    while not (
        oversized_df := cells_df.select("cell", "count").filter(
            col("count") > cell_rows
        )
    ).isEmpty():
        leaf_point_dfs.append(
            skew_join(
                points_df, oversized_df, ["cell"], "left_anti", counted_in="count"
            )
        )
        reassigned_df = materialize_temp(
            _split_oversized_cells(points_df, oversized_df, cell_rows, materialize_temp)
        )
        cells_df = materialize_temp(
            reassigned_df.groupBy("parent", "cell").agg(
                count("*").alias("count"),
                first("centre").alias("centre"),
                F.max("distance").alias("radius"),
            )
        )
        unsplit_bounds_df = bounds_df.join(
            oversized_df, "cell", "left_anti"
        ).withColumn("parent", col("cell"))
        bounds_df = materialize_temp(
            unsplit_bounds_df.unionByName(cells_df.drop("count"))
        )
        pairs_df = materialize_temp(
            _expand_candidate_cell_pairs(
                pairs_df, bounds_df, cosine_to_max_distance(min_cosine)
            )
        )
        points_df = reassigned_df.select(points_df.columns)

    trees_df = materialize_temp(
        reduce(DataFrame.unionByName, leaf_point_dfs, points_df)
        .groupBy("cell")
        .applyInArrow(_build_tree_row, _TREE_SCHEMA)
    )
    tree_structs_df = trees_df.select("cell", struct("*"))
    return (
        pairs_df.toDF("left_cell", "right_cell")
        .join(tree_structs_df.toDF("left_cell", "left"), "left_cell")
        .join(tree_structs_df.toDF("right_cell", "right"), "right_cell")
        .select("left", "right")
    )


def _split_oversized_cells(
    points_df: DataFrame,
    oversized_df: DataFrame,
    cell_rows: int,
    materialize_temp: Materializer,
) -> DataFrame:
    """Sample child centres from each oversized cell and reassign its vectors to the nearest child."""
    n_children = least(ceil(1.5 * col("count") / cell_rows), lit(_MAX_CHILDREN)).cast(
        "int"
    )
    centres_df = materialize_temp(
        points_df.withColumn(
            "rank", row_number().over(Window.partitionBy("cell").orderBy("tag"))
        )
        .filter(col("rank") <= _MAX_CHILDREN)
        .join(oversized_df, "cell")
        .filter(col("rank") <= n_children)
        .groupBy("cell", "count")
        .agg(array_sort(collect_list("unit")).alias("centres"))
    )

    def score_centre(centre: Column, child_idx: Column) -> Column:
        distance = _euclidean_distance(col("unit"), centre).alias("distance")
        return struct(
            distance,
            F.hash("cell", "tag", child_idx).alias("tie"),
            child_idx.alias("child"),
        )

    return (
        skew_join(points_df, centres_df, ["cell"], spread_by="tag", counted_in="count")
        .withColumns(
            {
                "nearest": array_min(transform("centres", score_centre)),
                "parent": col("cell"),
            }
        )
        .withColumn("cell", concat_ws("/", "cell", "nearest.child"))
        .select(
            *points_df.columns,
            "parent",
            "nearest.distance",
            expr("centres[nearest.child] AS centre"),
        )
    )


def _expand_candidate_cell_pairs(
    pairs_df: DataFrame, bounds_df: DataFrame, max_distance: float
) -> DataFrame:
    """Run one dual-tree traversal step: expand cell pairs into child pairs and prune them by covering radius."""

    def select_children(side: str) -> DataFrame:
        return bounds_df.select(
            col("parent").alias(side),
            struct("cell", "centre", "radius").alias(f"{side}_child"),
        )

    left = col("left_child")
    right = col("right_child")
    return (
        pairs_df.join(select_children("left"), "left")
        .join(select_children("right"), "right")
        .filter((col("left") != col("right")) | (left["cell"] <= right["cell"]))
        .filter(
            _euclidean_distance(left["centre"], right["centre"])
            <= max_distance + left["radius"] + right["radius"]
        )
        .select(left["cell"].alias("left"), right["cell"].alias("right"))
    )


def _build_tree_row(cell: pa.Table) -> pa.Table:
    tree = CoverTree.build(
        cell["unit"].combine_chunks().flatten().to_numpy().reshape(len(cell), -1)
    )
    arrays = {
        name: cell[name].to_numpy() for name in ("id", "tag", "copies")
    } | tree._asdict()
    return pa.table(
        {
            "cell": cell["cell"][:1],
            **{name: [array.ravel()] for name, array in arrays.items()},
        }
    )


def _traverse_tree_pairs(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each tree pair's ``id``, ``tag`` and ``copies`` arrays, plus the indices and cosines of its links."""

    def deserialize_tree(row: pa.StructScalar) -> CoverTree:
        points, *node_arrays = (
            row[name].values.to_numpy() for name in CoverTree._fields
        )
        return CoverTree(points.reshape(len(row["id"]), -1), *node_arrays)

    for left, right in (pair for batch in batches for pair in zip(*batch.columns)):
        left_idx, right_idx, cosines = map(
            np.concatenate,
            zip(
                *find_close_pairs(
                    deserialize_tree(left), deserialize_tree(right), min_cosine
                )
            ),
        )
        if left["cell"] == right["cell"]:
            left_idx, right_idx, cosines = (
                values[left_idx < right_idx]
                for values in (left_idx, right_idx, cosines)
            )
        else:
            right_idx = right_idx + len(left["id"])
        metadata = {
            name: np.concatenate([left[name].values, right[name].values])
            for name in ("id", "tag", "copies")
        }
        yield metadata, left_idx, right_idx, cosines


def _emit_pair_batches(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    for metadata, left_idx, right_idx, cosines in _traverse_tree_pairs(
        batches, min_cosine
    ):
        min_ids, max_ids = np.sort(
            [metadata["id"][left_idx], metadata["id"][right_idx]], axis=0
        )
        yield pa.record_batch(
            {"left_id": min_ids, "right_id": max_ids, "cosine": cosines}
        )


def _summarize_links(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """For each tree pair, yield every linked vector's link count ``n`` and the smallest id in its local component."""
    for metadata, left_idx, right_idx, _ in _traverse_tree_pairs(batches, min_cosine):
        ids, copies = metadata["id"], metadata["copies"]
        link_counts = np.bincount(left_idx, copies[right_idx], len(ids)) + np.bincount(
            right_idx, copies[left_idx], len(ids)
        )
        linked_idx, roots = find_local_components(left_idx, right_idx)
        min_ids = ids.copy()
        np.minimum.at(min_ids, roots, ids[linked_idx])
        yield pa.record_batch(
            [
                ids[linked_idx],
                metadata["tag"][linked_idx],
                link_counts[linked_idx].astype(np.int64),
                min_ids[roots],
            ],
            ["id", "tag", "n", "leader"],
        )
