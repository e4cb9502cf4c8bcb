"""Graph helpers for id pairs: node attribute joins and connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsieve.operators.components import (
    contract_graph,
    compose_leader_mappings,
    aggregate_by_component,
)
from roadsieve.operators.skew import find_hot_keys, salted_join
from roadsieve.session import Materializer

# Maximum number of edges a task may hold in memory; the default uses about 60 MB.
EDGES_PER_TASK_SETTING = "spark.roadsieve.linksPerTask"
DEFAULT_EDGES_PER_TASK = 500_000


def join_pair_nodes(pairs_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Join node columns to materialized ``(left, right)`` pairs, prefixed with ``left_`` and ``right_``.

    Hot keys (nodes in a large fraction of the pairs) are salted. Spark would not detect this skew, because pair rows
    are small before the join. Nodes are never broadcast: near duplicates compress so well that their stored size
    underestimates their in-memory size.
    """
    joined_df = pairs_df
    for side, other_side in (("left", "right"), ("right", "left")):
        prefixed_df = nodes_df.toDF(
            *(side if name == "id" else f"{side}_{name}" for name in nodes_df.columns)
        )
        joined_df = salted_join(
            joined_df,
            prefixed_df.hint("merge"),
            [side],
            find_hot_keys(pairs_df, [side]),
            spread_by=other_side,
        )
    return joined_df


def find_connected_components(
    edges_df: DataFrame, materialize_temp: Materializer, iteration: int = 0
) -> DataFrame:
    """Map each ``node`` in the ``(node, neighbour)`` edges to its ``leader``, the smallest id in its component.

    The graph is contracted in parallel until the remaining edges fit within the per-task limit. A single task then
    resolves them, which avoids a long tail of nearly empty iterations.
    """
    edges_df = materialize_temp(
        edges_df.toDF("node", "neighbour").filter("node != neighbour")
    )
    if edges_df.count() <= int(
        edges_df.sparkSession.conf.get(
            EDGES_PER_TASK_SETTING, str(DEFAULT_EDGES_PER_TASK)
        )
    ):
        return materialize_temp(
            edges_df.coalesce(1).mapInArrow(
                _resolve_partition_components, "node long, leader long"
            )
        )
    leaders_df, remaining_edges_df = contract_graph(edges_df, iteration)
    components_df = compose_leader_mappings(
        leaders_df,
        find_connected_components(remaining_edges_df, materialize_temp, iteration + 1),
    )
    return materialize_temp(
        aggregate_by_component(components_df, F.min("node").alias("smallest")).toDF(
            "node", "leader"
        )
    )


def find_local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes and the smallest node in each one's component, using hooking and pointer jumping."""
    nodes, endpoint_idx = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(endpoint_idx, 2)
    roots = np.arange(len(nodes))
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return nodes, nodes[roots]


def _resolve_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(edge_batches).columns
        )
        yield pa.record_batch(
            list(find_local_components(*endpoints)), ["node", "leader"]
        )
