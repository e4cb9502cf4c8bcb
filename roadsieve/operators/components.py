"""Connected components by iterative graph contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020): every node takes the
label of its first neighbour in a pseudo-random order, and nodes with the same label are merged. In expectation, each
iteration shrinks the graph by a constant factor, so even a long chain takes a logarithmic number of iterations.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, xxhash64

from roadsieve.operators.skew import materialize_for_size_estimate, skew_join
from roadsieve.session import materialize


def link_by_shared_key(df: DataFrame, node_col: str, keys: list[str]) -> DataFrame:
    """Return ``(node, neighbour)`` edges that connect all nodes sharing a key.

    Each node links only to its key's smallest node, so a key with n nodes costs n edges rather than n² pairs.
    """
    hubs = df.groupBy(*keys).agg(
        F.min(node_col).alias("neighbour"), F.max(node_col).alias("_last")
    )
    shared_key_hubs = materialize(hubs.filter("neighbour != _last").drop("_last"))
    edges = skew_join(df, shared_key_hubs, keys).select(
        col(node_col).alias("node"), "neighbour"
    )
    return edges.filter("node != neighbour")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated node with its ``component`` (the smallest node in it) and ``component_size``."""
    members = find_component_leaders(edges)
    return aggregate_by_component(
        members, F.min("node").alias("component"), F.count("*").alias("component_size")
    )


def aggregate_by_component(members: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute ``aggregates`` per ``leader``, join them back to each member and drop ``leader``."""
    return skew_join(
        members,
        materialize_for_size_estimate(members.groupBy("leader").agg(*aggregates)),
        ["leader"],
    ).drop("leader")


def find_component_leaders(edges: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` to a ``leader``, the representative node of its component.

    ``edges`` has the columns ``node`` and ``neighbour``, of any sortable type. Each iteration is materialised in
    the shared directory, and no step collects a whole component in one task.
    """
    edges = _canonicalize_edges(edges)
    leader_mappings = []
    for iteration in count():
        leaders, edges = contract_graph(edges, iteration)
        leader_mappings.append(leaders)
        if edges.isEmpty():
            break

    members = leader_mappings.pop()
    for earlier_mapping in reversed(leader_mappings):
        members = compose_leader_mappings(earlier_mapping, members)
    return members


def contract_graph(edges: DataFrame, iteration: int) -> tuple[DataFrame, DataFrame]:
    """Run one contraction. Return the ``node`` to ``leader`` mapping and the remaining edges between leaders."""
    leaders = materialize_for_size_estimate(_select_leaders(edges, iteration))
    # Relabel one endpoint and reverse the edge; doing this twice relabels both endpoints.
    for _ in range(2):
        edges = skew_join(edges, leaders, ["node"]).selectExpr(
            "neighbour AS node", "leader AS neighbour"
        )
    return leaders, _canonicalize_edges(edges)


def compose_leader_mappings(
    earlier_mapping: DataFrame, later_mapping: DataFrame
) -> DataFrame:
    """Resolve each leader in ``earlier_mapping`` through ``later_mapping``, leaving unmatched leaders unchanged."""
    joined_df = skew_join(
        earlier_mapping, later_mapping.toDF("leader", "final"), ["leader"], "left"
    )
    return materialize_for_size_estimate(
        joined_df.selectExpr("node", "coalesce(final, leader) AS leader")
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, deduplicate the undirected edges and materialise the result."""
    canonical_edges = edges.filter("node != neighbour").selectExpr(
        "least(node, neighbour) AS node", "greatest(node, neighbour) AS neighbour"
    )
    return materialize(canonical_edges.distinct())


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Select each node's leader: the lowest-ranked among the node and its neighbours.

    The first iteration uses the natural node order, which collapses ``link_by_shared_key`` star graphs in one step.
    """

    def sort_key(column: str) -> Column:
        rank = xxhash64(column, lit(iteration)) if iteration else lit(0)
        return struct(rank.alias("rank"), col(column).alias("name"))

    adjacency = edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    return adjacency.groupBy("node").agg(
        F.min(least(sort_key("node"), sort_key("neighbour")))["name"].alias("leader")
    )
