"""Mix overlapping sources to target weights.

A document may belong to several sources, but each draw counts towards the quota of only one. Documents with the
same set of sources form a pattern, and a min-cost flow allocates each pattern's tokens to sources, at a cost that
increases with every repetition. The flow is solved on per-pattern totals only. It is then converted to boundaries
in a seeded ordering of the documents, so sampling is a filter and no text is shuffled.
"""

from collections import defaultdict, deque
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    lit,
    posexplode,
    shiftright,
    struct,
    when,
    xxhash64,
)

from roadsieve.session import (
    Materializer,
    local_table,
    materialize_locally,
    temporary_tables,
)

Source = str | None
Pattern = tuple[Source, ...]
Flow = dict[Pattern, dict[Source, int]]

MAX_PATTERNS = 100_000

# Number of cost increments per epoch for a pattern's tokens. Spreads a quota evenly across its patterns.
_COST_STEPS = 8
# Token counts are aggregated into slices by the rank's leading bits; only slices containing a boundary are sorted.
_SLICE_BITS = 12
_MIN_RANK = -(1 << 63)


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan: per-source sizes and targets, the token allocation (``flow``), and the rows with their draws."""

    sizes: dict[Source, int]
    targets: dict[Source, float]
    flow: Flow
    rows: DataFrame

    @property
    def copies(self) -> DataFrame:
        """The mixed corpus: one row per draw, with its zero-based ``epoch`` and its source in ``drawn_for``."""
        rows = self.rows.drop("epoch", "drawn_for")
        return rows.select("*", posexplode("draws").alias("epoch", "drawn_for")).drop(
            "draws"
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float],
    *,
    sources: Column,
    size: Column,
    key: Column,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` tokens (the corpus size by default) and add a ``draws`` column to the rows.

    ``sources`` is an array of strings, ``size`` is a token count, and ``key`` identifies a document.
    ``draws`` lists one source for each time the row is sampled, up to ``max_epochs`` times. Documents are never
    split, so each pattern misses its share of a target by at most one document. If sources overlap too much to meet
    every target, as many tokens as possible are sampled. The result is deterministic regardless of partitioning.

    Null is treated as a regular source. Sources without a weight and rows with a null or empty array get no draws.
    A null or negative size counts as 0. Rows with duplicate keys, including null keys, are all counted and sampled
    together. Empty input yields an empty mix. Raises ``ValueError`` for more than ``MAX_PATTERNS`` patterns.
    """
    pattern = array_sort(
        array_distinct(coalesce(sources.cast("array<string>"), array()))
    )
    rank = xxhash64(lit(seed), key)
    with temporary_tables(docs.sparkSession) as keep:
        tokens = greatest(size.cast("long"), lit(0))
        ranked = keep(
            docs.select(
                pattern.alias("pattern"), rank.alias("rank"), tokens.alias("size")
            )
        )
        totals = ranked.groupBy("pattern").sum("size").take(MAX_PATTERNS + 1)
        if len(totals) > MAX_PATTERNS:
            raise ValueError(
                f"the documents have more than {MAX_PATTERNS} combinations of sources"
            )
        supply = {tuple(pattern_sources): total for pattern_sources, total in totals}
        sizes: dict[Source, int] = defaultdict(int)
        for pattern_sources, total in supply.items():
            for source in pattern_sources:
                sizes[source] += total
        targets = compute_capped_targets(
            sizes,
            weights,
            sum(supply.values()) if budget is None else budget,
            max_epochs,
        )
        flow = solve_min_cost_flow(
            supply,
            {source: round(target) for source, target in targets.items()},
            max_epochs,
        )
        boundaries = _compute_share_boundaries(ranked, supply, flow, keep)
    return MixPlan(
        dict(sizes),
        targets,
        flow,
        _with_draws(docs, pattern, rank, boundaries, max_epochs),
    )


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: int,
    max_epochs: int,
) -> dict[Source, float]:
    """Split the budget by weight, cap each source at ``max_epochs`` times its size, and redistribute the excess."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, 0.0)
    remaining_budget = Fraction(budget)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        target = min(
            remaining_budget * active_weights[source] / remaining_weight,
            max_epochs * sizes[source],
        )
        targets[source] = float(target)
        remaining_budget = remaining_budget - target
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def solve_min_cost_flow(
    supply: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> Flow:
    """Compute the min-cost max-flow from patterns to source quotas using successive shortest paths.

    Only flow out of a pattern has a cost, which increases with the pattern's utilization. A path's cost is therefore
    that of its first arc, and the shortest paths are those that start in the cheapest step with residual capacity.
    """
    flow = {pattern: dict.fromkeys(pattern, 0) for pattern in sorted(supply, key=repr)}
    patterns_by_source = defaultdict(list)
    for pattern in flow:
        for source in pattern:
            patterns_by_source[source].append(pattern)
    demand = defaultdict(int, quotas)
    # Sources that cannot reach an unfilled quota. Later augmentations cannot change that.
    dead_ends: set[Source] = set()

    def find_augmenting_path(start: Pattern) -> list[tuple[Pattern, Source]]:
        """Return the forward arcs of an augmenting path in reverse order, or an empty list if there is none.

        Every pattern except ``start`` offsets its added flow by reducing its flow to the preceding source.
        """
        paths = {
            source: [(start, source)] for source in start if source not in dead_ends
        }
        queue = deque(paths)
        while queue:
            if demand[source := queue.popleft()]:
                return paths[source]
            for pattern in (
                pattern
                for pattern in patterns_by_source[source]
                if flow[pattern][source]
            ):
                for next_source in pattern:
                    if next_source not in paths and next_source not in dead_ends:
                        paths[next_source] = [(pattern, next_source), *paths[source]]
                        queue.append(next_source)
        dead_ends.update(paths)
        return []

    for step in range(1, max_epochs * _COST_STEPS + 1):
        for start, outflow in flow.items():
            while (
                capacity := supply[start] * step // _COST_STEPS - sum(outflow.values())
            ) and (path := find_augmenting_path(start)):
                back_arcs = [
                    (pattern, source)
                    for (pattern, _), (_, source) in zip(path, path[1:])
                ]
                amount = min(
                    capacity,
                    demand[path[0][1]],
                    *(flow[pattern][source] for pattern, source in back_arcs),
                )
                demand[path[0][1]] -= amount
                for pattern, source in path:
                    flow[pattern][source] += amount
                for pattern, source in back_arcs:
                    flow[pattern][source] -= amount
    return flow


def _compute_share_boundaries(
    ranked: DataFrame, supply: Mapping[Pattern, int], flow: Flow, keep: Materializer
) -> DataFrame:
    """Find the ``epoch`` and ``rank`` where each source's share ends within a pattern's concatenated epochs."""
    boundary_rows = []
    for pattern, outflow in flow.items():
        position = 0
        for source in filter(outflow.get, outflow):
            position += outflow[source]
            boundary_rows.append(
                (list(pattern), source, *divmod(position, supply[pattern]))
            )
    boundaries = local_table(
        ranked.sparkSession,
        boundary_rows,
        "pattern array<string>, source string, epoch int, tokens long",
    )

    sliced = ranked.withColumn("slice", shiftright("rank", 64 - _SLICE_BITS))
    cumulative_size = F.sum("size").over(Window.partitionBy("pattern").orderBy("slice"))
    boundary_slices = keep(
        sliced.groupBy("pattern", "slice")
        .agg(F.sum("size").alias("size"))
        .withColumn("before", cumulative_size - col("size"))
        .join(broadcast(boundaries), "pattern")
        .filter("tokens >= before AND tokens < before + size")
        .drop("size")
    )
    # Assign each document to the side of the boundary that contains its midpoint.
    group_cols = ["pattern", "source", "epoch", "tokens", "before"]
    midpoint = (
        col("before")
        + F.sum("size").over(Window.partitionBy(*group_cols).orderBy("rank"))
        - col("size") / 2
    )
    cutoff_rank = coalesce(
        F.max(when(col("middle") < col("tokens"), col("rank"))), F.min("rank") - 1
    )
    return materialize_locally(
        sliced.join(broadcast(boundary_slices), ["pattern", "slice"])
        .groupBy(*group_cols, "rank")
        .agg(F.sum("size").alias("size"))
        .withColumn("middle", midpoint)
        .groupBy(*group_cols)
        .agg(when(col("tokens") > 0, cutoff_rank).otherwise(_MIN_RANK).alias("rank"))
        .groupBy("pattern")
        .agg(
            array_sort(collect_list(struct("epoch", "rank", "tokens", "source"))).alias(
                "shares"
            )
        )
    )


def _with_draws(
    docs: DataFrame,
    pattern: Column,
    rank: Column,
    boundaries: DataFrame,
    max_epochs: int,
) -> DataFrame:
    def draw_for_epoch(epoch: int) -> Column:
        def ends_at_or_after_row(share: Column) -> Column:
            return (share["epoch"] > epoch) | (
                (share["epoch"] == epoch) & (share["rank"] >= col("rank"))
            )

        return F.slice(F.filter("shares", ends_at_or_after_row)["source"], 1, 1)

    draws = coalesce(concat(*map(draw_for_epoch, range(max_epochs))), array())
    return (
        docs.drop("draws")
        .select(struct("*").alias("row"), pattern.alias("pattern"), rank.alias("rank"))
        .join(broadcast(boundaries), "pattern", "left")
        .withColumn("draws", draws)
        .select("row.*", "draws")
    )
