"""Detect near-duplicate documents with Order MinHash.

Based on Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance" (2019). Each word
shingle is labelled with its number of prior occurrences. A sketch selects the few labelled shingles with the smallest
hashes and keeps them in text order, so two texts share a sketch only if they agree in content, multiplicity and
order. Documents that share a sketch are candidates, which are verified by banded alignment.

The clusters are the same as if every candidate pair were aligned, but a bucket is never expanded into all pairs:

1. Exact duplicates are collapsed, and each bucket's members are aligned with a pivot, its most representative member.
2. A bucket that still spans several clusters usually comes from a passage shared by unrelated documents. Its members
   are rebucketed by their rarest shingles, at least one of which any two similar texts must share (prefix filtering).
3. In each new bucket, members outside the largest cluster are aligned with members of other clusters, using more
   pivots per pass and pruning pairs by distance lower bounds. A bucket is resolved once a single cluster remains.
"""

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    make_valid_utf8,
    max_by,
    min_by,
    pmod,
    row_number,
    size,
    struct,
    xxhash64,
)

from roadsieve.llm.alignment import edit_distance
from roadsieve.llm.arrays import (
    SpanHasher,
    sizes_to_offsets,
    get_bytes_and_offsets,
    lists,
    apply_text_kernel,
    runs,
    mix64,
    expand_group_indices,
    to_struct_array,
)
from roadsieve.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    column,
    select_valid_documents,
    run_preserving_columns,
    join_results,
)
from roadsieve.llm.groups import find_connected_components, join_pair_nodes
from roadsieve.operators.skew import prefilter_by_keys, skew_join
from roadsieve.session import (
    Materializer,
    limit_batch_rows,
    materialize,
    temporary_tables,
)

# Each row holds a full text or all its shingles, so Spark's default batch size would cause very large allocations.
_BATCH_ROWS = 128
# Factor by which the number of pivots grows on each pass.
_PIVOT_GROWTH = 32
# Bitmap size in 64-bit words. Each shingle in a text flips one bit.
_BITMAP_WORDS = 16
# The low bits of a shingle's rank store its position, so taking the minimum also gives the argmin.
_POSITION_MASK = np.uint64((1 << 28) - 1)
# Prevents floating-point error from lowering the edit limit when the similarity is exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-9


def mark_near_duplicates(
    docs: DataFrame,
    *,
    similarity: float = 0.8,
    shingle_words: int = 5,
    sketches: int = 32,
    sketch_shingles: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``class_id`` (the smallest id in the row's near-duplicate cluster) and ``kept`` (whether it has that id).

    Texts are lower-cased and tokenized on ASCII whitespace and control characters. Two texts are near duplicates if
    the edit distance between their shingle sequences is at most ``1 - similarity`` times the longer length. Clusters
    are the connected components of these pairs. With the defaults, the false negative rate is about 1 in 80,000 for
    a pair at the threshold, and far lower for more similar pairs.

    A text shorter than a shingle counts as one shingle, and long texts are aligned in full. Null and blank texts form
    singleton clusters. Rows with a null id have no cluster and are kept. Rows that share an id are treated as one
    document, which can match on any of its texts.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    texts = select_valid_documents(docs, id_col, text_col).withColumn(
        "text", make_valid_utf8("text")
    )
    sketch_kernel = partial(
        _sketch, shingle_words=shingle_words, sketches=sketches, picks=sketch_shingles
    )
    sketch = apply_text_kernel(
        sketch_kernel, col("text"), "digest binary, buckets array<long>"
    )
    shingle_kernel = partial(_build_shingles_and_bitmap, shingle_words=shingle_words)
    shingles = apply_text_kernel(
        shingle_kernel, col("text"), "shingles array<long>, bitmap array<long>"
    )
    with limit_batch_rows(docs.sparkSession, _BATCH_ROWS), temporary_tables(
        docs.sparkSession
    ) as keep:
        sketched = keep(
            texts.withColumn("sketch", sketch).select("id", "sketch.*")
        ).filter("digest IS NOT NULL")
        deduped = keep(
            sketched.groupBy("digest", "buckets").agg(
                F.min("id").alias("id"), F.count("*").alias("n")
            )
        )
        members = keep(
            _drop_singleton_buckets(
                deduped.select("id", explode("buckets").alias("bucket")), keep
            )
        )
        candidates = keep(
            members.groupBy("id").agg(
                F.sum("n").alias("company"), collect_set("bucket").alias("own")
            )
        )
        shingled = keep(
            prefilter_by_keys(texts, candidates, "id")
            .join(candidates, "id")
            .dropDuplicates(DOCUMENT_KEY_COLUMNS)
            .withColumn("described", shingles)
            .select(*DOCUMENT_KEY_COLUMNS, "own", "described.*")
        )
        clusters = _cluster_near_duplicates(
            members.drop("n"),
            candidates,
            shingled,
            1 - similarity + _ROUNDING_TOLERANCE,
            keep,
        )
        digest_clusters = keep(
            deduped.join(clusters.toDF("id", "leader"), "id", "left")
            .filter("n > 1 OR leader < id")
            .select("digest", "n", coalesce("leader", "id").alias("leader"))
        )
        doc_clusters = skew_join(
            sketched.select("id", "digest"), digest_clusters, ["digest"], counted_in="n"
        )
        duplicates = materialize(
            doc_clusters.filter("leader < id")
            .groupBy("id")
            .agg(F.min("leader").alias("leader"))
        )

    doc_id = column(id_col).cast("long")
    return join_results(
        docs,
        duplicates,
        {"id": doc_id},
        lambda found: {
            "class_id": coalesce(found["leader"], doc_id),
            "kept": found["leader"].isNull(),
        },
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options: float
) -> DataFrame:
    """Keep one row per cluster, plus all rows with a null id. ``options`` are passed to ``mark_near_duplicates``."""
    doc_id = column(id_col).alias("id")

    def deduplicate(df: DataFrame) -> DataFrame:
        canonical = mark_near_duplicates(
            df, id_col=id_col, text_col=text_col, **options
        ).filter("kept")
        duplicate_ids = materialize(
            df.groupBy(doc_id).count().filter("count > 1 AND id IS NOT NULL")
        )
        if duplicate_ids.isEmpty():
            return canonical
        packed = canonical.select(doc_id, struct("*").alias("row"))
        deduped = (
            packed.join(duplicate_ids, "id")
            .groupBy("id")
            .agg(min_by("row", F.hash(col("row")[text_col])))
        )
        return (
            packed.join(duplicate_ids, "id", "left_anti").union(deduped).select("row.*")
        )

    return run_preserving_columns(docs, ["class_id", "kept"], deduplicate)


def _drop_singleton_buckets(entries: DataFrame, keep: Materializer) -> DataFrame:
    """Return the entries whose ``bucket`` has more than one entry, with the bucket size as ``n``."""
    shared_buckets = keep(
        entries.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    )
    return skew_join(entries, shared_buckets, ["bucket"], counted_in="n")


def _cluster_near_duplicates(
    members: DataFrame,
    candidates: DataFrame,
    shingled: DataFrame,
    max_edit_ratio: float,
    keep: Materializer,
) -> DataFrame:
    """Return each matched ``node`` with its cluster's representative id in ``leader``."""
    # A document whose buckets are all large has few unique edits and matches most of its cluster, so use it as pivot.
    initial_pivots = keep(
        members.join(candidates.select("id", "company"), "id")
        .groupBy("bucket")
        .agg(
            F.min(struct(-col("company"), "id"))["id"].alias("pivot"),
            F.count("*").alias("n"),
        )
    )
    members = keep(
        skew_join(members, initial_pivots, ["bucket"], counted_in="n").filter(
            "id != pivot"
        )
    )
    clusters = find_connected_components(
        _verify_candidate_pairs(members, shingled, max_edit_ratio, keep), keep
    )

    unresolved = _find_unresolved_members(
        members.filter("n > 2").select("bucket", "id"), clusters, keep
    )
    if unresolved.isEmpty():
        return clusters
    rebucketed = _bucket_by_rare_shingles(
        keep(shingled.join(unresolved.select("id").distinct(), "id")),
        max_edit_ratio,
        keep,
    )
    unresolved = keep(
        _find_unresolved_members(rebucketed, clusters, keep).join(
            shingled.select(*DOCUMENT_KEY_COLUMNS, "bitmap"), DOCUMENT_KEY_COLUMNS
        )
    )
    for step in count(1):
        is_pivot = col("is_outsider") & (
            pmod(xxhash64("id", lit(step)), "outsiders") < _PIVOT_GROWTH**step
        )
        pivots = unresolved.filter(is_pivot).selectExpr(
            "bucket", "id AS pivot", "struct(leader, length, commoner, bitmap) AS other"
        )
        pairs = skew_join(unresolved, pivots, ["bucket"], spread_by="id").filter(
            _is_candidate_pair(max_edit_ratio)
        )
        clusters = find_connected_components(
            _verify_candidate_pairs(pairs, shingled, max_edit_ratio, keep).union(
                clusters
            ),
            keep,
        )
        if unresolved.filter(col("is_outsider") & ~is_pivot).isEmpty():
            return clusters
        unresolved = _find_unresolved_members(
            unresolved.filter(~is_pivot), clusters, keep
        )


def _is_candidate_pair(max_edit_ratio: float) -> Column:
    """Check that a member and its pivot (``other``) are in different clusters and pass two distance lower bounds.

    Positional bound: if the bucket's shingle is the rarest one they share, only it and more frequent shingles
    (counted in ``commoner``) can match. Bitmap bound: each edit flips at most two bits.
    """
    max_length = greatest("length", "other.length")
    hamming_distance = expr(
        " + ".join(
            f"bit_count(bitmap[{word}] ^ other.bitmap[{word}])"
            for word in range(_BITMAP_WORDS)
        )
    )
    min_edits = greatest(
        max_length - least("commoner", "other.commoner"), hamming_distance / 2
    )
    return (col("leader") != col("other.leader")) & (
        min_edits <= max_edit_ratio * max_length
    )


def _find_unresolved_members(
    members: DataFrame, clusters: DataFrame, keep: Materializer
) -> DataFrame:
    """Return members of multi-cluster buckets. ``is_outsider`` flags those outside their bucket's largest cluster."""
    clustered = keep(
        members.drop("leader", "outsiders", "is_outsider")
        .join(clusters.toDF("id", "leader"), "id", "left")
        .withColumn("leader", coalesce("leader", "id"))
    )
    unresolved_buckets = keep(
        clustered.groupBy("bucket", "leader")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("n"),
            F.max("count").alias("inside"),
            max_by("leader", "count").alias("largest"),
        )
        .filter("inside < n")
    )
    return keep(
        skew_join(clustered, unresolved_buckets, ["bucket"], counted_in="n").selectExpr(
            *clustered.columns,
            "n - inside AS outsiders",
            "leader != largest AS is_outsider",
        )
    )


def _bucket_by_rare_shingles(
    shingled: DataFrame, max_edit_ratio: float, keep: Materializer
) -> DataFrame:
    """Bucket each text by its k + 1 rarest shingles, where k is its edit limit (prefix filtering)."""
    entries = shingled.select(
        *DOCUMENT_KEY_COLUMNS,
        size("shingles").alias("length"),
        explode("shingles").alias("bucket"),
    )
    # Rank from the most frequent shingle, because the rarest (singletons) are dropped before the window is applied.
    frequency_rank = row_number().over(
        Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy(desc("n"), "bucket")
    )
    return (
        _drop_singleton_buckets(entries, keep)
        .withColumn("commoner", frequency_rank)
        .filter(col("length") - col("commoner") <= max_edit_ratio * col("length"))
        .groupBy(*DOCUMENT_KEY_COLUMNS, "length", "bucket")
        .agg(F.max("commoner").alias("commoner"))
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingled: DataFrame, max_edit_ratio: float, keep: Materializer
) -> DataFrame:
    """Return the (``id``, ``pivot``) pairs that share a sketch and are near duplicates."""

    @arrow_udf("boolean")
    def are_near_duplicates(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        matches = (
            _is_near_duplicate(
                left.values.to_numpy(), right.values.to_numpy(), max_edit_ratio
            )
            for left, right in zip(lefts, rights)
        )
        return pa.array(matches, pa.bool_())

    distinct_pairs = keep(
        pairs.selectExpr(
            "least(id, pivot) AS left", "greatest(id, pivot) AS right"
        ).distinct()
    )
    return (
        join_pair_nodes(distinct_pairs, shingled.select("id", "own", "shingles"))
        .filter(arrays_overlap("left_own", "right_own"))
        .filter(
            are_near_duplicates.asNondeterministic()("left_shingles", "right_shingles")
        )
        .select("left", "right")
    )


def _is_near_duplicate(
    left: np.ndarray, right: np.ndarray, max_edit_ratio: float
) -> bool:
    shorter, longer = sorted((left, right), key=len)
    max_edits = int(max_edit_ratio * len(longer))
    lookup = np.sort(shorter)
    n_unmatched = np.count_nonzero(
        lookup.take(np.searchsorted(lookup, longer), mode="clip") != longer
    )
    return (
        bool(n_unmatched <= max_edits)
        and edit_distance(left, right, max_edits) is not None
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes in text order, and each text's offsets into it."""
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    starts, ends = runs(data > 0x20, offsets)
    word_hashes = mix64(SpanHasher(data).of(starts, ends))
    word_offsets = np.searchsorted(starts, offsets)
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_idx, position = expand_group_indices(n_shingles)
    first_word = word_offsets[text_idx] + position
    shingles = SpanHasher(word_hashes).of(
        first_word, np.minimum(first_word + shingle_words, word_offsets[text_idx + 1])
    )
    return mix64(shingles), sizes_to_offsets(n_shingles)


def _build_shingles_and_bitmap(texts: pa.Array, shingle_words: int) -> pa.Array:
    shingles, offsets = _hash_shingles(texts, shingle_words)
    bitmaps = np.zeros((len(texts), _BITMAP_WORDS), np.uint64)
    np.bitwise_xor.at(
        bitmaps,
        (expand_group_indices(np.diff(offsets))[0], shingles % _BITMAP_WORDS),
        1 << (shingles >> 58),
    )
    return to_struct_array(
        shingles=lists(offsets, shingles.view(np.int64)),
        bitmap=lists(
            np.arange(len(offsets)) * _BITMAP_WORDS, bitmaps.ravel().view(np.int64)
        ),
    )


def _sketch(texts: pa.Array, shingle_words: int, sketches: int, picks: int) -> pa.Array:
    """Compute each text's word ``digest`` (null if it has no words) and its LSH ``buckets``, one per sketch."""
    shingles, offsets = _hash_shingles(texts, shingle_words)
    n_shingles = np.diff(offsets)
    starts = offsets[:-1][n_shingles > 0]
    labelled = mix64(
        shingles
        + _count_prior_occurrences(
            shingles + mix64(expand_group_indices(n_shingles)[0])
        )
    )
    positions = np.arange(len(shingles), dtype=np.uint64)
    multipliers = mix64(np.arange(1, sketches + 1)) | 1
    selected_positions = np.empty((picks, len(starts), sketches), np.int64)
    for sketch_idx, multiplier in enumerate(multipliers):
        ranks = labelled * multiplier & ~_POSITION_MASK | positions
        for pick_idx in range(picks):
            min_positions = (np.minimum.reduceat(ranks, starts) & _POSITION_MASK).view(
                np.int64
            )
            selected_positions[pick_idx, :, sketch_idx] = min_positions
            ranks[min_positions] |= ~_POSITION_MASK
    buckets = multipliers
    for sorted_positions in np.sort(selected_positions, axis=0):
        buckets = mix64(buckets + shingles[sorted_positions])
    digests = [
        xxhash.xxh3_128_digest(hashes) if len(hashes) else None
        for hashes in np.split(shingles, offsets[1:-1])
    ]
    return to_struct_array(
        digest=pa.array(digests, pa.binary()),
        buckets=lists(
            sizes_to_offsets(sketches * (n_shingles > 0)),
            buckets.ravel().view(np.int64),
        ),
    )


def _count_prior_occurrences(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values, kind="stable")
    sorted_values = values[order]
    positions = np.arange(len(values), dtype=np.uint64)
    counts = np.empty_like(positions)
    counts[order] = positions - np.maximum.accumulate(
        positions * (sorted_values != np.roll(sorted_values, 1))
    )
    return counts
