"""Find and remove long repeated substrings using a bucketed suffix array.

Every window of ``min_length`` bytes has an anchor (a minimizer): its fixed-length substring with the smallest hash.
Equal windows have equal anchors, so anchors partition the corpus's suffix array into buckets that can be sorted and
scanned independently.

1. Anchors are counted by hash. An anchor that occurs once cannot be part of a repeat, so its text is filtered out.
2. An anchor that is always preceded by the same bytes cannot start a maximal repeat, so its windows are merged into
   the previous anchor's. This yields excerpts: spans of repeated text, each bucketed by its first anchor.
3. Excerpts are deduplicated. A bucket that is still too large for one task is split again with longer anchors, up to
   the full window length, at which point every bucket is a single row.
4. Each bucket's enhanced suffix array is scanned for maximal repeats (``suffix_array``), comparing the raw bytes.

Where another text starts matching partway through a repeated span, a new excerpt begins, and the repeat continues in
a group that overlaps the previous one by ``min_length - 1`` bytes. ``find_repeat_groups`` merges these groups as long
as they have the same occurrences. Only a repeat that spans several others, each shared with additional texts, remains
a chain of groups: extending it to its end from every point in the chain would be quadratic in its length and would
cover no additional bytes.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    decode,
    encode,
    explode,
    expr,
    greatest,
    inline,
    is_valid_utf8,
    least,
    lit,
    min_by,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from roadsieve.llm.arrays import (
    SpanHasher,
    get_bytes_and_offsets,
    lists,
    apply_text_kernel,
    mix64,
    to_struct_array,
)
from roadsieve.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    column,
    evaluate_once,
    document_key,
    fingerprint,
    select_valid_documents,
    join_results,
)
from roadsieve.llm.suffix_array import Excerpt, Section, scan_suffix_sections
from roadsieve.operators.skew import prefilter_by_keys, skew_join
from roadsieve.session import (
    Materializer,
    materialize,
    shuffle_partitions,
    temporary_tables,
)

MIN_LENGTH = 100
BUCKET_BYTES = 8 << 20
BLOCK_BYTES = 128 << 10

# Buckets below this size are not worth another pass, regardless of skew.
_NEGLIGIBLE_BYTES = 32 << 10
_BLOCK_KEY = [*DOCUMENT_KEY_COLUMNS, "block"]
_EXCERPT_HASH_KEY = ["high", "low"]
# The low bits of an anchor's rank store its position, so taking the minimum also gives the argmin.
_POSITION_MASK = np.uint64((1 << 31) - 1)

# Location of an excerpt's first occurrence: (id, tag, start).
_Location = tuple[int, int, int]
# Converts a bucket's sections to rows of integers, each starting with the index of the excerpt it describes.
_Reporter = Callable[
    [Iterator[Section], list[Excerpt], list[_Location]], Iterator[tuple[int, ...]]
]


def find_repeat_groups(
    docs: DataFrame,
    *,
    min_length: int = MIN_LENGTH,
    bucket_bytes: int = BUCKET_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per occurrence (``id``, ``start``) of each maximal repeat of at least ``min_length`` UTF-8 bytes.

    Each group is keyed by ``first_id``, ``first_start`` and ``length``, and has ``occurrences`` rows. Edge cases are
    handled as in ``remove_repeats``.
    """
    with temporary_tables(docs.sparkSession) as keep:
        fields = ["offset", "length", "first_id", "first_start", "occurrences"]
        repeats = _scan_repeats(
            _select_binary_texts(docs, id_col, text_col),
            min_length,
            bucket_bytes,
            _report_occurrences,
            fields,
            keep,
        )
        return materialize(
            _merge_adjacent_groups(
                keep(repeats.withColumn("start", expr("start + offset"))), keep
            )
        )


def remove_repeats(
    docs: DataFrame,
    *,
    min_length: int = MIN_LENGTH,
    bucket_bytes: int = BUCKET_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove all but the first occurrence of each group found by ``find_repeat_groups``.

    A byte is removed if it is covered by a ``min_length``-byte substring that also starts earlier, either in a
    document with a smaller id or in the same document (overlaps included). Adds ``removed_spans`` (maximal removed
    ranges as zero-based byte offsets, ``end`` exclusive), ``kept_bytes``, and ``kept_text``, which also drops any
    partially removed characters.

    Null text is treated as empty, long texts are searched in full, and nothing is removed from rows with a null id.
    Rows with the same id and text count as one document and get the same result. Different texts with the same id are
    ordered by hash.
    """
    with temporary_tables(docs.sparkSession) as keep:
        fields = [
            "first_id",
            "first_tag",
            "first_start",
            "first_from",
            "first_to",
            "later_from",
            "later_to",
        ]
        repeats = _scan_repeats(
            _select_binary_texts(docs, id_col, text_col),
            min_length,
            bucket_bytes,
            _report_removal_spans,
            fields,
            keep,
        )
        is_first = expr("id = first_id AND tag = first_tag AND start = first_start")
        start, end = (
            col("start")
            + when(is_first, col(f"first_{edge}")).otherwise(col(f"later_{edge}"))
            for edge in ("from", "to")
        )
        removal_spans = repeats.select(
            *DOCUMENT_KEY_COLUMNS,
            start.cast("int").alias("start"),
            end.cast("int").alias("end"),
        )
        sorted_spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
        removals = materialize(
            _merge_spans(removal_spans.filter("start < end"), DOCUMENT_KEY_COLUMNS)
            .groupBy(*DOCUMENT_KEY_COLUMNS)
            .agg(sorted_spans)
        )

    def build_output_columns(found: Column) -> dict[str, Column]:
        text = coalesce(column(text_col), lit("")).cast("binary")
        spans = coalesce(found["spans"], array())
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], F.length(text))

        def extract_retained_parts(full_text: Column) -> Column:
            return zip_with(
                starts,
                ends,
                lambda start, end: full_text.substr(start + 1, end - start).cast(
                    "string"
                ),
            )

        parts = evaluate_once(text, extract_retained_parts)
        return {
            "removed_spans": spans,
            "kept_bytes": array_join(parts, "").cast("binary"),
            "kept_text": array_join(transform(parts, _drop_partial_characters), ""),
        }

    return join_results(
        docs, removals, document_key(id_col, text_col), build_output_columns
    )


def _select_binary_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return select_valid_documents(docs, id_col, text_col).withColumn(
        "text", col("text").cast("binary")
    )


def _drop_partial_characters(part: Column) -> Column:
    partial_char_regex = r"\A[\x80-\xBF]+|(?:[\xC0-\xFF]|[\xE0-\xFF][\x80-\xBF]|[\xF0-\xFF][\x80-\xBF]{2})\z"
    trimmed = regexp_replace(
        decode(part.cast("binary"), "ISO-8859-1"), partial_char_regex, ""
    )
    return when(is_valid_utf8(part), part).otherwise(
        encode(trimmed, "ISO-8859-1").cast("string")
    )


def _scan_repeats(
    texts: DataFrame,
    min_length: int,
    bucket_bytes: int,
    report: _Reporter,
    fields: list[str],
    keep: Materializer,
) -> DataFrame:
    """Return each excerpt occurrence (``id``, ``tag``, ``start``) with the ``fields`` reported for that excerpt."""
    min_anchor_length = max(min_length // 3, 1)
    scan = partial(_scan_buckets, min_length=min_length, report=report, fields=fields)
    schema = ", ".join(
        f"{name} long" for name in [*_EXCERPT_HASH_KEY, "copies", *fields]
    )
    excerpts = _extract_excerpts(texts, min_length, min_anchor_length, keep)
    results = []
    anchor_lengths = [
        min_anchor_length,
        (min_anchor_length + min_length) // 2,
        min_length - min_length // 10,
        min_length,
    ]
    for anchor_length, next_length in zip(anchor_lengths, [*anchor_lengths[1:], None]):
        bucket = xxhash64(substring("text", col("lead") + 1, anchor_length))
        excerpts = keep(
            excerpts.select(
                *DOCUMENT_KEY_COLUMNS, "start", "lead", "text", *fingerprint("text")
            )
        )
        distinct_excerpts = keep(
            excerpts.groupBy("text", "lead")
            .agg(
                F.min(struct(*DOCUMENT_KEY_COLUMNS, "start")).alias("first"),
                count("*").alias("copies"),
            )
            .withColumn("bucket", bucket)
        )
        oversized = keep(
            _find_oversized_buckets(distinct_excerpts, bucket_bytes).filter(
                lit(next_length is not None)
            )
        )
        scan_results = keep(
            skew_join(distinct_excerpts, oversized, ["bucket"], "left_anti")
            .repartition("bucket")
            .sortWithinPartitions("bucket")
            .select("bucket", "text", "lead", "copies", "first.*", *fingerprint("text"))
            .mapInArrow(scan, schema)
        )
        results.append(
            skew_join(
                excerpts.drop("text", "lead"),
                scan_results,
                _EXCERPT_HASH_KEY,
                counted_in="copies",
            )
        )
        if oversized.isEmpty():
            break
        remaining = skew_join(
            excerpts.withColumn("bucket", bucket), oversized, ["bucket"]
        )
        excerpts = _resplit_excerpts(remaining, min_length, next_length)
    return reduce(DataFrame.union, results)


def _find_oversized_buckets(
    distinct_excerpts: DataFrame, bucket_bytes: int
) -> DataFrame:
    """Return the multi-excerpt buckets that exceed ``bucket_bytes`` or are large enough to cause task skew."""
    size = F.sum(F.length("text"))
    avg_partition_bytes = distinct_excerpts.select(
        size / shuffle_partitions(distinct_excerpts.sparkSession)
    ).scalar()
    limit = least(
        lit(bucket_bytes), greatest(2 * avg_partition_bytes, lit(_NEGLIGIBLE_BYTES))
    )
    sizes = distinct_excerpts.groupBy("bucket").agg(
        size.alias("bytes"), count("*").alias("excerpts")
    )
    return sizes.filter((col("bytes") > limit) & (col("excerpts") > 1)).select("bucket")


def _anchor_spans(min_length: int, anchor_length: int) -> Column:
    kernel = partial(
        _compute_anchor_spans, min_length=min_length, anchor_length=anchor_length
    )
    return apply_text_kernel(
        kernel,
        col("text"),
        "array<struct<anchor long, opening long, start int, length int, lead int>>",
    )


def _extract_excerpts(
    texts: DataFrame, min_length: int, anchor_length: int, keep: Materializer
) -> DataFrame:
    """Extract the text around repeated anchors, merging spans where an anchor always has the same left context."""
    blocks = _split_into_blocks(texts, min_length)
    with temporary_tables(texts.sparkSession) as keep_intermediate:
        anchor_spans = keep_intermediate(
            blocks.select(*_BLOCK_KEY, inline(_anchor_spans(min_length, anchor_length)))
            .filter(
                f"(block + start) DIV {BLOCK_BYTES} = (block + 1) DIV {BLOCK_BYTES}"
            )
            .withColumn(
                "opens_block", expr(f"start <= if(block = 0, 0, {min_length:d})")
            )
        )
        is_left_diverse = (F.min("opening") != F.max("opening")) | bool_or(
            "opens_block"
        )
        repeated_anchors = keep_intermediate(
            anchor_spans.groupBy("anchor")
            .agg(count("*").alias("n"), is_left_diverse.alias("is_diverse"))
            .filter("n > 1")
        )
        excerpt_start = F.max(when(col("is_diverse"), col("start"))).over(
            Window.partitionBy(*_BLOCK_KEY).orderBy("start")
        )
        excerpt_spans = keep(
            skew_join(anchor_spans, repeated_anchors, ["anchor"], counted_in="n")
            .withColumn("head", excerpt_start)
            .groupBy(*_BLOCK_KEY, "head")
            .agg(
                F.max(col("start") + col("length")).alias("end"),
                min_by("lead", "start").alias("lead"),
            )
            .groupBy(*_BLOCK_KEY)
            .agg(sort_array(collect_list(struct("head", "end", "lead"))).alias("cuts"))
        )

    def slice_excerpts(text: Column) -> Column:
        def build_excerpt(span: Column) -> Column:
            excerpt_text = text.substr(
                span["head"] + 1, span["end"] - span["head"]
            ).alias("text")
            return struct(
                (col("block") + span["head"]).alias("start"),
                span["lead"].alias("lead"),
                excerpt_text,
            )

        return transform("cuts", build_excerpt)

    # Force a sort-merge join: the spans compress so well that their stored size understates a broadcast's memory use.
    matched_blocks = (
        prefilter_by_keys(blocks, excerpt_spans, "id")
        .join(excerpt_spans.hint("merge"), _BLOCK_KEY)
        .dropDuplicates(_BLOCK_KEY)
    )
    return matched_blocks.select(
        *DOCUMENT_KEY_COLUMNS, inline(evaluate_once(col("text"), slice_excerpts))
    )


def _split_into_blocks(texts: DataFrame, min_length: int) -> DataFrame:
    """Split texts into blocks keyed by offset, so that row size is bounded regardless of text length.

    Blocks overlap so that the anchor spans starting in a block's range match those computed on the full text.
    """
    block_starts = sequence(
        lit(0), greatest(F.length("text") - min_length, lit(0)), lit(BLOCK_BYTES)
    )
    return (
        texts.withColumn("block", explode(block_starts))
        .withColumn("block", greatest(col("block") - 1, lit(0)))
        .withColumn(
            "text",
            substring("text", col("block") + 1, 1 + BLOCK_BYTES + 2 * min_length),
        )
    )


def _resplit_excerpts(
    excerpts: DataFrame, min_length: int, anchor_length: int
) -> DataFrame:
    return excerpts.withColumn(
        "part", explode(_anchor_spans(min_length, anchor_length))
    ).selectExpr(
        *DOCUMENT_KEY_COLUMNS,
        "start + part.start AS start",
        "part.lead",
        "substring(text, part.start + 1, part.length) AS text",
    )


def _merge_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Merge overlapping or adjacent (``start``, ``end``) spans for each key."""
    by_start = Window.partitionBy(*keys).orderBy("start")
    prev_max_end = F.max("end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("opened", F.max(when(col("opens"), col("start"))).over(by_start))
        .groupBy(*keys, "opened")
        .agg(F.max("end").alias("end"), min_by("end", "start").alias("first_end"))
        .withColumnRenamed("opened", "start")
    )


def _merge_adjacent_groups(occurrences: DataFrame, keep: Materializer) -> DataFrame:
    """Merge each repeat group with the groups that continue it at the same locations."""
    group_cols = ["first_id", "first_start", "length", "occurrences"]
    spans = (
        occurrences.groupBy(*group_cols)
        .agg(expr("bit_xor(xxhash64(id, tag, start - first_start)) AS places"))
        .selectExpr("*", "first_start AS start", "first_start + length AS end")
    )
    merged = _merge_spans(spans, ["first_id", "occurrences", "places"]).selectExpr(
        "first_id",
        "start AS first_start",
        "first_end - start AS length",
        "occurrences",
        "end - start AS whole",
    )
    extended = skew_join(
        occurrences, keep(merged), group_cols, counted_in="occurrences"
    )
    return extended.withColumn("length", col("whole")).select(
        *group_cols, "id", "start"
    )


def _compute_anchor_spans(
    texts: pa.Array, min_length: int, anchor_length: int
) -> pa.Array:
    """Split texts into spans of consecutive windows that share an anchor.

    ``opening`` is the hash of a span's first window and the preceding byte.
    """
    data, offsets = get_bytes_and_offsets(texts)
    hasher = SpanHasher(data)
    ranks = mix64(hasher.of(np.s_[:-anchor_length], np.s_[anchor_length:]))
    ranks &= ~_POSITION_MASK
    ranks |= np.arange(len(ranks), dtype=np.uint64)
    n_candidates = min_length - anchor_length + 1
    n_covered = 1
    while step := min(n_covered, n_candidates - n_covered):
        ranks = np.minimum(ranks[:-step], ranks[step:])
        n_covered += step

    # Windows that cross a text boundary are split into separate spans and dropped.
    window_ends = np.maximum(offsets[1:] - min_length + 1, offsets[:-1])
    edges = np.union1d(
        np.flatnonzero(ranks[1:] != ranks[:-1]) + 1,
        np.concatenate([offsets, window_ends]),
    )
    is_within_text = (
        edges[:-1] < window_ends[np.searchsorted(offsets, edges[:-1], "right") - 1]
    )
    starts = edges[:-1][is_within_text]
    ends = edges[1:][is_within_text] + min_length - 1
    anchors = (ranks[starts] & _POSITION_MASK).view(np.int64)
    span_offsets = np.searchsorted(starts, offsets)
    spans = to_struct_array(
        anchor=hasher.of(anchors, anchors + anchor_length).view(np.int64),
        opening=hasher.of(np.maximum(starts - 1, 0), starts + min_length).view(
            np.int64
        ),
        start=(starts - np.repeat(offsets[:-1], np.diff(span_offsets))).astype(
            np.int32
        ),
        length=(ends - starts).astype(np.int32),
        lead=(anchors - starts).astype(np.int32),
    )
    return lists(span_offsets, spans)


def _scan_buckets(
    batches: Iterator[pa.RecordBatch],
    min_length: int,
    report: _Reporter,
    fields: list[str],
) -> Iterator[pa.RecordBatch]:
    def iter_output_rows() -> Iterator[tuple[int, ...]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, members in groupby(rows, itemgetter(0)):
            bucket = list(members)
            excerpts = [Excerpt(*row[1:4]) for row in bucket]
            firsts = [row[4:7] for row in bucket]
            for idx, *values in report(
                scan_suffix_sections(excerpts, min_length), excerpts, firsts
            ):
                yield *bucket[idx][7:], excerpts[idx].copies, *values

    for rows in batched(iter_output_rows(), 10_000):
        yield pa.record_batch(
            list(np.array(rows, np.int64).T), [*_EXCERPT_HASH_KEY, "copies", *fields]
        )


def _report_occurrences(
    found: Iterator[Section], excerpts: list[Excerpt], firsts: list[_Location]
) -> Iterator[tuple[int, ...]]:
    for suffixes, repeats in found:
        for length, start, end in repeats:
            members = suffixes[start:end]
            first_id, _, first_start = min(
                _shift_location(firsts[idx], offset) for idx, offset in members
            )
            n_occurrences = sum(excerpts[idx].copies for idx, _ in members)
            yield from (
                (idx, offset, length, first_id, first_start, n_occurrences)
                for idx, offset in members
            )


def _report_removal_spans(
    found: Iterator[Section], excerpts: list[Excerpt], firsts: list[_Location]
) -> Iterator[tuple[int, ...]]:
    """For each excerpt, report the span to remove from its first copy and the span to remove from later copies.

    All groups in a bucket cover the anchor, so their union is a single span. An occurrence's longest removal comes
    from the innermost group in which it is not first, so only each group's first occurrence needs to be revisited.
    """
    removal_spans: dict[int, list[list[int]]] = {}

    def extend_removal_span(
        suffix: tuple[int, int], length: int, is_later: bool
    ) -> None:
        idx, offset = suffix
        span = removal_spans.setdefault(
            idx, [[excerpts[idx].lead, 0], [excerpts[idx].lead, 0]]
        )[is_later]
        span[:] = min(span[0], offset), max(span[1], offset + length)

    for suffixes, repeats in found:
        active_ranks = list(range(len(suffixes)))
        locations = [_shift_location(firsts[idx], offset) for idx, offset in suffixes]
        for length, start, end in repeats:
            group = slice(
                bisect_left(active_ranks, start), bisect_left(active_ranks, end)
            )
            first_rank = min(active_ranks[group], key=locations.__getitem__)
            for rank in active_ranks[group]:
                if excerpts[suffixes[rank][0]].copies > 1:
                    extend_removal_span(suffixes[rank], length, is_later=True)
                if rank != first_rank:
                    extend_removal_span(suffixes[rank], length, is_later=False)
            active_ranks[group] = [first_rank]
    return (
        (idx, *firsts[idx], *first_span, *later_span)
        for idx, (first_span, later_span) in removal_spans.items()
    )


def _shift_location(location: _Location, offset: int) -> _Location:
    return location[0], location[1], location[2] + offset
