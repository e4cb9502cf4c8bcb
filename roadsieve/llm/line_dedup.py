"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Two lines are within k edits only if deleting at most k characters from each yields a common variant (Bocek, Hunt and
Stiller, "Fast similarity search in large dictionaries", 2007). Deletion variants are hashed and used as join keys,
and candidate pairs are verified by edit distance. Three optimizations reduce the cost without losing any matches:

- Identical lines are deduplicated by fingerprint first, so even a very frequent line costs only one row.
- Lines within k edits share one of k + 1 segments, so lines with no shared segment skip variant generation.
- Among lines that yield a variant by deleting the same positions, the earliest is at least as good a match as any.
  Only that line is used as a match candidate, which avoids an all-pairs join among many similar lines.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    replace,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from roadsieve.llm.alignment import edit_distance
from roadsieve.llm.arrays import (
    SpanHasher,
    sizes_to_offsets,
    lists,
    apply_text_kernel,
    mix64,
    expand_group_indices,
    to_struct_array,
)
from roadsieve.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    column,
    evaluate_once,
    document_key,
    fingerprint,
    select_valid_documents,
    run_preserving_columns,
    join_results,
)
from roadsieve.operators.skew import prefilter_by_keys, skew_join
from roadsieve.session import Materializer, materialize, temporary_tables

_LINE_HASH_KEY = ["high", "low"]
_LINE_POSITION_KEY = [*DOCUMENT_KEY_COLUMNS, "line_no"]


def dedupe_lines(
    docs_df: DataFrame,
    *,
    max_edits: int = 1,
    min_chars: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Remove each line whose edit distance to an earlier line is at most ``max_edits``.

    Lines are ordered by document id, then line number, and an earlier line counts even if it is also removed.
    Text is split on line feeds and compared without normalization. Lines shorter than ``min_chars`` match only exact
    duplicates, and blank lines are always kept. A line of n characters has about n ** ``max_edits`` variants.

    Adds ``n_lines`` (the line count before removal) and ``removed_lines``. Each entry has the zero-based ``line_no``,
    the ``first_id`` and ``first_line_no`` of the earliest matching line, and the edit distance ``edits``.

    Null text stays null and has zero lines; rows with a null id are not deduplicated. Long texts and lines are not
    truncated. Rows with the same id and text count as one document and get the same result. Different texts that
    share an id are ordered by hash.
    """
    if not 0 <= max_edits < min_chars:
        raise ValueError("max_edits must be at least 0 and less than min_chars")
    texts_df = select_valid_documents(docs_df, id_col, text_col)
    with temporary_tables(docs_df.sparkSession) as materialize_temp:
        segments = when(col("chars") >= min_chars, _segment_keys(max_edits)).alias(
            "segments"
        )
        lines_df = materialize_temp(
            texts_df.select(
                *DOCUMENT_KEY_COLUMNS,
                posexplode(_split_lines(col("text"))).alias("line_no", "line")
            )
            .filter(col("line").rlike(r"\S"))
            .withColumn("chars", length("line"))
            .select(
                *fingerprint("line"),
                struct(*_LINE_POSITION_KEY).alias("place"),
                segments
            )
        )
        distinct_lines_df = materialize_temp(
            lines_df.groupBy(*_LINE_HASH_KEY, "segments").agg(
                F.min("place").alias("first"), count("*").alias("n")
            )
        )
        candidates_df = materialize_temp(
            _join_line_text(
                materialize_temp(
                    _find_candidate_lines(distinct_lines_df, materialize_temp)
                ),
                texts_df,
            )
        )
        matches_df = materialize_temp(
            _find_earliest_matches(
                distinct_lines_df,
                _find_near_matches(candidates_df, max_edits, materialize_temp),
            )
        )

        removed_line = struct(
            "place.line_no",
            col("first.id").alias("first_id"),
            col("first.line_no").alias("first_line_no"),
            "edits",
        )
        removals_df = materialize(
            skew_join(
                lines_df.drop("segments"), matches_df, _LINE_HASH_KEY, counted_in="n"
            )
            .filter("place != first")
            .groupBy("place.id", "place.tag")
            .agg(array_sort(collect_set(removed_line)).alias("removed"))
        )

    def build_result_columns(result: Column) -> dict[str, Column]:
        text = column(text_col)
        removed_lines = result["removed"]
        n_line_feeds = octet_length(text) - octet_length(replace(text, lit("\n")))
        return {
            text_col: when(removed_lines.isNull(), text).otherwise(
                _remove_lines(text, removed_lines["line_no"])
            ),
            "n_lines": coalesce(n_line_feeds + 1, lit(0)),
            "removed_lines": coalesce(removed_lines, array()),
        }

    return join_results(
        docs_df, removals_df, document_key(id_col, text_col), build_result_columns
    )


def drop_repeated_lines(
    docs_df: DataFrame, *, text_col: str = "text", **options: int | str
) -> DataFrame:
    """Apply ``dedupe_lines``, drop documents that become blank, and return only the input columns."""

    def deduplicate(df: DataFrame) -> DataFrame:
        should_keep = (size("removed_lines") == 0) | column(text_col).rlike(r"\S")
        return dedupe_lines(df, text_col=text_col, **options).filter(should_keep)

    return run_preserving_columns(docs_df, ["n_lines", "removed_lines"], deduplicate)


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_numbers = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_line_numbers, lambda line_no: lines[line_no]), "\n"
        )

    return evaluate_once(_split_lines(text), join_remaining_lines)


def _segment_keys(max_edits: int) -> Column:
    """Build blocking keys; lines within ``max_edits`` share at least one (Li, Deng, Wang and Feng, "Pass-Join", 2011).

    The shorter line is split evenly into segments. The longer line is hashed at each segment's possible offsets.
    """
    n_segments, keys = max_edits + 1, []
    for length_diff in range(n_segments):
        shorter_length = col("chars") - length_diff
        for segment in range(n_segments):
            start, end = (
                (shorter_length.cast("long") * boundary / n_segments).cast("int")
                for boundary in (segment, segment + 1)
            )
            remaining_edits = max_edits - segment
            for shift in range(
                max(-segment, length_diff - remaining_edits),
                min(segment, length_diff + remaining_edits) + 1,
            ):
                keys.append(
                    xxhash64(
                        shorter_length,
                        lit(segment),
                        substring("line", start + shift + 1, end - start),
                    )
                )
    return array(*keys)


def _find_candidate_lines(
    distinct_lines_df: DataFrame, materialize_temp: Materializer
) -> DataFrame:
    """Return each document's ``wanted`` line numbers: first occurrences that share a segment with a different line."""
    segments_df = distinct_lines_df.select(
        explode("segments").alias("segment"), "first.*"
    )
    shared_segments_df = materialize_temp(
        segments_df.groupBy("segment").count().filter("count > 1")
    )
    candidates_df = skew_join(
        segments_df, shared_segments_df, ["segment"], "left_semi", counted_in="count"
    )
    return candidates_df.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        collect_set("line_no").alias("wanted")
    )


def _join_line_text(line_numbers_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    return (
        prefilter_by_keys(texts_df, line_numbers_df, "id")
        .join(line_numbers_df, DOCUMENT_KEY_COLUMNS)
        .withColumn("lines", _split_lines(col("text")))
        .withColumn("line_no", explode("wanted"))
        .select(
            struct(*_LINE_POSITION_KEY).alias("place"),
            col("lines")[col("line_no")].alias("line"),
        )
        .distinct()
    )


def _find_near_matches(
    candidates_df: DataFrame, max_edits: int, materialize_temp: Materializer
) -> DataFrame:
    """Find each line's earliest preceding match within ``max_edits``, if any, as ``near.first`` and ``near.edits``."""
    numbered_df = materialize_temp(
        candidates_df.withColumn("number", monotonically_increasing_id())
    )
    variants = apply_text_kernel(
        partial(_build_deletion_variants, max_edits=max_edits),
        col("line"),
        "array<struct<key long, gaps int>>",
    )
    # The lines are distinct, so line length and alphabet size bound the number of rows per variant key.
    shared_variants_df = materialize_temp(
        numbered_df.select("number", inline(variants))
        .withColumn("holders", count("*").over(Window.partitionBy("key")))
        .filter("holders > 1")
        .join(numbered_df.drop("line"), "number")
        .select("key", "gaps", "place")
    )
    earliest_df = shared_variants_df.groupBy("key", "gaps").agg(
        F.min("place").alias("first")
    )
    pairs_df = materialize_temp(
        shared_variants_df.join(earliest_df, "key")
        .filter("first < place")
        .select("place", "first")
        .distinct()
    )

    @arrow_udf("int")
    def edit_distance_udf(lines: pa.Array, other_lines: pa.Array) -> pa.Array:
        line_pairs = zip(
            map(_to_code_points, lines.to_pylist()),
            map(_to_code_points, other_lines.to_pylist()),
        )
        return pa.array(
            [
                edit_distance(line, other_line, max_edits)
                for line, other_line in line_pairs
            ],
            pa.int32(),
        )

    verified_match = when(col("edits").isNotNull(), struct("first", "edits"))
    return (
        pairs_df.join(candidates_df, "place")
        .join(candidates_df.toDF("first", "other"), "first")
        .select(
            *fingerprint("line"),
            "first",
            edit_distance_udf("line", "other").alias("edits")
        )
        .groupBy(*_LINE_HASH_KEY)
        .agg(F.min(verified_match).alias("near"))
    )


def _find_earliest_matches(
    distinct_lines_df: DataFrame, near_matches_df: DataFrame
) -> DataFrame:
    """Return the earliest matching position, ``first``, for each distinct line that has occurrences to remove."""
    return (
        distinct_lines_df.join(near_matches_df, _LINE_HASH_KEY, "left")
        .filter("n > 1 OR near IS NOT NULL")
        .selectExpr(
            *_LINE_HASH_KEY,
            "n",
            "coalesce(near.first, first) AS first",
            "zeroifnull(near.edits) AS edits"
        )
    )


def _to_code_points(line: str) -> np.ndarray:
    return np.frombuffer(line.encode("utf-32-le"), np.uint32)


def _build_deletion_variants(lines: pa.Array, max_edits: int) -> pa.Array:
    keys, gap_hashes = zip(
        *(
            _hash_deletion_variants(_to_code_points(line), max_edits)
            for line in lines.to_pylist()
        )
    )
    variants = to_struct_array(
        key=np.concatenate(keys).view(np.int64),
        gaps=np.concatenate(gap_hashes).astype(np.int32),
    )
    return lists(sizes_to_offsets([len(line_keys) for line_keys in keys]), variants)


def _hash_deletion_variants(
    line: np.ndarray, max_edits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct variant's hash and a combined hash of all the sets of deleted positions that produce it."""
    hasher = SpanHasher(line)
    # For each deletion path, track a hash of the characters kept before ``suffix_starts`` and of the deleted positions.
    prefix_hashes = np.zeros(1, np.uint64)
    suffix_starts = np.zeros(1, np.int64)
    path_hashes = np.zeros(1, np.uint64)
    keys, all_path_hashes = [], []
    for n_deleted in range(max_edits + 1):
        if n_deleted:
            parent_idx, offsets = expand_group_indices(len(line) - suffix_starts)
            positions = suffix_starts[parent_idx] + offsets
            prefix_hashes = prefix_hashes[parent_idx] + hasher.of(
                suffix_starts[parent_idx], positions, moved_by=n_deleted - 1
            )
            suffix_starts = positions + 1
            path_hashes = mix64(path_hashes[parent_idx] + suffix_starts.view(np.uint64))
        keys.append(
            prefix_hashes + hasher.of(suffix_starts, len(line), moved_by=n_deleted)
        )
        all_path_hashes.append(path_hashes)
    distinct_keys, inverse_idx = np.unique(np.concatenate(keys), return_inverse=True)
    gap_hashes = np.zeros(len(distinct_keys), np.uint64)
    np.add.at(gap_hashes, inverse_idx, np.concatenate(all_path_hashes))
    return distinct_keys, gap_hashes
