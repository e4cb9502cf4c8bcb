"""Find benchmark passages in training text, and remove the passages or their documents. No Python runs in tasks.

The benchmark's word windows are hashed and broadcast. Documents are scanned where they lie: each word looks up the
lengths of the windows that begin with it, the window of that length is hashed and looked up, and a hit is verified
word by word. Only hits are shuffled.
"""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_prepend,
    array_sort,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sequence,
    substr,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from roadsieve.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    column,
    evaluate_once,
    content_key,
    run_preserving_columns,
    alias_columns,
    join_results,
)
from roadsieve.session import materialize, temporary_tables

WINDOW_WORDS = 13
MAX_BROADCAST_BYTES = 128 << 20

_RESULT_COLUMNS = ("n_words", "n_hit", "hit_spans", "items", "contaminated")
# A word is a run of ASCII letters, digits and characters outside ASCII.
_LETTERS = r"a-z\x{80}-\x{10FFFF}A-Z0-9"
_WORD = f"[{_LETTERS}]+"
# What a broadcast row takes besides the bytes of its words, and what each word and each item id adds.
_ROW_BYTES, _ENTRY_BYTES = 96, 16


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    min_percent: float = 5,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add what each document shares with ``benchmark``, a table of ``item_id`` and ``text``.

    Words are compared with A-Z in lower case. A window is ``window_words`` consecutive words of an item, or all
    words of a shorter item, and a document's word is hit if it lies in an occurrence of a window. The new columns:

    - ``n_words`` and ``n_hit``;
    - ``hit_spans``: the longest runs of hit words, as word numbers from 0, ``end`` excluded;
    - ``items``: the distinct ids of the items that occur, as sorted strings;
    - ``contaminated``: whether some words, and ``min_percent`` of them at least, are hit.

    A benchmark whose windows exceed ``max_broadcast_bytes`` is broadcast in shares, with one scan for each.

    Null and empty texts have no words, on either side, and long ones are scanned in full. The result depends on
    the text alone, so repeated rows and null ids make no difference. An item without an id hits but is not listed.
    """
    key = content_key(id_col, text_col)
    text = column(text_col)
    scanned = docs.select(*alias_columns(key), _extract_words(text).alias("words"))
    with temporary_tables(docs.sparkSession) as keep:
        windows = keep(_build_benchmark_windows(benchmark, window_words))
        shares = _estimate_broadcast_bytes(windows) // max_broadcast_bytes + 1
        hits = [
            keep(
                _find_window_matches(
                    scanned, windows.filter(pmod("hash", lit(shares)) == share)
                )
            )
            for share in range(shares)
        ]
        findings = materialize(
            _aggregate_matches_by_document(reduce(DataFrame.union, hits))
        )

    def results(found: Column) -> dict[str, Column]:
        return {
            "n_hit": coalesce(found["n_hit"], lit(0)),
            "hit_spans": coalesce(found["spans"], array()),
            "items": coalesce(found["items"], array()),
            "contaminated": coalesce(
                100 * found["n_hit"] >= min_percent * found["n_words"], lit(False)
            ),
        }

    counted = docs.withColumn(
        "n_words", zeroifnull(regexp_count(text, lit(_WORD))).cast("long")
    )
    return join_results(counted, findings, key, results)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float | str
) -> DataFrame:
    """The rows that are not contaminated, unchanged. ``options`` are those of ``mark_contamination``."""
    return run_preserving_columns(
        docs,
        _RESULT_COLUMNS,
        lambda rows: mark_contamination(rows, benchmark, **options).filter(
            "NOT contaminated"
        ),
    )


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text_col: str = "text",
    **options: float | str,
) -> DataFrame:
    """Keep all rows, but cut each run of hit words, with the punctuation that follows it, from their texts."""
    text, spans = column(text_col), col("hit_spans")
    # With a blank put in front, piece 0 is whatever precedes the first word and piece n + 1 begins with word n.
    pieces = regexp_extract_all(
        concat(lit(" "), text), lit(f"{_WORD}[^{_LETTERS}]*|[^{_LETTERS}]+"), 0
    )

    def between_spans(parts: Column) -> Column:
        starts = array_prepend(spans["end"], -1)
        ends = array_append(spans["start"], F.size(parts) - 1)
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(parts, start + 2, end - start)
            )
        )

    rest = substr(array_join(evaluate_once(pieces, between_spans), ""), lit(2))
    cut = when(F.size(spans) > 0, rest).otherwise(text)

    def mark_and_cut(rows: DataFrame) -> DataFrame:
        return mark_contamination(
            rows, benchmark, text_col=text_col, **options
        ).withColumn(text_col, cut)

    return run_preserving_columns(docs, _RESULT_COLUMNS, mark_and_cut)


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(
        translate(text, ascii_uppercase, ascii_lowercase), lit(_WORD), 0
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Each distinct ``window`` with its ``hash`` and the ``items`` that hold it."""
    starts = sequence(lit(1), greatest(F.size("words") - window_words + 1, lit(1)))
    return (
        benchmark.select(
            col("item_id").cast("string").alias("item"),
            _extract_words(col("text")).alias("words"),
        )
        .filter(F.size("words") > 0)
        .withColumn("start", explode(starts))
        .groupBy(F.slice("words", col("start"), window_words).alias("window"))
        .agg(collect_set("item").alias("items"))
        .withColumn("hash", xxhash64("window"))
    )


def _estimate_broadcast_bytes(windows: DataFrame) -> int:
    entries = concat("window", "items")
    size = (
        _ROW_BYTES
        + _ENTRY_BYTES * F.size(entries)
        + octet_length(array_join(entries, ""))
    )
    return windows.agg(F.sum(size)).first()[0] or 0


def _find_window_matches(scanned: DataFrame, windows: DataFrame) -> DataFrame:
    """The verified occurrences of the windows. All steps fuse into one loop, so the words are never copied."""
    openings = windows.select(
        xxhash64(col("window")[0]).alias("opening"), F.size("window").alias("length")
    )
    here = F.slice("words", col("start") + 1, col("length"))
    # Written as an inequality, the check is made on hits only instead of becoming part of the join's key.
    verified = ~((here < col("window")) | (here > col("window")))
    fits = col("start") + col("length") <= F.size("words")
    # A plain posexplode would have the text split twice more, for a filter on empty arrays.
    return (
        scanned.select("*", posexplode_outer("words").alias("start", "word"))
        .join(
            broadcast(openings.distinct()), (xxhash64("word") == col("opening")) & fits
        )
        .join(broadcast(windows), (xxhash64(here) == col("hash")) & verified)
        .select(
            *DOCUMENT_KEY_COLUMNS,
            F.size("words").cast("long").alias("n_words"),
            "start",
            "length",
            "items",
        )
    )


def _aggregate_matches_by_document(hits: DataFrame) -> DataFrame:
    def united(arrays: Column) -> Column:
        return array_sort(array_distinct(flatten(collect_set(arrays))))

    hit = col("hit")
    shifted = transform("hit", lambda word: word + 1)
    starts = array_except(hit, shifted)
    ends = array_except(shifted, hit)
    return (
        hits.groupBy(*DOCUMENT_KEY_COLUMNS, "n_words")
        .agg(
            united(expr("sequence(start, start + length - 1)")).alias("hit"),
            united(col("items")).alias("items"),
        )
        .withColumn("spans", arrays_zip(starts.alias("start"), ends.alias("end")))
        .select(
            *DOCUMENT_KEY_COLUMNS,
            "n_words",
            F.size(hit).cast("long").alias("n_hit"),
            "spans",
            "items",
        )
    )
