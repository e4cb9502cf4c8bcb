"""Read CSV files of any size in parallel, even when quoted fields contain line breaks.

Files are read as lines, in input splits. A task cannot tell whether its split starts inside a quoted field, so a
first scan computes whether each split ends inside quotes for both start states (``from_outside`` and
``from_inside``). Chaining these transitions from the start of the file resolves the state of every split. A second
scan then assembles lines into records within each split. Only the few records that cross a split boundary are shuffled.
"""

import csv
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from roadsieve.functions.csv_records import ends_inside_quotes, is_blank, split_record
from roadsieve.functions.quoting import literal
from roadsieve.operators.conform import with_computed_columns
from roadsieve.session import local_table, ship_with_tasks
from roadsieve.sources import filesystem

ship_with_tasks(__name__)

# Longer records are rejected because each must fit in one row. They are almost always caused by a stray quote.
MAX_RECORD_BYTES = 64 * 1024**2
# Bounds the broadcast table, which has one row per split. This allows 128 TB at Spark's default split size.
MAX_SPLITS = 1024**2

_RECORD_TOO_LONG_MESSAGE = "overlong CSV record (stray quote?)"
_SPLITS_SCHEMA = "file string, start long, split int, resumed_line long, opened_in int, header_line long, crosses boolean"
_FRAGMENTS_SCHEMA = (
    "split int, line long, resumes boolean, text string, stays_open boolean"
)


@dataclass(frozen=True)
class CsvLayout:
    """Column names and line terminator detected from a file's first line: LF (also used for CRLF) or a bare CR."""

    header: tuple[str, ...] = ()
    line_end: str = "\n"


@dataclass(frozen=True)
class ScanResult:
    """Parsed data ``records``, plus the files rejected before parsing (``refused``), mapped to the reason.

    Each record has a ``file``, its ``fields`` and a ``problem``, which is null if it is valid. Records with the same
    ``run`` number are contiguous and in order, and runs are numbered by file name and offset.
    """

    records: DataFrame
    refused: dict[str, str]


def detect_layout(spark: SparkSession, path: str) -> CsvLayout:
    """Detect the layout of a file, or of the first non-blank part file in a directory."""
    for file in sorted(_read_text(spark, [path]).inputFiles()):
        head = b""
        for block in filesystem.read_blocks(spark, unquote(file)):
            head = re.sub(rb"\A(?:\xef\xbb\xbf)?(?:[ \t]*[\r\n])*", b"", head + block)
            if re.search(rb"(?s)[\r\n].", head) or len(head) > MAX_RECORD_BYTES:
                break
        line, eol = re.match(rb"([^\r\n]*)(\r?\n?)", head).groups()
        if line.strip(b" \t"):
            return CsvLayout(
                tuple(next(csv.reader([line.decode(errors="replace")]))),
                "\r" if eol == b"\r" else "\n",
            )
    return CsvLayout()


def scan_records(
    spark: SparkSession, paths: Sequence[str], layout: CsvLayout
) -> ScanResult:
    """Parse files, or directories of part files, that share a layout. Blank lines between records are skipped."""
    lines_df = _read_numbered_lines(spark, paths, layout.line_end)
    summaries = sorted(_summarize_quote_states(lines_df).take(MAX_SPLITS + 1))
    if len(summaries) > MAX_SPLITS:
        raise ValueError(
            f"more than {MAX_SPLITS} splits: read fewer files or raise spark.sql.files.maxPartitionBytes"
        )
    splits, rejected_files = [], {}
    for file, file_summaries in groupby(summaries, lambda summary: summary.file):
        try:
            splits += list(_resolve_split_states(file_summaries, len(splits)))
        except ValueError as error:
            rejected_files[unquote(file)] = str(error)
    splits_df = broadcast(local_table(spark, splits, _SPLITS_SCHEMA))

    split_lines_df = lines_df.join(splits_df, ["file", "start"])
    records_df = split_lines_df.selectExpr("split", "line", "text", "2 * split AS run")
    if any(summary.opens_quotes for summary in summaries):
        records_df = _assemble_records(
            split_lines_df,
            splits_df,
            layout.line_end,
            any(split[-1] for split in splits),
        )
    return ScanResult(
        _parse_and_validate(records_df.join(splits_df, "split"), layout.header),
        rejected_files,
    )


def _read_text(
    spark: SparkSession, paths: Sequence[str], line_end: str = "\n"
) -> DataFrame:
    return spark.read.text(
        list(map(filesystem.escape_glob, paths)),
        lineSep=line_end,
        recursiveFileLookup=True,
    )


def _read_numbered_lines(
    spark: SparkSession, paths: Sequence[str], line_end: str
) -> DataFrame:
    """Read numbered lines with split boundaries that are stable across scans."""
    # Split boundaries depend on the config of the session that opened the files and, by default, on the executors
    # alive at scan time. A separate session pins them.
    reader_session = spark.newSession()
    pinned_conf = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    } | spark.conf.getAll
    for key, value in pinned_conf.items() - reader_session.conf.getAll.items():
        if key.startswith("spark.sql.") or not key.startswith("spark."):
            reader_session.conf.set(key, value)
    text_df = _read_text(reader_session, paths, line_end)
    caller_session_df = spark.sql(
        "SELECT '' AS file, 0L AS start, 0L AS line, '' AS text LIMIT 0"
    )
    return caller_session_df.union(
        text_df.select(
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id(),
            "value",
        )
    ).withColumns(
        {
            "from_outside": ends_inside_quotes("text", starts_inside=False),
            "from_inside": ends_inside_quotes("text", starts_inside=True),
        }
    )


def _summarize_quote_states(lines_df: DataFrame) -> DataFrame:
    """Aggregate per-line quote state transitions into one summary per split.

    A line where ``from_outside`` equals ``from_inside`` sets the state regardless of earlier lines. Any other line
    preserves or toggles it. The same holds for a whole split.
    """
    toggled_sql = "aggregate(flips, false, (odd, line) -> odd != (2 * line > coalesce(settled, -1)))"
    return (
        lines_df.groupBy("file", "start")
        .agg(
            expr("min(line) AS first_line"),
            expr(
                r"min(line) FILTER (WHERE text >= '!' OR text RLIKE '[^ \t\r]') AS first_text"
            ),
            expr("sum(octet_length(text)) AS bytes"),
            expr("bool_or(from_outside) AS opens_quotes"),
            expr("bool_and(from_inside) AS never_closes"),
            expr(
                "max(2 * line + int(from_outside)) FILTER (WHERE from_outside = from_inside) AS settled"
            ),
            expr(
                "collect_list(line) FILTER (WHERE from_outside AND NOT from_inside) AS flips"
            ),
        )
        .withColumn(
            "from_outside", expr(f"coalesce(settled % 2 = 1, false) != {toggled_sql}")
        )
        .withColumn(
            "from_inside", expr(f"coalesce(settled % 2 = 1, true) != {toggled_sql}")
        )
        .drop("settled", "flips")
    )


def _resolve_split_states(
    summaries: Iterator[Row], first_split_id: int
) -> Iterator[tuple]:
    """Yield a ``_SPLITS_SCHEMA`` row for each split of one file. Raises ``ValueError`` on malformed quoting."""
    in_quotes = False
    has_header = False
    opened_in = None
    open_record_bytes = 0
    for split_id, split in enumerate(summaries, first_split_id):
        ends_in_quotes = split.from_inside if in_quotes else split.from_outside
        resumed_line = split.first_line if in_quotes else None
        header_line = None if has_header else split.first_text
        yield split.file, split.start, split_id, resumed_line, opened_in, header_line, in_quotes or ends_in_quotes
        if in_quotes and split.never_closes:
            open_record_bytes += split.bytes
        elif open_record_bytes > MAX_RECORD_BYTES:
            raise ValueError(_RECORD_TOO_LONG_MESSAGE)
        else:
            opened_in, open_record_bytes = split_id, 0
        in_quotes = ends_in_quotes
        has_header = has_header or split.first_text is not None
    if in_quotes:
        raise ValueError("unclosed quote")


def _assemble_records(
    lines_df: DataFrame, splits: DataFrame, line_end: str, has_cross_split: bool
) -> DataFrame:
    def to_fragments(df: DataFrame) -> DataFrame:
        columns = [
            "split",
            "line",
            "line <=> resumed_line AS resumes",
            "text",
            "from_outside",
            "from_inside",
        ]
        return df.selectExpr(*columns).mapInArrow(
            partial(_join_lines, line_end=line_end), _FRAGMENTS_SCHEMA
        )

    complete_df = (
        to_fragments(lines_df)
        .filter("NOT (resumes OR stays_open)")
        .selectExpr("split", "line", "text", "2 * split AS run")
    )
    if not has_cross_split:
        return complete_df
    cross_split_df = (
        to_fragments(lines_df.filter("crosses"))
        .filter("resumes OR stays_open")
        .join(splits, "split")
        .groupBy(expr("if(resumes, opened_in, split) AS first"))
        .agg(sort_array(collect_list(struct("split", "line", "text"))).alias("pieces"))
        .selectExpr(
            "first",
            "pieces[0].line",
            f"array_join(pieces.text, {literal(line_end)})",
            "2 * first + 1",
        )
    )
    return complete_df.union(cross_split_df)


def _join_lines(
    batches: Iterator[pa.RecordBatch], line_end: str
) -> Iterator[pa.RecordBatch]:
    """Concatenate each record's lines within a split, avoiding the shuffle that a window function would need."""

    def build_fragments(
        lines: pa.RecordBatch, end_indices: np.ndarray, stays_open: np.ndarray
    ) -> pa.RecordBatch:
        offsets = np.append(0, end_indices + 1).astype(np.int32)
        texts = pa.ListArray.from_arrays(offsets, lines["text"].cast(pa.string()))
        first_lines = lines.select(["split", "line", "resumes"]).take(offsets[:-1])
        return first_lines.append_column(
            "text", pc.binary_join(texts, line_end)
        ).append_column("stays_open", stays_open)

    carryover = []
    for batch in batches:
        lines = pa.concat_batches([*carryover, batch])
        split_ids, resumes, from_outside, from_inside = (
            lines[name].to_numpy(zero_copy_only=False)
            for name in ("split", "resumes", "from_outside", "from_inside")
        )
        is_split_start = np.append(True, split_ids[1:] != split_ids[:-1])
        reset_indices = np.maximum.accumulate(
            np.arange(len(lines)) * (is_split_start | (from_outside == from_inside))
        )
        toggle_parity = np.logical_xor.accumulate(from_outside & ~from_inside)
        in_quotes = (np.where(resumes, from_inside, from_outside) ^ toggle_parity)[
            reset_indices
        ] ^ toggle_parity
        end_indices = np.flatnonzero(~in_quotes | np.append(is_split_start[1:], False))
        yield build_fragments(lines, end_indices, in_quotes[end_indices])
        carryover = (
            [lines.slice(end_indices.max(initial=-1) + 1)] if in_quotes[-1] else []
        )
    for lines in carryover:
        yield build_fragments(lines, np.array([len(lines) - 1]), np.array([True]))


def _parse_and_validate(records_df: DataFrame, header: Sequence[str]) -> DataFrame:
    text_without_cr = expr(
        r"if(endswith(text, '\r'), left(text, length(text) - 1), text)"
    )
    header_error = literal(f"not the header {','.join(header)}")
    error_sql = f"""CASE
        WHEN line = header_line THEN if(fields = array({", ".join(map(literal, header))}), NULL, {header_error})
        WHEN octet_length(text) > {MAX_RECORD_BYTES} THEN '{_RECORD_TOO_LONG_MESSAGE}'
        WHEN fields IS NULL THEN concat('broken CSV record (unquoted line break): ', left(text, 200))
        WHEN size(fields) > {len(header)} THEN concat('broken CSV record (too many fields): ', left(text, 200))
    END"""
    non_blank_df = records_df.withColumn("text", text_without_cr).filter(
        ~is_blank("text")
    )
    return (
        with_computed_columns(non_blank_df, {"fields": split_record("text")})
        .withColumn("problem", expr(error_sql))
        .filter("NOT line <=> header_line OR problem IS NOT NULL")
        .selectExpr(
            "url_decode(replace(file, '+', '%2B')) AS file", "run", "fields", "problem"
        )
    )
