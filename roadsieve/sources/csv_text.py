"""Read CSV files with a header row into string columns. The result is independent of file size and layout."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, raise_error, when

from roadsieve.functions.text import null_if_marker
from roadsieve.sources.csv_lines import detect_layout, scan_records
from roadsieve.sources.snapshots import readable_path


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file or directory of part files, or an empty list if it is empty."""
    return list(detect_layout(spark, readable_path(spark, path)).header)


def read_csv_text(
    spark: SparkSession, path: str, keep_null_markers: bool = False
) -> DataFrame:
    """Read a CSV file, or a directory of part files with identical headers, without trimming or casting.

    Missing trailing fields become null, as do null markers unless ``keep_null_markers`` is set. Duplicate column
    names get the suffix ``.1``, ``.2`` and so on. An unclosed quote raises ``ValueError``. Too many fields, an
    unquoted line break or a mismatched header fail the Spark job that reads them. Each error names the file.
    """
    source = readable_path(spark, path)
    layout = detect_layout(spark, source)
    if not layout.header:
        return spark.range(0).select()
    scan = scan_records(spark, [source], layout)
    for file, reason in scan.refused.items():
        raise ValueError(f"{file if source == path else path}: {reason}")
    file = col("file") if source == path else lit(path)
    is_valid = when(col("problem").isNull(), True).otherwise(
        raise_error(concat_ws(": ", file, "problem"))
    )
    raw_df = scan.records.filter(is_valid).selectExpr(
        *(f"get(fields, {i}) AS _{i}" for i in range(len(layout.header)))
    )
    df = (
        raw_df
        if keep_null_markers
        else raw_df.select(*map(null_if_marker, raw_df.columns))
    )
    return df.toDF(*_deduplicate_column_names(layout.header))


def _deduplicate_column_names(header: Sequence[str]) -> list[str]:
    seen: Counter[str] = Counter()
    names = []
    for name in header:
        names.append(f"{name}.{seen[name]}" if seen[name] else name)
        seen[name] += 1
    return names
