"""Metrics reports on disk: one small file per run, ``run_date=DATE/metrics.csv``."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, row_number

from roadsieve.operators.metrics import REPORT_TYPES, report_order, stack_report
from roadsieve.sources.filesystem import escape_glob, exists, rename_files

_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in REPORT_TYPES.items())
# Reader options for quotes escaped by doubling. The second defaults to NUL, which would drop NULs from the data.
_QUOTE_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


def write_reports(
    path: str,
    summary_df: DataFrame,
    by_reason_df: DataFrame | None = None,
    tasks: int = 1,
) -> None:
    """Overwrite the report for each run date in the input. Other partitions are kept.

    Invalid input is rejected before any files are modified. ``tasks`` sets the parallelism for writing many reports.
    """
    line_number = row_number().over(
        Window.partitionBy("run_date").orderBy(*report_order())
    )
    lines_df = (
        stack_report(summary_df, by_reason_df)
        .repartition(tasks, "run_date")
        .withColumn("line", line_number)
        # Emit the header as line 0: the file includes the partition column, which Spark's own header would omit.
        .withColumn("line", expr("explode(if(line = 1, array(0, 1), array(line)))"))
        .sortWithinPartitions("run_date", "line")
        .selectExpr(
            "run_date",
            *(
                f"if(line = 0, '{name}', string({name})) AS _{name}"
                for name in REPORT_TYPES
            ),
        )
    )
    lines_df.write.partitionBy("run_date").option(
        "partitionOverwriteMode", "dynamic"
    ).csv(
        path,
        "overwrite",
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    rename_files(
        summary_df.sparkSession,
        f"{escape_glob(path)}/run_date=*/part-*.csv",
        "metrics.csv",
    )


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read the reports of all runs into one DataFrame, which is empty if none have been written."""
    paths = [escape_glob(path)] if exists(spark, path) else []
    reader = spark.read.schema(_SCHEMA)
    return reader.csv(
        paths,
        header=True,
        multiLine=True,
        recursiveFileLookup=True,
        **_QUOTE_ESCAPE_OPTIONS,
    )
