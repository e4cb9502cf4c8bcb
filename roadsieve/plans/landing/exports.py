"""Parse and ingest manual CSV exports, archived as unparsed records. Each file has its own header."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from roadsieve.datasets import VEHICLES
from roadsieve.functions.csv_records import is_blank, split_record
from roadsieve.functions.text import null_if_marker
from roadsieve.operators.conform import conform, with_computed_columns
from roadsieve.operators.quality import annotate, has_route
from roadsieve.operators.rules import CLEAN, DISCARD, QUARANTINE
from roadsieve.operators.skew import skew_join
from roadsieve.plans.landing.headers import HEADER_NAMES_SQL, MISSING_NAMES_SQL
from roadsieve.session import cached, materialize
from roadsieve.sources import parquet
from roadsieve.sources.archive import Archive
from roadsieve.sources.lake import Lake

log = logging.getLogger(__name__)

REJECT = "reject"


def split_exports(archive: Archive) -> DataFrame:
    """Parse each non-blank record, using its file's header to extract the five required columns as raw strings.

    ``width`` is the number of header columns: 0 if there is no header and null if the file is not in the catalog.
    ``is_broken`` flags a record that is malformed or has more fields than the header.
    """
    headers = archive.table("bronze_files").selectExpr(
        "file_id",
        "file_name",
        f"size({HEADER_NAMES_SQL}) AS width",
        f"size({MISSING_NAMES_SQL}) = 0 AS has_columns",
        *(
            f"int(array_position({HEADER_NAMES_SQL}, '{name.upper()}')) AS {name}_at"
            for name in VEHICLES.columns
        ),
    )
    lines = skew_join(
        archive.table("bronze_lines").filter(~is_blank("raw_text")),
        headers,
        ["file_id"],
        "left",
    )
    return with_computed_columns(
        lines, {"fields": split_record("raw_text")}
    ).selectExpr(
        "line_id",
        "file_id",
        "file_name",
        "raw_text",
        "width",
        "has_columns",
        "fields IS NULL OR size(fields) > width AS is_broken",
        *(f"get(fields, {name}_at - 1) AS {name}" for name in VEHICLES.columns),
    )


def _summarize_rejections(records: DataFrame) -> DataFrame:
    cause_sql = """CASE
        WHEN width IS NULL THEN 'unlisted'
        WHEN width = 0 THEN 'no_header'
        WHEN is_broken THEN 'broken_record'
    END"""
    return (
        records.withColumn("cause", expr(cause_sql))
        .filter("cause IS NOT NULL")
        .groupBy("file_id", "file_name", "cause")
        .agg(
            count("*").alias("unreadable_records"),
            F.min("line_id").alias("first_line_id"),
        )
    )


def rejected_exports(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return the files that ``scan_exports`` rejects, each with the cause and the first unparseable record."""
    return _summarize_rejections(split_exports(Archive(spark, archive_path)))


def scan_exports(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the exports as untrimmed strings. Files with any unparseable record are skipped with a warning.

    Missing columns, missing trailing fields and null markers are read as null.
    """
    records = split_exports(Archive(spark, archive_path))
    rejected_files = materialize(_summarize_rejections(records))
    for file in rejected_files.toLocalIterator():
        log.warning(
            "refused file %d (%s): %s at line %d",
            file.file_id,
            file.file_name,
            file.cause,
            file.first_line_id,
        )
    values = records.select(
        "file_id", *(null_if_marker(name).alias(name) for name in VEHICLES.columns)
    )
    return skew_join(values, rejected_files.select("file_id"), ["file_id"], "left_anti")


def ingest_exports(
    spark: SparkSession, archive_path: str, root: str | None = None
) -> DataFrame:
    """Load the exports, rejecting unparseable records individually, and return every record with its route.

    Clean and quarantined records are written to separate tables. A third table holds discarded records and those
    rejected as ``missing_columns`` or ``broken_record``, along with their raw text.
    """
    archive = Archive(spark, archive_path)
    lake = Lake.at(spark, root)
    rejection_sql = "CASE WHEN has_columns IS NOT TRUE THEN 'missing_columns' WHEN is_broken THEN 'broken_record' END"
    parsed = (
        split_exports(archive)
        .withColumn("rejection", expr(rejection_sql))
        .withColumns(
            {
                name: expr(f"if(rejection IS NULL, {name}, NULL)")
                for name in VEHICLES.columns
            }
        )
    )
    typed = conform(
        parsed, VEHICLES.fields, keep=["line_id", "file_id", "raw_text", "rejection"]
    )
    routed = annotate(typed, archive.rules).withColumns(
        {
            "dq_reasons": coalesce("rejection", "dq_reasons"),
            "route": expr(f"nvl2(rejection, '{REJECT}', route)"),
        }
    )

    def write_layer(df: DataFrame, layer: str) -> DataFrame:
        return parquet.store(df, lake.table(layer, "vehicle_exports")).drop("raw_text")

    with cached(routed.drop("rejection")) as records:
        clean = write_layer(records.filter(has_route(CLEAN)).drop("raw_text"), "silver")
        quarantined = write_layer(
            records.filter(has_route(QUARANTINE)).drop("raw_text"), "silver_quarantine"
        )
        rejected = write_layer(
            records.filter(has_route(DISCARD, REJECT)), "silver_rejects"
        )
    return clean.unionByName(quarantined).unionByName(rejected)
