"""End-to-end pipeline from landed CSV to Gold: collisions, vehicles and casualties per year and district."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    nullif,
    translate,
    year,
)

from roadsieve.datasets import CASUALTIES, CRASHES, UNLINKED_COLLISION_IDS, VEHICLES
from roadsieve.functions.text import UNKNOWN
from roadsieve.plans.silver.run import validate_run_date, run_silver
from roadsieve.sources import parquet
from roadsieve.sources.lake import Lake


def run_gold(
    spark: SparkSession,
    root: str,
    *,
    variant: str = "full",
    run_date: str | None = None,
    current_year: int | None = None,
) -> DataFrame:
    """Load both datasets into Silver, then overwrite ``gold/district_totals`` from those tables and return it.

    Gold is written only after both Silver runs succeed. The options are passed through to ``run_silver``.
    """
    run_date = validate_run_date(run_date)
    vehicles_lake = Lake(spark, root, VEHICLES)
    crashes_lake = Lake(spark, root, CRASHES)
    for dataset in (VEHICLES, CRASHES):
        run_silver(
            spark,
            root,
            dataset=dataset.name,
            variant=variant,
            run_date=run_date,
            current_year=current_year,
        )
    totals = district_totals(vehicles_lake.read_silver(), crashes_lake.read_silver())
    return parquet.store(totals, vehicles_lake.table("gold", "district_totals"))


def district_totals(vehicles: DataFrame, crashes: DataFrame) -> DataFrame:
    """Aggregate totals per crash year and district. Unmatched vehicles form one row with a null year and district.

    Records of the same collision are merged using the earliest date, the maximum counts and the alphabetically first
    district. Both sides are aggregated to one row per collision id before the join to avoid skew.
    """
    district = nullif(translate("district", ascii_lowercase, ascii_uppercase), lit(""))
    collisions = (
        crashes.filter(~col("collision_id").isin(*UNLINKED_COLLISION_IDS))
        .groupBy("collision_id")
        .agg(
            year(F.min("crash_date")).alias("crash_year"),
            coalesce(F.min(district), lit(UNKNOWN)).alias("district"),
            *(F.max(name).alias(name) for name in CASUALTIES),
        )
    )
    vehicle_totals = vehicles.groupBy("collision_id").agg(
        count("*").alias("vehicles"), F.sum("vehicle_year").alias("years")
    )
    return (
        collisions.join(vehicle_totals, "collision_id", "full")
        .groupBy("crash_year", "district")
        .agg(
            count("crash_year").alias("collisions"),
            *(
                F.sum(greatest(name, lit(0))).alias(name)
                for name in ("vehicles", *CASUALTIES)
            ),
            expr("sum(crash_year * vehicles - years) / sum(vehicles) AS mean_age"),
        )
    )
