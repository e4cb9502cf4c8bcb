import os
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack

import pytest
from pyspark.sql import DataFrame, SparkSession

from roadsieve.operators.skew import HOT_ROWS_SETTING
from roadsieve.session import build_session, overridden
from roadsieve.sources.archive import AS_OF_SETTING
from tests.archives import arrow_table, generate_edge_case_tables, write_archive


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Planning and compilation dominate runtime on small tables. These three settings roughly halve that cost.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            # Use a time zone with DST transitions to expose unintended time zone dependencies.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.ui.showConsoleProgress": "false",
            AS_OF_SETTING: "2026-02-27",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Build a small DataFrame from a schema and tuples."""
    return lambda schema, *rows: spark.createDataFrame(
        arrow_table(schema, rows), schema
    )


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[Mapping[str, object]], None]]:
    """Override session settings for one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(
            overridden(spark, {k: str(v) for k, v in settings.items()})
        )


@pytest.fixture
def as_if_large(configure: Callable[[Mapping[str, object]], None]) -> None:
    """Force the large-data code paths by disabling broadcast joins and lowering the hot key threshold."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1, HOT_ROWS_SETTING: 5})


@pytest.fixture(scope="session")
def sample_archive() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_archive(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"))
