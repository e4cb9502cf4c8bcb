import os
from collections.abc import Callable, Iterable

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.archives import arrow_table
from tests.llm.texts import CONFLICTING_COLUMNS


@pytest.fixture(autouse=True)
def few_partitions(configure) -> None:
    configure(
        {"spark.sql.shuffle.partitions": 3, "spark.sql.leafNodeDefaultParallelism": 3}
    )


@pytest.fixture
def documents(spark: SparkSession) -> Callable[..., DataFrame]:
    """Build documents from tuples, adding columns whose names collide with the operators' internal columns."""

    def build_documents(
        rows: Iterable[tuple], schema: str = "doc_id bigint, text string"
    ) -> DataFrame:
        df = spark.createDataFrame(arrow_table(schema, rows), schema)
        return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})

    return build_documents


@pytest.fixture(scope="session")
def sample_corpus() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample_corpus: str) -> dict[int, str]:
    columns = pq.read_table(f"{sample_corpus}/documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))
