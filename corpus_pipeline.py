"""Turn a raw corpus into a training mix: drop toxic text, repeated lines, near duplicates and benchmark leaks.

Usage: python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes the session, the previous stage's output and the corpus directory. Null and empty texts are scored
like any other and otherwise pass through, empty input gives empty output, and extra columns are preserved.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from roadsieve.llm import decontamination, line_dedup, order_minhash
from roadsieve.llm.reports import (
    corpus_table,
    train_toxicity_model,
    build_weighted_mix,
    word_count,
)
from roadsieve.session import build_session, materialize, temporary_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on ``labels``. Duplicate rows get the same prediction."""
    return train_toxicity_model(docs, corpus_table(spark, sf_dir, "labels")).drop_toxic(
        docs
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and drop documents made up only of such lines."""
    return line_dedup.drop_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster: the document with the smallest id."""
    return order_minhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in windows that match ``benchmark``."""
    return decontamination.drop_contaminated(
        docs, corpus_table(spark, sf_dir, "benchmark")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight to the remaining word count. Return one row per sampled copy, with its ``epoch``."""
    return build_weighted_mix(docs, word_count()).copies


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage."""
    docs = corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with temporary_tables(spark) as save_temp_table:
        for _, stage in filter_stages:
            docs = save_temp_table(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus",
        help="the folder that holds documents, labels and benchmark as Parquet",
    )
    parser.add_argument("output", help="a new folder for the mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
