"""Tests for the physical plan properties that keep the corpus operators efficient at scale."""

import re

import pytest

from roadsieve.llm import reports
from roadsieve.llm.chat import format_chats
from tests.test_physical_plans import explain_plan


@pytest.fixture(autouse=True)
def fixed_plans(configure, as_if_large):
    configure({"spark.sql.adaptive.enabled": "false"})


def shuffled_columns(plan: str) -> list[str]:
    return re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan)


@pytest.mark.parametrize("report", [reports.benchmark_overlap, reports.secret_spans])
def test_joining_findings_does_not_shuffle_text_column(spark, sample_corpus, report):
    shuffled = shuffled_columns(explain_plan(report(spark, sample_corpus)))
    assert shuffled and not any("text#" in columns for columns in shuffled)


def test_token_counting_and_mix_sampling_do_not_shuffle(spark, sample_corpus):
    mix = reports.build_weighted_mix(
        reports.corpus_table(spark, sample_corpus, "documents"), reports.word_count()
    )
    token_count_plan = explain_plan(reports.document_tokens(spark, sample_corpus))
    assert (
        shuffled_columns(explain_plan(mix.copies))
        == shuffled_columns(token_count_plan)
        == []
    )
    assert token_count_plan.count("apply(") == 1


def test_chat_formatting_runs_in_jvm_after_single_text_shuffle(spark, sample_corpus):
    plan = explain_plan(
        format_chats(reports.corpus_table(spark, sample_corpus, "conversations"))
    )
    assert not re.search("Python|Arrow|Pandas", plan)
    shuffled = shuffled_columns(plan)
    assert sum(
        "borrowed#" in columns for columns in shuffled
    ) == 1 and "written#" not in str(shuffled)
