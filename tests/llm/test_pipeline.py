"""Tests for the corpus pipeline, using synthetic documents that each stage must filter out or retain."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

import corpus_pipeline
from roadsieve.llm.__main__ import main
from roadsieve.session import materialize
from tests.archives import arrow_table
from tests.llm.texts import collect_and_check_passthrough, generate_text

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def write_corpus(corpus_dir: Path, docs=(), labels=(), benchmark_items=()) -> str:
    pq.write_table(arrow_table(SCHEMA, docs), corpus_dir / "documents.parquet")
    pq.write_table(
        arrow_table("doc_id bigint, toxic int", labels), corpus_dir / "labels.parquet"
    )
    pq.write_table(
        arrow_table("item_id bigint, text string", benchmark_items),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, documents, tmp_path):
    rng = random.Random(1)
    benchmark_text = generate_text(rng, 20)
    texts = {
        doc_id: generate_text(rng, 80) + " grobnik" * 3 * (doc_id % 4 == 0)
        for doc_id in range(200)
    }
    texts |= {
        200: texts[1],
        201: f"{texts[2]}.\n{generate_text(rng, 30)}",
        202: f"{texts[3]} and more",
        203: f"{generate_text(rng, 60)} {benchmark_text}",
        204: None,
        205: "",
        206: generate_text(rng, 100_000),
    }
    rows = [
        (doc_id, text, None, ("a", "b", None)[doc_id % 3], len(text or ""))
        for doc_id, text in texts.items()
    ]
    rows += [rows[5], (None, "no id", "en", "a", None)]
    corpus_dir = write_corpus(
        tmp_path,
        rows,
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(160)],
        [(1, benchmark_text)],
    )

    docs, removed_by_stage = documents(rows, SCHEMA), {}
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_docs, docs = docs, materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_docs.dtypes
        removed_by_stage[name] = Counter(
            row.doc_id for row in input_docs.collect()
        ) - Counter(row.doc_id for row in collect_and_check_passthrough(docs))
    assert {
        name: sorted(removed_ids.elements())
        for name, removed_ids in removed_by_stage.items()
    } == {
        "toxicity": list(range(0, 200, 4)),
        "line_dedup": [200],
        "near_dedup": [5, 202],
        "decontamination": [203],
    }
    shortened_row = docs.filter("doc_id = 201").first()
    assert shortened_row.text == texts[201].split("\n")[
        1
    ] and shortened_row.n_chars == len(shortened_row.text)
    epochs = Counter(
        row.doc_id
        for row in collect_and_check_passthrough(mix_stage(spark, docs, corpus_dir))
        if row.source == "a"
    )
    assert set(epochs.values()) == {3}


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []


def test_end_to_end_on_sample_corpus(spark, sample_corpus, sample_texts):
    mix = corpus_pipeline.run(spark, sample_corpus).collect()
    lines = [line for row in mix if row.epoch == 0 for line in row.text.split("\n")]
    assert len(set(lines)) == len(lines) and len(mix) > len(sample_texts) / 2
    assert all(
        set(row.text.split("\n")) <= set(sample_texts[row.doc_id].split("\n"))
        for row in mix
    )


def test_cli_writes_report(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, [(1, "two words", "en", "a", 9)])
    output_dir = str(tmp_path / "tokens")
    main(["document_tokens", "--corpus", corpus_dir, "--output", output_dir])
    assert spark.read.parquet(output_dir).first()[:3] == (1, 9, 2)
