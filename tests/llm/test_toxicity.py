"""Tests for toxicity features against hand-computed values and the model on held-out labels. Insults are synthetic."""

import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from roadsieve.llm.reports import train_toxicity_model, toxicity_scores
from roadsieve.llm.toxicity import fit_toxicity
from roadsieve.llm.toxicity_features import FEATURES, features
from tests.llm.texts import collect_and_check_passthrough, words

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_features_match_hand_computed_values():
    texts = [
        "YOU “gr0bnik”!",
        "one two grobniks four five six seven you",
        "grobnik",
        "",
    ]
    nearby_pronoun, distant_pronoun, insult_only, empty = (
        dict(zip(FEATURES, values))
        for values in features(pa.array(texts), {"grobn": 30.0}).to_pylist()
    )
    assert [nearby_pronoun[name] for name in FEATURES[:4]] == [
        1 / 52,
        1 / 52,
        1 / 52,
        0,
    ]
    assert (
        nearby_pronoun["second_person_nearby"]
        == nearby_pronoun["obfuscation"]
        == 1 / 52
    )
    assert (nearby_pronoun["capitals"], nearby_pronoun["exclamations"]) == (
        3 / 18,
        1 / 18,
    )
    assert (
        distant_pronoun[FEATURES[0]],
        distant_pronoun["second_person"],
        distant_pronoun["second_person_nearby"],
    ) == (1 / 58, 1 / 58, 0)
    assert (
        insult_only[FEATURES[0]],
        insult_only["second_person_nearby"],
        insult_only["obfuscation"],
    ) == (1 / 51, 0, 0)
    assert set(empty.values()) == {0}


def test_prefix_and_whole_word_are_distinct_stems():
    texts = pa.array(["grob", "grobnik"])
    for stem, expected in (("grob", [False, True]), ("grob.", [True, False])):
        assert [
            values[0] > 0 for values in features(texts, {stem: 30.0}).to_pylist()
        ] == expected


def test_learned_lexicon_detects_unseen_and_obfuscated_variants(documents, table):
    rng = random.Random(1)

    def make_text(is_toxic: bool, n_words: int = 60) -> str:
        return " ".join(
            words(rng, n_words)
            + [f"grobn{suffix}" for suffix in words(rng, n_words // 20)] * is_toxic
        )

    train_rows = [(doc_id, make_text(doc_id % 5 == 0)) for doc_id in range(300)]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)] + [
        (0, 1),
        (None, 1),
        (1, None),
        (300, 0),
    ]
    model = fit_toxicity(
        documents([*train_rows, train_rows[0], (300, None), (None, "x")]),
        table(LABELS_SCHEMA, *labels),
    )

    clean_texts = [None, "", make_text(False), make_text(False, 100_000)]
    toxic_texts = [
        make_text(True),
        make_text(True).replace("grobn", "GR0BN"),
        make_text(True, 100_000),
    ]
    docs = documents(
        [(0, text) for text in clean_texts * 2] + [(1, text) for text in toxic_texts]
    ).withColumn("score", lit("mine"))
    scored_rows = collect_and_check_passthrough(model.score(docs))
    assert all(
        0 <= row.score <= 1 and (row.score >= 0.5) == row.doc_id for row in scored_rows
    )
    assert [
        (row.doc_id, row.score)
        for row in collect_and_check_passthrough(model.drop_toxic(docs))
    ] == [(0, "mine")] * 8
    assert model.score(documents([])).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(1, 0), (2, None)], 0), ([(1, 1), (7, 0)], 1)]
)
def test_single_class_training_falls_back_to_base_rate(documents, table, labels, score):
    docs = documents([(1, "some words"), (2, None)])
    assert [
        row.score
        for row in collect_and_check_passthrough(
            fit_toxicity(docs, table(LABELS_SCHEMA, *labels)).score(docs)
        )
    ] == [score] * 2


def test_held_out_labels_are_excluded_from_training(documents, table):
    ids = range(40)
    labels = [
        (doc_id, int(zlib.crc32(str(doc_id).encode()) % 5 == 0)) for doc_id in ids
    ]
    docs = documents((doc_id, f"text {doc_id}") for doc_id in ids)
    assert train_toxicity_model(docs, table(LABELS_SCHEMA, *labels)).base_rate == 0


def test_held_out_f1_and_brier_score_on_sample_corpus(
    spark, sample_corpus, sample_texts
):
    labels = pq.read_table(f"{sample_corpus}/labels.parquet").to_pydict()
    labels_by_id = dict(zip(labels["doc_id"], labels["toxic"]))
    rows = toxicity_scores(spark, sample_corpus).collect()
    assert len(rows) == len(sample_texts)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    held_out = [
        (row, labels_by_id[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels_by_id
    ]
    true_positives = sum(row.predicted * label for row, label in held_out)
    assert (
        2 * true_positives / sum(row.predicted + label for row, label in held_out)
        >= 0.85
    )
    assert (
        sum((row.score - label) ** 2 for row, label in held_out) / len(held_out) < 0.03
    )
