"""Test benchmark decontamination against a brute-force n-gram search. All texts are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import lit

from roadsieve.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    mark_contamination,
)
from roadsieve.llm.reports import benchmark_overlap
from tests.llm.texts import assert_report_matches_sql, collect_and_check_passthrough

ITEMS_SCHEMA = "item_id bigint, text string"


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 10_000])
def test_hits_match_brute_force_search(documents, table, max_broadcast_bytes):
    rng = random.Random(1)

    def random_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "b", "é", "É", "7", "😀"]) + rng.choice(" ,\n_")
            for _ in range(n_words)
        )

    items = [(item_id, random_text(rng.randint(2, 9))) for item_id in range(5, 40)] + [
        (None, random_text(5)),
        (1, None),
        (2, "?!"),
    ]
    items += [items[0], (100, items[0][1])]
    rows = [(doc_id, random_text(rng.randint(0, 80))) for doc_id in range(100)] + [
        (100, None)
    ]
    options = {
        "window_words": 4,
        "min_percent": 30,
        "max_broadcast_bytes": max_broadcast_bytes,
    }
    marked_rows = collect_and_check_passthrough(
        mark_contamination(
            documents(rows + rows[:5]), table(ITEMS_SCHEMA, *items), **options
        )
    )
    assert len(marked_rows) == 106 and {row.contaminated for row in marked_rows} == {
        True,
        False,
    }
    for row in marked_rows:
        words, hit_positions, matched_ids = split_words(row.text), set(), set()
        for item_id, item_words in (
            (item_id, split_words(item)) for item_id, item in items if split_words(item)
        ):
            for ngram in (
                item_words[start : start + 4]
                for start in range(max(len(item_words) - 3, 1))
            ):
                for start in (
                    start
                    for start in range(len(words))
                    if words[start : start + len(ngram)] == ngram
                ):
                    hit_positions.update(range(start, start + len(ngram)))
                    matched_ids.add(item_id)
        assert (row.n_words, row.n_hit, row["items"]) == (
            len(words),
            len(hit_positions),
            sorted(map(str, matched_ids - {None})),
        )
        assert [
            position for span in row.hit_spans for position in range(*span)
        ] == sorted(hit_positions)
        assert all(span.end not in hit_positions for span in row.hit_spans)
        assert row.contaminated == (
            len(hit_positions) > 0 and 100 * len(hit_positions) >= 30 * len(words)
        )


def test_drops_documents_with_at_least_five_percent_overlap(documents, table):
    rows = [
        (1, "Leak" + " word" * 19),
        (2, "Leak" + " word" * 20),
        (3, None),
        (None, "leak"),
        (4, "leak " * 200_000),
    ]
    docs = documents(rows).withColumn("contaminated", lit("mine"))
    retained_rows = collect_and_check_passthrough(
        drop_contaminated(docs, table(ITEMS_SCHEMA, (1, "leak")))
    )
    assert {(row.doc_id, row.text, row.contaminated) for row in retained_rows} == {
        (*row, "mine") for row in rows[1:3]
    }


def test_removes_contaminated_spans_and_preserves_remaining_text(documents, table):
    expected_by_input = {
        "(Keep this: Secret, answer! And this; secret answer.)": "(Keep this: And this; ",
        "secret answer secret answer": "",
        "😀 secret answer 😀x": "😀 😀x",
        " answer secret ": " answer secret ",
        None: None,
    }
    cleaned_rows = collect_and_check_passthrough(
        remove_contaminated_spans(
            documents(enumerate(expected_by_input)),
            table(ITEMS_SCHEMA, (1, "secret answer")),
        )
    )
    assert [row.text for row in sorted(cleaned_rows)] == list(
        expected_by_input.values()
    )


def test_handles_empty_inputs(documents, table):
    assert (
        mark_contamination(documents([]), table(ITEMS_SCHEMA, (1, "a b"))).collect()
        == []
    )
    assert (
        not mark_contamination(documents([(1, "a b")]), table(ITEMS_SCHEMA))
        .first()
        .contaminated
    )


def test_report_matches_sql_on_sample_corpus(spark, sample_corpus):
    assert_report_matches_sql(spark, benchmark_overlap, sample_corpus)
