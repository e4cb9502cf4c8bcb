"""Tests for line deduplication against a brute-force pairwise comparison, using synthetic texts."""

import random
from collections import defaultdict
from functools import cache
from os.path import commonprefix

import pytest

from roadsieve.llm.line_dedup import dedupe_lines, drop_repeated_lines
from roadsieve.llm.reports import deduplicated_lines
from tests.llm.texts import (
    collect_and_check_passthrough,
    apply_random_edits,
    levenshtein,
    generate_text,
)


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_matches_earliest_line_within_max_edits(documents, as_if_large, max_edits):
    rng = random.Random(max_edits)
    base_lines = ["aaaaaaa", "abababab", "abé語abba", "abcde", ""]
    lines_by_doc = {
        doc_id: [
            "".join(
                apply_random_edits(
                    rng, rng.choice(base_lines), rng.randint(0, 5), "abé"
                )
            )
            for _ in range(8)
        ]
        for doc_id in rng.sample(range(100), 40)
    }
    lines = [
        (doc_id, line_no, line)
        for doc_id in sorted(lines_by_doc)
        for line_no, line in enumerate(lines_by_doc[doc_id])
        if line
    ]
    distance = cache(levenshtein)
    expected = defaultdict(list)
    for index, (doc_id, line_no, line) in enumerate(lines):
        for first_id, first_line_no, earlier_line in lines[:index]:
            if distance(line, earlier_line) <= (
                max_edits if min(len(line), len(earlier_line)) >= 5 else 0
            ):
                expected[doc_id].append(
                    (line_no, first_id, first_line_no, distance(line, earlier_line))
                )
                break

    docs = documents(
        (doc_id, "\n".join(doc_lines)) for doc_id, doc_lines in lines_by_doc.items()
    )
    for row in collect_and_check_passthrough(
        dedupe_lines(docs, max_edits=max_edits, min_chars=5)
    ):
        assert list(map(tuple, row.removed_lines)) == expected[row.doc_id]
        removed_line_nos = {line_no for line_no, *_ in expected[row.doc_id]}
        assert row.text == "\n".join(
            line
            for line_no, line in enumerate(lines_by_doc[row.doc_id])
            if line_no not in removed_line_nos
        )
        assert row.n_lines == 8


def test_edge_case_rows(documents):
    line = "a line of some length"
    long_line = generate_text(random.Random(1), 30_000) + "z" * 50_000
    rows = [(1, None), (2, ""), (3, "\n \n"), (4, line), (4, line), (None, line)]
    rows += [(5, f"{line}!"), (6, f"\n{line}\nown")]
    rows += [
        (7, long_line),
        (8, f"{long_line[:70_000]}{long_line[70_001:]}\nrest"),
        (9, line.replace("me", "em")),
    ]
    actual = [
        (row.doc_id, row.text)
        for row in collect_and_check_passthrough(drop_repeated_lines(documents(rows)))
    ]
    assert sorted(actual, key=repr) == sorted(
        [*rows[:6], (6, "\nown"), (7, long_line), (8, "rest"), rows[-1]], key=repr
    )


def test_empty_input(documents):
    assert dedupe_lines(documents([])).collect() == []


def test_report_on_sample_corpus(spark, sample_corpus, sample_texts):
    def is_within_one_edit(left: str, right: str) -> bool:
        prefix_len = len(commonprefix([left, right]))
        return any(
            left[prefix_len + left_skip :] == right[prefix_len + right_skip :]
            for left_skip, right_skip in ((1, 1), (1, 0), (0, 1))
        )

    seen_by_length, expected = defaultdict(set), {}
    for doc_id in sorted(sample_texts):
        retained_lines = []
        for line in sample_texts[doc_id].split("\n"):
            candidates = (
                candidate
                for length in range(max(len(line) - 1, 10), len(line) + 2)
                for candidate in seen_by_length[length]
            )
            is_near_duplicate = len(line) >= 10 and any(
                is_within_one_edit(line, candidate) for candidate in candidates
            )
            if not line.strip() or not (
                is_near_duplicate or line in seen_by_length[len(line)]
            ):
                retained_lines.append(line)
            seen_by_length[len(line)].add(line)
        expected[doc_id] = "\n".join(retained_lines)
    assert {
        row.doc_id: row.text
        for row in deduplicated_lines(spark, sample_corpus).collect()
    } == expected
