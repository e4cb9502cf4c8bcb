"""Tests for substring deduplication against a brute-force sliding window, using synthetic texts."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from roadsieve.llm import repeats
from roadsieve.llm.repeats import remove_repeats, find_repeat_groups
from roadsieve.llm.reports import repeated_substrings
from tests.comparing import assert_rows
from tests.llm.texts import (
    collect_and_check_passthrough,
    apply_random_edits,
    generate_text,
)


def brute_force_remove_repeats(
    texts: dict[int, str | None], length: int
) -> dict[int, tuple[list, list[bytes]]]:
    """Return the removed byte spans and the retained segments for each document."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                repeat_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        removed_spans, retained_spans = (
            [run.span() for run in re.finditer(flag + b"+", repeat_mask)]
            for flag in (b"\1", b"\0")
        )
        result[doc_id] = removed_spans, [
            data[start:end] for start, end in retained_spans
        ]
    return result


def generate_overlapping_texts(seed: int) -> dict[int, str | None]:
    rng = random.Random(seed)
    base = generate_text(rng, 60)
    passage = generate_text(rng, 12)
    texts = [
        None,
        "",
        "short",
        "a" * 300,
        "ab" * 90,
        "é" * 40 + "è",
        "ê" + "é" * 40,
        base,
        base,
    ]
    texts += [
        "".join(apply_random_edits(rng, base, rng.randint(1, 6), "xé語"))
        for _ in range(40)
    ]
    texts += [
        generate_text(rng, rng.randint(0, 9))
        + passage
        + generate_text(rng, rng.randint(0, 9))
        for _ in range(40)
    ]
    texts += [
        "".join(rng.choices(["ab", "ba", "aab", "abababab"], k=40)) for _ in range(20)
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts, -5))


@pytest.mark.parametrize(
    ("length", "bucket_bytes"), [(100, 1 << 20), (20, 1 << 20), (3, 1 << 20), (24, 200)]
)
def test_removed_bytes_match_brute_force(documents, as_if_large, length, bucket_bytes):
    texts = generate_overlapping_texts(length)
    expected = brute_force_remove_repeats(texts, length)
    rows = collect_and_check_passthrough(
        remove_repeats(
            documents(texts.items()), min_length=length, bucket_bytes=bucket_bytes
        )
    )
    assert len(rows) == len(texts)
    for row in rows:
        spans, segments = expected[row.doc_id]
        assert list(map(tuple, row.removed_spans)) == spans
        assert row.kept_bytes == b"".join(segments)
        assert row.kept_text == "".join(
            segment.decode(errors="ignore") for segment in segments
        )


def test_repeated_passage_forms_one_maximal_group_with_all_occurrences(documents):
    passage = generate_text(random.Random(1), 200)
    size = len(passage.encode())
    docs = documents(
        [
            (7, f"1{passage}2"),
            (3, f"34{passage}5{passage}6"),
            (9, passage),
            (1, "unrelated " * 5),
        ]
    )
    locations = [(3, 2), (3, size + 3), (7, 1), (9, 0)]
    assert_rows(
        find_repeat_groups(docs), [(3, 2, size, 4, *location) for location in locations]
    )


def test_nested_repeat_groups_are_complete_and_left_maximal(documents):
    head, middle, tail = (
        f"<{name}>" + generate_text(random.Random(name), 40) + f"</{name}"
        for name in "hmt"
    )
    docs = documents(
        enumerate([*[head + middle + tail] * 2, f"({middle})", f"[{middle}{tail}]"], 1)
    )
    sizes = [len(text.encode()) for text in (head, middle, tail)]
    groups = {
        (0, sum(sizes)): [(1, 0), (2, 0)],
        (sizes[0], sum(sizes[1:])): [(1, sizes[0]), (2, sizes[0]), (4, 1)],
        (sizes[0], sizes[1]): [(1, sizes[0]), (2, sizes[0]), (3, 1), (4, 1)],
    }
    assert_rows(
        find_repeat_groups(docs),
        [
            (1, *span, len(locations), *location)
            for span, locations in groups.items()
            for location in locations
        ],
    )


@pytest.mark.parametrize("block_bytes", [repeats.BLOCK_BYTES, 101])
def test_groups_list_all_occurrences_and_match_removed_spans(
    documents, monkeypatch, block_bytes
):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block_bytes)
    texts = generate_overlapping_texts(0)
    doc_bytes = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    groups = defaultdict(list)
    removed_offsets = defaultdict(set)
    for row in find_repeat_groups(documents(texts.items()), min_length=40).collect():
        groups[row[:4]].append((row.id, row.start))
    for (first_id, first_start, length, n_occurrences), locations in groups.items():
        pattern = re.compile(
            b"(?=%s)"
            % re.escape(doc_bytes[first_id][first_start : first_start + length])
        )
        expected_locations = [
            (doc_id, match.start())
            for doc_id in sorted(doc_bytes)
            for match in pattern.finditer(doc_bytes[doc_id])
        ]
        assert (
            sorted(locations) == expected_locations
            and len(locations) == n_occurrences > 1
        )
        assert expected_locations[0] == (first_id, first_start) and length >= 40
        for doc_id, start in expected_locations[1:]:
            removed_offsets[doc_id].update(range(start, start + length))
    for doc_id, (spans, _) in brute_force_remove_repeats(texts, 40).items():
        assert removed_offsets[doc_id] == {
            offset for span in spans for offset in range(*span)
        }


def test_duplicate_rows_duplicate_ids_null_ids_and_long_texts(documents):
    rng = random.Random(2)
    text = generate_text(rng, 50)
    long_text = generate_text(rng, 150_000)
    rows = [
        (1, text),
        (1, text),
        (None, text),
        (2, text),
        (2, text),
        (5, long_text + "x"),
        (5, long_text + "y"),
    ]
    docs = documents([*rows, (6, "xyz" * 100_000)])
    retained_lengths = defaultdict(list)
    for row in collect_and_check_passthrough(remove_repeats(docs)):
        retained_lengths[row.doc_id].append(len(row.kept_text))
    assert {
        doc_id: sorted(lengths) for doc_id, lengths in retained_lengths.items()
    } == {
        1: [len(text)] * 2,
        None: [len(text)],
        2: [0, 0],
        5: [1, len(long_text) + 1],
        6: [3],
    }


def test_empty_input(documents):
    assert remove_repeats(documents([])).collect() == []


def test_report_on_sample_corpus(spark, sample_corpus, sample_texts):
    expected = [
        (
            doc_id,
            size := len(sample_texts[doc_id].encode()),
            size - len(retained_bytes := b"".join(segments)),
            len(spans),
        )
        + (hashlib.sha256(retained_bytes).hexdigest(),)
        for doc_id, (spans, segments) in brute_force_remove_repeats(
            sample_texts, 100
        ).items()
    ]
    assert_rows(repeated_substrings(spark, sample_corpus), expected)
