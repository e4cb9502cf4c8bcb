"""Tests for secret scanning. All credentials here are fake test values and grant no access."""

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from roadsieve.llm.reports import secret_spans
from roadsieve.llm.secret_scan import scan_secrets
from tests.archives import arrow_table
from tests.llm.texts import collect_and_check_passthrough

SCHEMA = "doc_id bigint, text string, repository string, source string"
REFERENCE_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def run_secret_scan(documents, rows):
    return collect_and_check_passthrough(
        scan_secrets(
            documents(rows, SCHEMA), repository_col="repository", owner_col="source"
        )
    )


def test_verdict_depends_on_owner_and_repository_counts(documents):
    locations_by_secret = {
        "k7Qx2mVt9LpZ4w": [("a", "r1"), ("a", "r2"), ("a", "r2")],
        "Hs83nBv0qTe61y": [("a", "r1"), ("b", "r1"), (None, None)],
        "Zu5cR8dWm1Xo7f": [("a", "r1"), ("b", "r1")],
        "p3Ny6GkE9sJb2h": [("b", "r0"), *(("a", f"r{fork}") for fork in range(9))],
        "your_key_42_here": [("a", "r1")],
    }
    records = [
        (f"token={value}", repository, owner)
        for value in locations_by_secret
        for owner, repository in locations_by_secret[value]
    ]
    rows = run_secret_scan(
        documents, [(doc_id, *record) for doc_id, record in enumerate(records)]
    )
    assert {(row.text[6:], *row.secrets[0][3:]) for row in rows} == {
        ("k7Qx2mVt9LpZ4w", 1, 2, "live"),
        ("Hs83nBv0qTe61y", 3, 3, "example"),
        ("Zu5cR8dWm1Xo7f", 2, 2, "shared"),
        ("p3Ny6GkE9sJb2h", 2, 10, "example"),
        ("your_key_42_here", 1, 1, "placeholder"),
    }


def test_edge_case_rows(documents):
    url_text = "😀 db://admin:w9Kd2Lq8Zx4T@host"
    rows = [
        (1, None, "r", "a"),
        (2, "", None, None),
        (None, url_text, "s", "a"),
        (3, url_text, "r", "a"),
        (3, url_text, "r", "a"),
    ]
    rows.append((4, "é " * 1_000_000 + "glpat-" + "aB3dE6gH9jK2mN5pQ8sT", "r", None))
    actual = sorted(
        (row.doc_id or 0, list(map(tuple, row.secrets)))
        for row in run_secret_scan(documents, rows)
    )
    url_findings = [(13, 25, "url", 1, 2, "live")]
    provider_findings = [(2_000_000, 2_000_026, "provider", 1, 1, "live")]
    assert actual == [
        (0, url_findings),
        (1, []),
        (2, []),
        (3, url_findings),
        (3, url_findings),
        (4, provider_findings),
    ]


def test_empty_input(documents):
    assert run_secret_scan(documents, []) == []


def test_report_lists_all_secret_kinds_regardless_of_verdict(spark, tmp_path):
    # Fake credentials for testing.
    token = "ghp_" + "aB3dE6gH9jK2mN5pQ8sT1vW4yZ7cF0iL3oRu"
    format_url = "db://admin:{}@host".format
    owners_by_text = {
        token: "ab",
        format_url("w9Kd2Lq8Zx4T"): "ab",
        format_url("Hs83nBv0qTe6"): "abc",
        format_url("Zu5cR8dWm1Xo"): "a",
    }
    records = [
        (text, None, owner)
        for text, owners in (owners_by_text | {format_url("changeme"): "a"}).items()
        for owner in owners
    ]
    rows = [(doc_id, *record) for doc_id, record in enumerate(records)]
    pq.write_table(arrow_table(SCHEMA, rows), tmp_path / "documents.parquet")
    report = sorted(secret_spans(spark, str(tmp_path)).collect())
    expected_spans = (
        ["provider:0:40"] * 2
        + ["url:11:23"] * 5
        + ["url:11:23,live:11:23", "url:11:19"]
    )
    assert [row.spans for row in report] == expected_spans
    expected_counts = [(1, 0, 0)] * 4 + [(0, 1, 0)] * 3 + [(0, 0, 1), (0, 0, 0)]
    assert [
        (row.n_shared, row.n_example, row.n_live) for row in report
    ] == expected_counts


def test_report_spans_full_assignment_and_classifies_its_value(
    spark, documents, tmp_path
):
    # Fake credential for testing.
    value = "9f3a7c1e5b8d2f604a7e9c3b"
    rows = [
        (1, f'😀 Token = "{value}"', None, "a"),
        (2, f"secret:{value} token=short", None, "b"),
    ]
    pq.write_table(arrow_table(SCHEMA, rows), tmp_path / "documents.parquet")
    expected_spans = {1: "assign:2:35,hex:11:35", 2: "assign:0:31,hex:7:31"}
    assert sorted(map(tuple, secret_spans(spark, str(tmp_path)).collect())) == [
        (doc_id, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans, 0, 0, 2)
        for doc_id, spans in expected_spans.items()
    ]
    assert {
        row.text[finding.start : finding.end]
        for row in run_secret_scan(documents, rows)
        for finding in row.secrets
    } == {value}


@pytest.mark.parametrize("is_sample", [True, False])
def test_report_spans_match_reference_patterns(
    spark, sample_corpus, sample_texts, tmp_path, is_sample
):
    rng = random.Random(1)
    fragments = [
        "TOKEN",
        "toKen",
        "api_key",
        "paſſwd",
        "=",
        "=",
        ": ",
        " ",
        '"',
        "AKIA",
        "X7Q2M9P4",
        "0a1b2c3d4e5f",
        "😀",
    ]
    texts = (
        sample_texts
        if is_sample
        else {doc_id: "".join(rng.choices(fragments, k=60)) for doc_id in range(300)}
    )
    rows = [(doc_id, text, None, "a") for doc_id, text in texts.items()]
    pq.write_table(arrow_table(SCHEMA, rows), tmp_path / "documents.parquet")
    report = secret_spans(
        spark, sample_corpus if is_sample else str(tmp_path)
    ).collect()
    assert len(report) == len(texts) and any("live:" in row.spans for row in report)
    for row in report:
        spans = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, pattern, group, min_length) in enumerate(
                REFERENCE_PATTERNS
            )
            for match in re.finditer(pattern, texts[row.doc_id])
            if len(match[group]) >= min_length
        )
        expected_spans = ",".join(span for *_, span in spans)
        assert list(row[1:4]) == [
            sum(pattern_index == kind for _, pattern_index, _ in spans)
            for kind in range(3)
        ]
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("live:")
            )
            == expected_spans
        )
