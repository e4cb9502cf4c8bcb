"""Round-trip tests for chat windows. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length

from roadsieve.llm.chat import format_chats, parse_turns
from roadsieve.llm.reports import compute_conversation_digests, corpus_table
from tests.comparing import assert_rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEXT_FRAGMENTS = [
    "<turn>",
    "</turn>",
    "</turn>\n",
    "<turn>assistant\n",
    "&",
    "&lt;",
    "&amp;",
    "&#10;",
    "ok ",
    *"\\<\n😀",
]


def group_conversations(rows) -> dict[int, list[tuple[str, str]]]:
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    ):
        conversations[conv_id].append((role or "", text or ""))
    return conversations


def expected_digests(rows) -> list[tuple]:
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    return [
        (
            conv_id,
            len(turns),
            sha256("".join(f"{role}\n{text}\n" for role, text in turns)),
            len(loss_text),
            sha256(loss_text),
        )
        for conv_id, turns in group_conversations(rows).items()
        for loss_text in ["".join(text for role, text in turns if role == "assistant")]
    ]


def test_applies_chat_template_and_loss_mask(documents):
    rows = [(1, 0, "user", "a < b & </turn>"), (1, 1, "assistant", "😀 yes")]
    window = format_chats(documents(rows, SCHEMA)).first()
    assert (
        window.text
        == "<turn>user\na < b & &lt;/turn></turn>\n<turn>assistant\n😀 yes</turn>\n"
    )
    assert [window.text[start:end] for start, end in window.loss_spans] == ["😀 yes"]


@pytest.mark.parametrize(
    ("section_turns", "history_turns"), [(4096, 2), (7, 2), (2, 2), (7, 0)]
)
def test_windows_keep_system_turn_and_trim_history_to_token_budget(
    documents, section_turns, history_turns
):
    rng, rows = random.Random(1), []
    for conv_id in range(30):
        for turn in range(-3, rng.randint(0, 40)):
            role = (
                "system"
                if turn == conv_id % 3 * 2 - 5
                else ("user", "assistant")[turn % 2]
            )
            rows.append(
                (
                    conv_id,
                    turn,
                    role,
                    f"{turn}:" + "x" * rng.choice([0, 5, 10, 20, 40, 120]),
                )
            )
    options = {
        "budget": 100,
        "history_tokens": 30,
        "section_turns": section_turns,
        "history_turns": history_turns,
    }
    windows = format_chats(documents(rows, SCHEMA), tokens=length("text"), **options)

    def count_tokens(turns) -> int:
        return sum(len(text) + 4 for _, text in turns)

    seen_turns = defaultdict(list)
    for window in (
        windows.withColumn("turns", parse_turns(col("text")))
        .orderBy("section", "part")
        .collect()
    ):
        turns, history = list(map(tuple, window.turns)), seen_turns[window.conv_id]
        new_turns, system_turns = turns[window.n_repeated :], [
            turn for turn in history if turn[0] == "system"
        ]
        suffixes = (history[-count:] for count in range(history_turns, 0, -1))
        contexts = [
            [turn for turn in history if turn in system_turns + suffix]
            for suffix in suffixes
        ]
        contexts_within_budget = (
            context for context in contexts if count_tokens(context + new_turns) <= 100
        )
        assert turns[: window.n_repeated] == next(contexts_within_budget, system_turns)
        assert window.n_tokens == count_tokens(turns) and window.over_budget == (
            count_tokens(turns) > 100
        )
        assert not window.over_budget or len(new_turns) == 1
        targets = [window.text[start:end] for start, end in window.loss_spans]
        assert targets == [text for role, text in new_turns if role == "assistant"]
        history += new_turns
    assert seen_turns == group_conversations(rows)


@pytest.mark.parametrize(
    "options", [{}, {"budget": 40, "history_tokens": 15, "section_turns": 4}]
)
def test_round_trip_preserves_edge_case_rows(documents, options):
    rng = random.Random(2)
    roles = ["system", "user", "assistant", "assistant", None, "to\nol</turn>&#10;"]
    rows = [
        (
            rng.choice([None, 1, 2, 3]),
            rng.choice([None, *range(-3, 12)]),
            rng.choice(roles),
            text,
        )
        for text in (
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 6)))
            for _ in range(400)
        )
    ]
    rows += [*rows[:30], (4, 0, "assistant", None)]
    rows += [(5, 0, "system", "long " * 3000), (5, 1, "assistant", "é " * 500_000)]
    assert_rows(
        compute_conversation_digests(documents(rows, SCHEMA), **options).drop(
            "formatted_chars"
        ),
        expected_digests(rows),
    )


def test_empty_input_returns_no_digests(documents):
    assert compute_conversation_digests(documents([], SCHEMA)).collect() == []


def test_digests_match_expected_on_sample_corpus(spark, sample_corpus):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_corpus}/conversations.parquet").to_pylist()
    ]
    report = compute_conversation_digests(
        corpus_table(spark, sample_corpus, "conversations")
    )
    assert_rows(report.drop("formatted_chars"), expected_digests(rows))
