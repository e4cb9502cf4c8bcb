"""Tests for token counts against full-text encoding with the tokenizer library, using synthetic texts."""

import os
import random
from collections.abc import Callable, Sized
from functools import partial

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from roadsieve.llm.reports import TOKENIZER_FILE, document_tokens
from roadsieve.llm.token_counts import count_tokens, find_whole_tokens
from tests.llm.texts import collect_and_check_passthrough, generate_text

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
TEXT_FRAGMENTS = [
    *"aZ9'sé語İΣß😀.<|",
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\x00",
    "\x1c",
    "\x85",
    "\xa0",
    "́",
    " ",
    "　",
]
TEXT_FRAGMENTS += [
    "'ll",
    "the",
    "한국",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|startoftext|>",
    "<s>",
    "<0x0A>",
    "▁",
    " " * 17,
]


def load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def load_encoder(name: str) -> Callable[[str], Sized]:
    if name.endswith(".model"):
        return SentencePieceProcessor(
            model_file=os.path.join(os.environ["TOKENIZER_DIR"], name)
        ).encode
    return partial(load_tokenizer(name).encode, add_special_tokens=False)


@pytest.mark.parametrize(
    "name", [TOKENIZER_FILE, "byte_bpe_50k.json", SENTENCEPIECE_MODEL_FILE]
)
def test_counts_match_tokenizer_library_on_edge_case_texts(documents, name):
    rng, encode = random.Random(1), load_encoder(name)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 25))) for _ in range(3000)
    ]
    texts += [None, "", "same", "same", "x" * 100_000, generate_text(rng, 50_000)]
    rows = collect_and_check_passthrough(
        count_tokens(documents((None, text) for text in texts), name)
    )
    assert len(rows) == len(texts)
    for row in rows:
        assert row.n_whole <= row.n_tokens == len(encode(row.text or "")), row.text


def test_whole_tokens_skip_bpe_merges(documents):
    row = count_tokens(
        documents([(1, "the road zqxzqx")]), SENTENCEPIECE_MODEL_FILE
    ).first()
    assert (row.n_tokens, row.n_whole) == (
        len(load_encoder(SENTENCEPIECE_MODEL_FILE)(row.text)),
        2,
    )


def test_whole_tokens_exclude_vocabulary_entries_unreachable_by_merges(
    documents, tmp_path
):
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "tiny.json"))
    assert find_whole_tokens(tokenizer) == {"a", "b", "c", "ab", "bc"}
    row = count_tokens(
        documents([(1, "abc ab")]), "tiny.json", tokenizer_dir=str(tmp_path)
    ).first()
    assert (row.n_tokens, row.n_whole) == (3, 1)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, SENTENCEPIECE_MODEL_FILE])
@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_and_null_text(documents, rows, name):
    assert [row.n_tokens for row in count_tokens(documents(rows), name).collect()] == [
        0
    ] * len(rows)


def test_report_on_sample_corpus(spark, sample_corpus, sample_texts):
    tokenizer = load_tokenizer(TOKENIZER_FILE)
    rows = document_tokens(spark, sample_corpus).collect()
    assert len(rows) == len(sample_texts)
    for row in rows:
        n_tokens = len(
            tokenizer.encode(text := sample_texts[row.doc_id], add_special_tokens=False)
        )
        assert row[1:4] == (len(text.encode()), n_tokens, n_tokens > 2048)
