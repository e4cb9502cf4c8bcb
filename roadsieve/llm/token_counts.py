"""Compute exact token counts while skipping BPE merges for most words.

A string in a BPE vocabulary does not always encode to one token, as an earlier merge may cut across it. Each
vocabulary entry is therefore encoded once in isolation before any text is read. Pre-tokens verified to encode to a
single token are counted directly, and only the rest go through the merges.
"""

import json
import os
from abc import ABC, abstractmethod
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roadsieve.llm.arrays import (
    sizes_to_offsets,
    get_bytes_and_offsets,
    apply_text_kernel,
    to_struct_array,
)
from roadsieve.llm.documents import column

# Tokenizer steps that are safe to apply per word because they never look across word boundaries.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_PRE_TOKENIZERS = (
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
)

# SentencePiece's space marker, and a probe string that each of its built-in normalisation rules would change.
_SENTENCEPIECE_SPACE = "▁"
_NORMALIZATION_PROBE = " Ｆ  A\t "

_WORD_TERMINATORS = ",.;:!?\n"
_CHUNK_BYTES = 4 << 20
# Limits for the per-task token count cache: number of entries, and word length in characters.
_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 40

_Counts = tuple[int, int]


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    tokenizer_dir: str | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_tokens``, the token count, and ``n_whole``, the number of pre-tokens counted without running merges.

    ``tokenizer_file`` is a ``tokenizers`` BPE file, or a ``sentencepiece`` ``.model`` that does not normalise text.
    Relative paths resolve against ``tokenizer_dir`` (default ``$TOKENIZER_DIR``), and the file is only needed on the
    driver. Counts match the library's own, without added BOS or EOS tokens, truncation or padding.
    A special token inside a text is one token for ``tokenizers``, and ordinary text for ``sentencepiece``.

    Null and empty texts have no tokens, and long texts are counted in full. Rows are processed independently with no
    shuffle, so ids, duplicate rows and other columns do not affect the result.
    """
    path = Path(tokenizer_dir or os.environ.get("TOKENIZER_DIR", ""), tokenizer_file)
    content = path.read_bytes()
    counter = (
        _SentencePieceCounter(content)
        if path.suffix == ".model"
        else _TokenizersCounter(content.decode())
    )
    counts = apply_text_kernel(
        counter,
        make_valid_utf8(column(text_col)),
        "n_tokens long, n_whole long",
        _CHUNK_BYTES,
    )
    return docs.withColumns(
        {"n_tokens": counts["n_tokens"], "n_whole": counts["n_whole"]}
    )


def find_whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the pre-tokens that encode to exactly one token."""
    model = tokenizer.model
    vocab = {
        entry.removesuffix(model.end_of_word_suffix or "")
        for entry in tokenizer.get_vocab(False)
    }
    return frozenset(token for token in vocab if len(model.tokenize(token)) == 1)


class _TokenCounter(ABC):
    """Base per-task token counter. Splits texts into words and tokenizes each distinct word once."""

    def __init__(self) -> None:
        self._remembered: dict[str, _Counts] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = self._word_starts(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        count_pairs = [
            self._remembered.get(word) or self._remember(word)
            for word in words.dictionary.to_pylist()
        ]
        counts_per_word = np.array(count_pairs, np.int64).reshape(-1, 2)
        first_word_idx = np.searchsorted(word_offsets, text_offsets)
        n_tokens, n_whole = (
            np.diff(sizes_to_offsets(counts[words.indices.to_numpy()])[first_word_idx])
            for counts in counts_per_word.T
        )
        return to_struct_array(n_tokens=n_tokens, n_whole=n_whole)

    def _remember(self, word: str) -> _Counts:
        counts = self._count(word)
        if (
            len(word) <= _MAX_CACHED_WORD_LENGTH
            and len(self._remembered) < _MAX_CACHED_WORDS
        ):
            self._remembered[word] = counts
        return counts

    @abstractmethod
    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask over byte offsets, including the end, marking splits that leave tokenization unchanged."""

    @abstractmethod
    def _count(self, word: str) -> _Counts:
        """Return a word's token count and how many of those tokens skipped the merges."""


class _TokenizersCounter(_TokenCounter):
    """Token counter for a ``tokenizers`` file. Applies the file's own normalizer and pre-tokenizer to each word."""

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__()
        config = json.loads(tokenizer_json)
        if config["model"].get("type") != "BPE" or config["model"].get("dropout"):
            raise ValueError("token counts need a BPE tokenizer without dropout")
        self._definition = json.dumps(config | {"truncation": None, "padding": None})
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._whole = find_whole_tokens(tokenizer)
        self._wordwise = _is_wordwise(config)
        special_tokens = [token["content"] for token in config["added_tokens"]]
        self._special = [
            (token, _normalize_text(tokenizer, token)) for token in special_tokens
        ]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        return (
            _mark_first_spaces(data) | _mark_trailing_punctuation(data)
            if self._wordwise
            else np.zeros(len(data) + 1, bool)
        )

    def _count(self, word: str) -> _Counts:
        tokenizer = self._tokenizer
        normalized = _normalize_text(tokenizer, word)
        pre_tokenizer = tokenizer.pre_tokenizer
        if any(
            raw_token in word or normalized_token in normalized
            for raw_token, normalized_token in self._special
        ):
            return len(tokenizer.encode(word, add_special_tokens=False)), 0
        n_whole = n_merged = 0
        for pre_token, _ in (
            pre_tokenizer.pre_tokenize_str(normalized)
            if pre_tokenizer
            else [(normalized, None)]
        ):
            if pre_token in self._whole:
                n_whole += 1
            else:
                n_merged += len(tokenizer.model.tokenize(pre_token))
        return n_whole + n_merged, n_whole


class _SentencePieceCounter(_TokenCounter):
    """Token counter for a SentencePiece model, where a pre-token is a word with its leading spaces.

    The model prepends a space to every input. To match, this counter prepends a space to each text and drops each
    word's first space before encoding it.
    """

    def __init__(self, model_proto: bytes) -> None:
        super().__init__()
        processor = SentencePieceProcessor(model_proto=model_proto)
        vocab = {
            processor.id_to_piece(i).replace(_SENTENCEPIECE_SPACE, " ")
            for i in range(len(processor))
        }
        preserves_text = (
            processor.normalize(_NORMALIZATION_PROBE).replace(_SENTENCEPIECE_SPACE, " ")
            == f" {_NORMALIZATION_PROBE}"
        )
        if (
            not preserves_text
            or " " not in vocab
            or any(" " in piece.lstrip(" ") for piece in vocab)
        ):
            raise ValueError(
                "token counts need a SentencePiece model that keeps text as it is and splits at spaces"
            )
        self._model = model_proto
        self._whole = frozenset(
            word
            for word in vocab
            if word[0] == " " and len(processor.encode(word[1:])) <= 1
        )

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    def __call__(self, texts: pa.Array) -> pa.Array:
        return super().__call__(
            pc.if_else(
                pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
            )
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        return _mark_first_spaces(data)

    def _count(self, word: str) -> _Counts:
        return (
            (1, 1)
            if word in self._whole
            else (len(self._processor.encode(word[1:])), 0)
        )


def _is_wordwise(config: dict) -> bool:
    """Check whether per-word tokenization matches full-text tokenization. If not, texts are pre-tokenized whole."""

    def get_steps(component: str, sequence_key: str) -> list[dict]:
        return (
            config[component].get(sequence_key, [config[component]])
            if config.get(component)
            else []
        )

    def matches_any(step: dict, allowed_steps: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in allowed.items())
            for allowed in allowed_steps
        )

    return (
        all(
            matches_any(step, _WORDWISE_NORMALIZERS)
            for step in get_steps("normalizer", "normalizers")
        )
        and any(
            matches_any(step, _WORDWISE_PRE_TOKENIZERS)
            for step in get_steps("pre_tokenizer", "pretokenizers")[:1]
        )
        and not any(
            {" ", *_WORD_TERMINATORS} & {*token["content"]}
            for token in config["added_tokens"]
        )
        and not any(token["rstrip"] for token in config["added_tokens"])
    )


def _normalize_text(tokenizer: Tokenizer, text: str) -> str:
    return (
        normalizer.normalize_str(text) if (normalizer := tokenizer.normalizer) else text
    )


def _mark_first_spaces(data: np.ndarray) -> np.ndarray:
    """Mark each space that follows a character known not to be whitespace."""
    after_non_whitespace = np.zeros(len(data) + 3, bool)
    after_non_whitespace[1:-2] = (data > 0x20) & (data < 0x7F)
    after_non_whitespace[2:-1] |= (data >= 0xC3) & (data <= 0xDF)
    after_non_whitespace[3:] |= (data == 0xE0) | ((data >= 0xE4) & (data <= 0xEF))
    return np.append(after_non_whitespace[: len(data)] & (data == 0x20), False)


def _mark_trailing_punctuation(data: np.ndarray) -> np.ndarray:
    """Mark each word terminator that follows a lowercase ASCII letter."""
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = (
        (data[:-1] >= ord("a"))
        & (data[:-1] <= ord("z"))
        & np.isin(data[1:], list(_WORD_TERMINATORS.encode()))
    )
    return mask
