"""Extract dense features for the toxicity model, and count the word stems used to fit its lexicon."""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadsieve.llm.arrays import sizes_to_offsets, get_bytes_and_offsets, lists, runs

# Minimum lift (a stem's frequency in toxic text relative to non-toxic text) for each lexicon density feature.
LIFTS = (6, 12, 24, 96)
FEATURES = (
    *(f"lexicon_density_{lift}" for lift in LIFTS),
    "lexicon_weight",
    "second_person_nearby",
    "second_person",
    "capitals",
    "exclamations",
    "punctuation",
    "obfuscation",
)
STEM_LENGTHS = range(3, 11)

# Second-person pronouns in English, French, German and Spanish.
_SECOND_PERSON = "you your yours yourself u ur tu toi vous votre du dich dir dein deine euch tú usted ustedes".split()
# Leetspeak characters used in obfuscated words, and the letters they replace.
_STAND_INS, _STOOD_FOR = b"013457@$", b"oieastas"
# A lexicon match within this many words of a pronoun is treated as targeting someone.
_NEARBY_WORDS = 3
# Cap on a stem's count per document, so that no single text can put it into the lexicon.
_MAX_VOTES = 6
# Smoothing term added to each text's word count, so that one word cannot dominate the densities of a short text.
_PRIOR_WORDS = 50


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_DEOBFUSCATION_TABLE = np.frombuffer(bytes.maketrans(_STAND_INS, _STOOD_FOR), np.uint8)
_IS_LETTER = _build_byte_mask(
    bytes([*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)])
)
_IS_OBFUSCATION = _build_byte_mask(_STAND_INS + b"*")
_IS_WORD_BYTE = _IS_LETTER | _IS_OBFUSCATION | _build_byte_mask(b"0123456789")
_IS_CAPITAL = _build_byte_mask(bytes(range(ord("A"), ord("Z") + 1)))
_IS_EXCLAMATION = _build_byte_mask(b"!?")
_IS_PUNCTUATION = _build_byte_mask(
    bytes(byte for byte in range(0x21, 0x7F) if not chr(byte).isalnum())
)


class _TokenizedWords(NamedTuple):
    """Dictionary-encoded words from a batch of texts, lowercased and deobfuscated."""

    vocabulary: pa.Array
    entry: np.ndarray
    text: np.ndarray
    is_disguised: np.ndarray


def features(texts: pa.Array, lexicon: Mapping[str, float]) -> pa.Array:
    """Compute ``FEATURES`` for each text. ``lexicon`` maps stems to lifts; a word gets its stems' highest lift."""
    words = _tokenize_words(texts)
    stems = pa.array(lexicon, pa.large_string())
    lifts = np.array([*lexicon.values(), 0.0])
    max_lifts = np.zeros(len(words.vocabulary))
    for word_stems in _extract_stems(words.vocabulary):
        max_lifts = np.maximum(
            max_lifts, lifts[pc.index_in(word_stems, stems).fill_null(-1).to_numpy()]
        )
    hits = np.flatnonzero((max_lifts > 0)[words.entry])
    hit_lifts = max_lifts[words.entry[hits]]

    is_pronoun = pc.is_in(words.vocabulary, pa.array(_SECOND_PERSON, pa.large_string()))
    pronouns = np.flatnonzero(is_pronoun.to_numpy(zero_copy_only=False)[words.entry])
    # Pad positions between texts so that the proximity window never crosses a text boundary.
    hit_pos, pronoun_pos = (
        indices + _NEARBY_WORDS * words.text[indices] for indices in (hits, pronouns)
    )
    is_targeted = pronoun_pos.searchsorted(
        hit_pos - _NEARBY_WORDS
    ) < pronoun_pos.searchsorted(hit_pos + _NEARBY_WORDS + 1)

    data, text_offsets = get_bytes_and_offsets(texts)
    n_words = np.bincount(words.text, minlength=len(texts)) + _PRIOR_WORDS

    def compute_word_density(
        selector: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(words.text[selector], weights, len(texts)) / n_words

    def compute_byte_density(mask: np.ndarray) -> np.ndarray:
        return np.diff(
            np.flatnonzero(mask[data]).searchsorted(text_offsets)
        ) / np.maximum(np.diff(text_offsets), 1)

    columns = [
        *(compute_word_density(hits[hit_lifts >= min_lift]) for min_lift in LIFTS),
        compute_word_density(hits, np.log(hit_lifts / LIFTS[0]) ** 2)
        * np.sqrt(n_words),
        compute_word_density(hits[is_targeted]),
        compute_word_density(pronouns),
        *map(compute_byte_density, (_IS_CAPITAL, _IS_EXCLAMATION, _IS_PUNCTUATION)),
        compute_word_density(words.is_disguised),
    ]
    return lists(
        np.arange(len(texts) + 1) * len(FEATURES), np.column_stack(columns).ravel()
    )


def count_stems(texts: pa.Array) -> Iterator[pa.RecordBatch]:
    """Yield each stem's document frequency (``texts``) and its occurrence count, capped per document (``votes``).

    The empty stem holds the total text and word counts.
    """
    words = _tokenize_words(texts)
    yield pa.record_batch(
        {"stem": [""], "texts": [len(texts)], "votes": [len(words.entry)]}
    )
    for word_stems in _extract_stems(words.vocabulary):
        encoded = word_stems.dictionary_encode()
        stem_ids = (
            encoded.indices.fill_null(-1).to_numpy().astype(np.int64)[words.entry]
        )
        stem_text_keys, counts = np.unique(
            (stem_ids * len(texts) + words.text)[stem_ids >= 0], return_counts=True
        )
        yield pa.record_batch(
            {
                "stem": encoded.dictionary.cast(pa.string()),
                "texts": np.bincount(stem_text_keys // len(texts)),
                "votes": np.bincount(
                    stem_text_keys // len(texts), np.minimum(counts, _MAX_VOTES)
                ).astype(np.int64),
            }
        )


def _extract_stems(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the full words suffixed with ".", then their prefixes of each length (null if the word is too short).

    A prefix only matches longer words, since a harmless word can be a prefix of many offensive ones, and vice versa.
    """
    yield pc.binary_join_element_wise(words, *pa.array([".", ""], words.type))
    lengths = pc.utf8_length(words)
    for length in STEM_LENGTHS:
        yield pc.if_else(
            pc.greater(lengths, length), pc.utf8_slice_codeunits(words, 0, length), None
        )


def _tokenize_words(texts: pa.Array) -> _TokenizedWords:
    data, text_offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    in_word = _IS_WORD_BYTE[data]
    # Treat UTF-8 sequences with these lead bytes and lengths as punctuation and symbols.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    starts, ends = runs(in_word, text_offsets)
    word_bytes = pa.py_buffer(_DEOBFUSCATION_TABLE[data[in_word]])
    encoded = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(sizes_to_offsets(ends - starts)), word_bytes
    )
    encoded = encoded.dictionary_encode()

    symbol_pos = np.flatnonzero(_IS_OBFUSCATION[data])
    word_idx = starts.searchsorted(symbol_pos, "right") - 1
    neighbours = np.maximum(symbol_pos - 1, starts[word_idx]), np.minimum(
        symbol_pos + 1, ends[word_idx] - 1
    )
    is_obfuscated = np.zeros(len(starts), bool)
    is_obfuscated[
        word_idx[_IS_LETTER[data[neighbours[0]]] | _IS_LETTER[data[neighbours[1]]]]
    ] = True
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(starts.searchsorted(text_offsets))
    )
    return _TokenizedWords(
        encoded.dictionary, encoded.indices.to_numpy(), text_idx, is_obfuscated
    )
