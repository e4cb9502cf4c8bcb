"""NumPy and Arrow helpers for executor-side code that processes text in chunks of a few hundred kilobytes.

A batch of texts is stored as one flat array plus ``offsets``: text ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 17

Positions = np.ndarray | slice | int

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "8m"
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    text: Column,
    result_type: str,
    piece_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``kernel`` as an Arrow UDF that returns one result per text. Nulls are passed as empty strings.

    Each call receives about ``piece_bytes`` of input. Texts are never split, so peak memory depends on the longest.
    Several copies of each Arrow batch are held off-heap, so a small batch size is set unless one is configured.
    """
    conf = SparkSession.active().conf
    conf.set(_BATCH_SETTING, conf.get(_BATCH_SETTING, _BATCH_SIZE))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, end in pieces(batch, piece_bytes):
                yield kernel(batch[start:end].fill_null(""))

    return arrow_udf(apply, result_type)(text)


def pieces(texts: pa.Array, piece_bytes: int) -> Iterator[tuple[int, int]]:
    """Return ``(start, end)`` row ranges that split the texts into chunks of about ``piece_bytes``."""
    starts = get_bytes_and_offsets(texts)[1][:-1]
    return pairwise(
        [*np.unique(starts // piece_bytes, return_index=True)[1].tolist(), len(texts)]
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive groups to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given consecutive group sizes."""
    group_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        group_indices,
        np.arange(len(group_indices)) - sizes_to_offsets(sizes)[group_indices],
    )


def runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of true values, split at text boundaries."""
    is_continuation = np.zeros(len(mask) + 1, bool)
    is_continuation[1:-1] = mask[1:] & mask[:-1]
    is_continuation[offsets] = False
    return (
        np.flatnonzero(mask & ~is_continuation[:-1]),
        np.flatnonzero(mask & ~is_continuation[1:]) + 1,
    )


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array with one list per text."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Zip the named arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def modular_powers(count: int, base: int = _BASE) -> np.ndarray:
    """Return the first ``count`` powers of an odd ``base`` modulo 2**64, starting with 1."""
    result = np.full(count, base, np.uint64)
    result[:1] = 1
    return np.cumprod(result, out=result)


class SpanHasher:
    """Compute the polynomial hash of any span of a sequence in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        self._sums = modular_powers(len(values) + 1)
        self._sums[1:] *= np.add(values, 1, dtype=np.uint64)
        np.cumsum(self._sums, out=self._sums)
        self._to_origin = modular_powers(len(values) + 1, _INVERSE_BASE)

    def of(
        self, starts: Positions, ends: Positions, moved_by: Positions | None = None
    ) -> np.ndarray:
        """Hash each span as if shifted left by ``moved_by``, or to position 0 by default.

        The hashes of spans shifted to be contiguous from position 0 sum to the hash of their concatenation.
        """
        return (self._sums[ends] - self._sums[starts]) * self._to_origin[
            starts if moved_by is None else moved_by
        ]
