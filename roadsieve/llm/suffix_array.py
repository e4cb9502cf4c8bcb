"""Sort one bucket of the corpus's suffix array and scan it for maximal repeats.

The scan is the bottom-up traversal of Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix
arrays" (2004).
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple


class Excerpt(NamedTuple):
    """A distinct substring that occurs ``copies`` times in the corpus, with its anchor at byte offset ``lead``."""

    text: bytes
    lead: int
    copies: int


class Repeat(NamedTuple):
    """A prefix of ``length`` bytes shared by the suffixes ranked from ``start`` to ``end`` (exclusive)."""

    length: int
    start: int
    end: int


class Section(NamedTuple):
    """Sorted suffixes as (excerpt index, offset) pairs, with their repeats ordered innermost first."""

    suffixes: list[tuple[int, int]]
    repeats: list[Repeat]


def scan_suffix_sections(
    excerpts: Sequence[Excerpt], min_length: int
) -> Iterator[Section]:
    """Sort and scan the suffixes of excerpts that share an anchor.

    Suffixes with a common prefix of ``min_length`` bytes start at the same distance before the anchor, so each
    distance is a section of the array. A maximal repeat can only start where the excerpts' left contexts diverge, so
    only those sections are built.
    """
    left_contexts = sorted(
        (excerpt.text[: excerpt.lead][::-1], idx)
        for idx, excerpt in enumerate(excerpts)
    )
    context_lcps = [
        -1,
        *(common_prefix_length(a, b) for (a, _), (b, _) in pairwise(left_contexts)),
        -1,
    ]
    shared_context_lengths = {
        idx: len(context) if excerpts[idx].copies > 1 else max(adjacent_lcps)
        for (context, idx), adjacent_lcps in zip(left_contexts, pairwise(context_lcps))
    }
    for distance in {*context_lcps, *shared_context_lengths.values()} - {-1}:
        sorted_suffixes = sorted(
            (suffix, idx, anchor_offset - distance)
            for idx, (text, anchor_offset, _) in enumerate(excerpts)
            if shared_context_lengths[idx] >= distance
            and len(suffix := text[anchor_offset - distance :]) >= min_length
        )
        # Store two longest common prefix (LCP) lengths per suffix: with its own duplicates, then with the next suffix.
        lcps, preceding_bytes = [], []
        for (suffix, idx, offset), (next_suffix, *_) in pairwise(
            [*sorted_suffixes, (b"",)]
        ):
            lcps += [
                len(suffix) * (excerpts[idx].copies > 1),
                common_prefix_length(suffix, next_suffix),
            ]
            preceding_bytes.append(excerpts[idx].text[offset - 1] if offset else None)
        if repeats := list(_find_maximal_repeats(lcps, preceding_bytes, min_length)):
            yield Section(
                [(idx, offset) for _, idx, offset in sorted_suffixes], repeats
            )


def common_prefix_length(a: bytes, b: bytes) -> int:
    """Return the length of the longest common prefix, in bytes."""
    length = min(len(a), len(b))
    difference = int.from_bytes(a[:length]) ^ int.from_bytes(b[:length])
    return length - (difference.bit_length() + 7) // 8


def _find_maximal_repeats(
    lcps: list[int], preceding_bytes: list[int | None], min_length: int
) -> Iterator[Repeat]:
    """Traverse the LCP interval tree with a stack and yield the left-maximal intervals.

    Every interval is already right-maximal. Each tracks the byte preceding its suffixes, or ``None`` if those bytes
    differ or one is missing, and propagates that value to its parent.
    """
    stack = [[0, 0, None]]
    for rank, (self_lcp, next_lcp, left_byte) in enumerate(
        zip(lcps[::2], lcps[1::2], preceding_bytes)
    ):
        start = rank
        if self_lcp > stack[-1][0]:
            stack.append([self_lcp, rank, left_byte])
        while next_lcp < stack[-1][0]:
            length, start, interval_left_byte = stack.pop()
            left_byte = left_byte if left_byte == interval_left_byte else None
            if left_byte is None and length >= min_length:
                yield Repeat(length, start, rank + 1)
        if next_lcp > stack[-1][0]:
            stack.append([next_lcp, start, left_byte])
        elif left_byte != stack[-1][2]:
            stack[-1][2] = None
