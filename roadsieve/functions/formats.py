"""Extract format masks from strings and convert them to regular expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    format_string,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    try_divide,
    when,
    zip_with,
)

_NUMBER = r"[0-9]++(?!\p{L})"
_WORD = r"[0-9]*+\p{L}[\p{L}0-9]*+"
_WORD_OR_NUMBER = r"[\p{L}0-9]+"

# In a format mask, a part is a word or number plus its leading separators. A run is a sequence of up to eight parts
# repeated at least three times; parts outside a run are matched individually.
_PART = "[^a0]*+[a0]"
_REPEATED_PARTS = rf"((?:{_PART}){{1,8}}?)\1{{2,}}+"
_PIECE = f"{_REPEATED_PARTS}|{_PART}|[^a0]++"
# Java's regex engine is recursive. Atomic groups and possessive quantifiers prevent stack overflows on long strings.
_PIECES_PER_GROUP = 500


def extract_format(column: str) -> Column:
    """Return the format mask: each number becomes ``0``, each word becomes ``a``, and separators are preserved."""
    return regexp_replace(
        regexp_replace(column, rf"(?<![\p{{L}}0-9]){_NUMBER}", "0"), _WORD, "a"
    )


def fixed_pattern(form: Column) -> Column:
    """Build a regex for a format mask, with an exact repeat count per run. Word placeholders also match numbers."""

    def segment_to_regex(segment: Column, repeat_unit: Column) -> Column:
        regex = _format_to_regex(
            when(repeat_unit == "", segment).otherwise(repeat_unit),
            "[0-9]+",
            _WORD_OR_NUMBER,
        )
        repeat_count = try_divide(length(segment), length(repeat_unit)).cast("int")
        return when(repeat_unit == "", regex).otherwise(
            format_string("(?:%s){%d}+", regex, repeat_count)
        )

    def add_group_boundary(segment: Column, index: Column) -> Column:
        starts_group = (index > 0) & (index % _PIECES_PER_GROUP == 0)
        return when(starts_group, concat(lit(")(?>"), segment)).otherwise(segment)

    segments, repeat_units = (
        regexp_extract_all(form, lit(_PIECE), group) for group in (0, 1)
    )
    pattern = array_join(
        transform(
            zip_with(segments, repeat_units, segment_to_regex), add_group_boundary
        ),
        "",
    )
    return when(
        size(segments) > _PIECES_PER_GROUP, format_string("(?>%s)", pattern)
    ).otherwise(pattern)


def collapse_format_repeats(form: Column) -> Column:
    """Collapse each run in a format mask to one copy of its repeating unit, delimited by ``b`` and ``e``."""
    return regexp_replace(form, _REPEATED_PARTS, "b$1e")


def list_pattern(form: Column) -> Column:
    """Build a regex from the output of ``collapse_format_repeats``.

    Words and numbers match disjoint patterns, so that each run ends at the correct position.
    """
    partial_regex = replace(
        _format_to_regex(form, _NUMBER, _WORD), lit("b"), lit("(?:")
    )
    return replace(partial_regex, lit("e"), lit(")++"))


def _format_to_regex(form: Column, number_regex: str, word_regex: str) -> Column:
    escaped = regexp_replace(form, r"[\\.\[\]{}()*+?^$|#]", r"\\$0")
    return replace(
        replace(escaped, lit("0"), lit(number_regex)), lit("a"), lit(word_regex)
    )
