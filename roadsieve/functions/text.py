"""String cleaning: missing-value markers, trimming, category labels and character masks."""

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql.functions import expr, translate

from roadsieve.functions.quoting import identifier, literal

# Missing-value markers that spreadsheets, databases and C runtimes write to CSV. Matched against the whole field.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The 29 Unicode whitespace characters; U+3000 is the highest code point among them.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3000 + 1))))

UNKNOWN = "UNKNOWN"

_MARKERS = ", ".join(map(literal, MISSING_MARKERS))
_WHITESPACE = literal(WHITESPACE)


def trim_sql(column: str) -> str:
    """Return SQL that strips whitespace from both ends of a column, for use inside larger expressions."""
    return f"btrim({identifier(column)}, {_WHITESPACE})"


def _is_unpadded_sql(column: str) -> str:
    """Return SQL that checks whether the first and last bytes are visible ASCII.

    This is a fast path: most values pass, and the check is several times cheaper than btrim.
    """
    col_sql = identifier(column)
    last_byte = f"substr(binary({col_sql}), -1)"
    return f"{col_sql} >= '!' AND {col_sql} < '~' AND {last_byte} >= binary('!') AND {last_byte} < binary('~')"


def _trim_if_padded_sql(column: str) -> str:
    return f"if({_is_unpadded_sql(column)}, {identifier(column)}, {trim_sql(column)})"


def is_missing_marker(column: str) -> Column:
    """Check whether the untrimmed value is in ``MISSING_MARKERS``. Null input returns null."""
    return expr(f"{identifier(column)} IN ({_MARKERS})")


def null_if_marker(column: str) -> Column:
    """Replace missing-value markers with null, leaving other values unchanged."""
    col_sql = identifier(column)
    return expr(f"CASE WHEN {col_sql} NOT IN ({_MARKERS}) THEN {col_sql} END")


def trim(column: str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's built-in ``trim`` strips U+0020 only."""
    return expr(_trim_if_padded_sql(column))


def tidy(column: str) -> Column:
    """Clean a string column: replace missing-value markers with null and trim all other values.

    Markers are matched before trimming, so ``" N/A "`` becomes ``N/A`` and whitespace alone becomes an empty string.
    """
    # The coalesce does not affect the result. It lets Catalyst skip the trimming when evaluating a null check.
    trimmed = f"coalesce({_trim_if_padded_sql(column)}, '')"
    return expr(
        f"CASE WHEN {identifier(column)} NOT IN ({_MARKERS}) THEN {trimmed} END"
    )


def label(column: str, is_tidy: bool = False) -> Column:
    """Normalise a value to a category label: cleaned, with a-z upper-cased, and ``UNKNOWN`` if null or empty.

    Set ``is_tidy`` if ``tidy`` has already been applied; cleaning twice would turn the string ``N/A`` into null.
    """
    col_sql = identifier(column)
    trimmed = trim_sql(column)
    # upper() is much faster than translate(), but would also upper-case non-ASCII letters.
    return expr(f"""CASE
            WHEN {col_sql} IS NULL OR {col_sql} IN ({"''" if is_tidy else _MARKERS}) THEN '{UNKNOWN}'
            WHEN {_is_unpadded_sql(column)} AND length({col_sql}) = octet_length({col_sql}) THEN upper({col_sql})
            WHEN {trimmed} = '' THEN '{UNKNOWN}'
            ELSE translate({trimmed}, '{ascii_lowercase}', '{ascii_uppercase}')
        END""")


def shape(column: str) -> Column:
    """Return the character mask: every ASCII digit becomes ``9`` and every ASCII letter becomes ``A``."""
    return translate(
        identifier(column),
        digits + ascii_letters,
        "9" * len(digits) + "A" * len(ascii_letters),
    )
