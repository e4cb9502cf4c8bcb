"""Lenient, lossless parsing of integers from strings."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from roadsieve.functions.quoting import identifier, literal
from roadsieve.functions.text import trim_sql

# A decimal number: optional sign, digits with at most one point, optional exponent.
NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

_NUMBER = literal(NUMBER_PATTERN)
_PLAIN_DIGITS = literal(r"\A[0-9]{1,18}\z")
_NONZERO_MANTISSA = literal(r"\A[^1-9eE]*+[1-9]")
_DECIMALS = literal(r"\.([0-9]*[1-9])")
_TRAILING_ZEROS = literal(r"\A[^.]*?[1-9](0*+)(?:\.0*+)?[eE]")
_EXPONENT = literal(r"[eE]([+-]?[0-9]+)")


def _is_whole_sql(column: str) -> str:
    """Return SQL that checks whether a non-zero number has no fractional part once its exponent is applied.

    The check inspects the digits, because casting to a numeric type would lose a fraction beyond its precision.
    """
    col_sql = identifier(column)
    exponent = f"cast(regexp_extract(concat({col_sql}, 'e0'), {_EXPONENT}) AS double)"
    return f"{exponent} >= length(regexp_extract({col_sql}, {_DECIMALS})) - length(regexp_extract({col_sql}, {_TRAILING_ZEROS}))"


def integer(column: str) -> Column:
    """Parse the trimmed string as an exact BIGINT. Invalid input returns null and never raises.

    ``+12``, ``0012``, ``12.0`` and ``1.2e1`` all parse to 12, and ids above 2^53 keep full precision. Non-numeric
    strings, fractions and values that overflow 64 bits return null.
    """
    col_sql = identifier(column)
    trimmed = trim_sql(column)
    # The magnitude is checked as a double first: even try_cast to decimal throws on a huge exponent.
    return expr(f"""CASE
            WHEN {col_sql} RLIKE {_PLAIN_DIGITS} THEN cast({col_sql} AS bigint)
            WHEN {col_sql} IS NULL OR NOT {trimmed} RLIKE {_NUMBER} THEN NULL
            WHEN NOT {col_sql} RLIKE {_NONZERO_MANTISSA} THEN 0
            WHEN abs(cast({trimmed} AS double)) < 1e19 AND {_is_whole_sql(column)}
                THEN try_cast(try_cast({trimmed} AS decimal(19, 0)) AS bigint)
        END""")


def integer_failure(column: str) -> Column:
    """Classify a cleaned value's integer parse failure: ``blank``, ``not_a_number``, ``fraction`` or ``overflow``."""
    col_sql = identifier(column)
    return expr(f"""CASE
            WHEN {col_sql} = '' THEN 'blank'
            WHEN NOT {col_sql} RLIKE {_NUMBER} THEN 'not_a_number'
            WHEN {_is_whole_sql(column)} THEN 'overflow'
            ELSE 'fraction'
        END""")


def parse_thousandths(column: str) -> Column:
    """Parse a cleaned numeric string into the exact ``floor`` and ``ceiling`` of its value times 1000.

    Return null for non-numeric strings and magnitudes of one million or more. The result is computed from the
    digits, because no numeric type can represent every input exactly.
    """
    col_sql = identifier(column)
    digits = f"regexp_replace({col_sql}, '[eE].*|[+.-]', '')"
    significand = f"trim(LEADING '0' FROM {digits})"
    exponent = f"cast(regexp_extract(concat({col_sql}, 'e0'), {_EXPONENT}) AS double)"
    n_integer_digits = f"(length({significand}) - length(regexp_extract({col_sql}, '[.]([0-9]*)')) + {exponent} + 3)"
    integer_part = f"int(concat('0', rpad({significand}, int(greatest({n_integer_digits}, 0)), '0')))"
    rounded_up = (
        f"({integer_part} + int(length(btrim({digits}, '0')) > {n_integer_digits}))"
    )
    return expr(f"""CASE
            WHEN {col_sql} IS NULL OR NOT {col_sql} RLIKE {_NUMBER} THEN NULL
            WHEN {significand} = '' THEN struct(0 AS floor, 0 AS ceiling)
            WHEN {n_integer_digits} > 9 THEN NULL
            WHEN startswith({col_sql}, '-') THEN struct(-{rounded_up} AS floor, -{integer_part} AS ceiling)
            ELSE struct({integer_part} AS floor, {rounded_up} AS ceiling)
        END""")
