"""Parsing of manually entered dates and times."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from roadsieve.functions.quoting import identifier, literal
from roadsieve.functions.text import trim_sql

_US_DATE = r"[0-9]{2}/[0-9]{2}/(?:19|20)[0-9]{2}"
_ISO_DATE = r"(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}"
_STANDARD_TIME = r"(?:[01]?[0-9]|2[0-3]):[0-5][0-9]"
_TIME = r"0*(?:1?[0-9]|2[0-3])(?::0*[1-5]?[0-9]){1,2}"


def _whole(pattern: str) -> str:
    return literal(rf"\A(?:{pattern})\z")


def day(column: str) -> Column:
    """Parse a trimmed ``MM/DD/YYYY`` or ``YYYY-MM-DD`` string as a date; null if invalid or outside 1900-2099."""
    col_sql = identifier(column)
    trimmed = trim_sql(column)
    return expr(f"""try_cast(CASE
            WHEN {col_sql} RLIKE {_whole(_US_DATE)}
                THEN concat_ws('-', substr({col_sql}, 7), substr({col_sql}, 1, 2), substr({col_sql}, 4, 2))
            WHEN {trimmed} RLIKE {_whole(_US_DATE + "|" + _ISO_DATE)}
                THEN regexp_replace({trimmed}, '(..)/(..)/(....)', '$3-$1-$2')
        END AS date)""")


def is_iso_day(column: str) -> Column:
    """Check whether the untrimmed string is exactly a valid ``YYYY-MM-DD`` date in 1900-2099."""
    col_sql = identifier(column)
    return expr(
        f"{col_sql} RLIKE {_whole(_ISO_DATE)} AND try_cast({col_sql} AS date) IS NOT NULL"
    )


def time_of_day(column: str) -> Column:
    """Normalise a trimmed ``H:M`` or ``H:M:S`` string to ``HH:MM`` or ``HH:MM:SS``; null if the time is invalid.

    Components may have any number of leading zeros. The result stays a string to preserve whether seconds
    were recorded.
    """
    col_sql = identifier(column)
    trimmed = trim_sql(column)
    padded = f"concat('0', replace({trimmed}, ':', ':0'))"
    return expr(f"""CASE
            WHEN {col_sql} RLIKE {_whole(_STANDARD_TIME)} THEN lpad({col_sql}, 5, '0')
            WHEN {trimmed} RLIKE {_whole(_TIME)} THEN regexp_replace({padded}, '0*([0-9][0-9])(?![0-9])', '$1')
        END""")


def extract_hour(time_column: str) -> Column:
    """Extract the hour from a normalised time string."""
    return expr(f"cast(substr({identifier(time_column)}, 1, 2) AS int)")


def to_wall_clock_minutes(date_column: str, time_column: str) -> Column:
    """Convert a date and normalised time to wall-clock minutes since 1970-01-01 00:00, ignoring seconds."""
    time_sql = identifier(time_column)
    return expr(
        f"unix_date({identifier(date_column)}) * 1440L"
        f" + cast(substr({time_sql}, 1, 2) AS int) * 60 + cast(substr({time_sql}, 4, 2) AS int)"
    )
