"""Strict parsing of individual CSV records.

A field that starts with a double quote extends to its closing quote, may contain commas and line breaks, and escapes
quotes by doubling them. Text after the closing quote is appended to the field. All other quotes and all backslashes
are literal. Spark's ``from_csv`` parses malformed records on a best-effort basis and needs one schema for all rows;
this module detects malformed records and allows the field count to vary.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from roadsieve.functions.quoting import identifier, literal

# All quantifiers are possessive, so matching takes linear time and constant stack space on records of any length.
_OPEN_QUOTED_FIELD = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_OPEN_QUOTED_FIELD}"|(?!"))[^,\r\n]*+'
_QUOTED_PART = literal(r'\A"((?:[^"]++|"")*+)"')
_RECORD = literal(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
_NEXT_FIELD = literal(rf",({_FIELD})")
_ENDS_INSIDE_QUOTES = literal(
    rf'\A(?:(?:{_OPEN_QUOTED_FIELD}"|(?!"))[^,]*+,)*+{_OPEN_QUOTED_FIELD}\z'
)


def is_blank(column: str) -> Column:
    """Check whether a record is empty or contains only spaces and tabs."""
    col_sql = identifier(column)
    return expr(rf"{col_sql} < '!' AND btrim({col_sql}, ' \t') = ''")


def split_record(column: str) -> Column:
    """Split a record into field values. Return null for an unclosed quote or an unquoted line break."""
    col_sql = identifier(column)
    return expr(rf"""CASE
            WHEN NOT (contains({col_sql}, '"') OR contains({col_sql}, '\r') OR contains({col_sql}, '\n'))
                THEN split({col_sql}, ',')
            WHEN {col_sql} RLIKE {_RECORD} THEN transform(
                regexp_extract_all(concat(',', {col_sql}), {_NEXT_FIELD}),
                field -> CASE WHEN startswith(field, '"') THEN concat(
                    replace(regexp_extract(field, {_QUOTED_PART}), '""', '"'), regexp_replace(field, {_QUOTED_PART}, '')
                ) ELSE field END
            )
        END""")


def ends_inside_quotes(column: str, starts_inside: bool) -> Column:
    """Check whether a physical line ends inside a quoted field, given whether it starts inside one."""
    col_sql = identifier(column)
    line = f"""concat('"', {col_sql})""" if starts_inside else col_sql
    return expr(
        f"""if(contains({col_sql}, '"'), {line} RLIKE {_ENDS_INSIDE_QUOTES}, {starts_inside})"""
    )
