"""Safe quoting of column names and values in Spark SQL strings."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def identifier(name: str) -> str:
    """Quote a column name so that dots, spaces and keywords are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in_integers(expression: str, values: Iterable[int]) -> Column:
    """Check whether a SQL expression equals one of the given integers; false if ``values`` is empty."""
    in_list = ", ".join(f"{value:d}L" for value in values)
    return expr(f"{expression} IN ({in_list})" if in_list else "false")
