"""Reference DuckDB SQL queries over the archive's tables, used to cross-check job results.

Each job's query is stored next to its module as ``<function name>.sql``. Queries are written for clarity rather than
speed and share no code with the jobs. They may use the CTEs in ``typed_records.sql`` and the macros in
``value_terms.sql``. A macro's argument must be a bare column name.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_HERE = Path(__file__).parent


def get_expected_sql(job: Callable[..., object]) -> str | None:
    """Return the job's self-contained reference query for default parameters, or ``None`` if no exact one exists."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return inline_shared_sql(path.read_text()) if path.exists() else None


def inline_shared_sql(query: str) -> str:
    """Prepend the shared CTEs to a query and expand the shared macros."""
    sql = (
        f"WITH {(_HERE / 'typed_records.sql').read_text()}\nSELECT * FROM (\n{query}\n)"
    )
    macros = re.findall(
        r"CREATE MACRO (\w+)\(field\) AS\s+(.*?);\n",
        (_HERE / "value_terms.sql").read_text(),
        re.DOTALL,
    )
    for name, body in reversed(macros):
        template = re.sub(r"\bfield\b", r"\\g<1>", body.replace("\\", "\\\\"))
        sql = re.sub(rf"\b{name}\(([\w.]+)\)", f"({template})", sql)
    return sql
