"""What the jobs return, stated a second time in DuckDB SQL so that the two can be compared.

Each statement is a `.sql` file beside the code of its job, and reads the landed tables under their
names. A first line `-- uses: a, b` makes the statements in `a.sql` and `b.sql` available as tables.
"""

from collections.abc import Iterable
from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def build_sql_query(name: str) -> str:
    """The named statement as one query, with everything that it uses."""
    *used, _ = _resolve_dependency_order(name)
    if not used:
        return _load_sql_statements()[name]
    tables = ",\n".join(
        f"{table} AS (\n{_load_sql_statements()[table]})" for table in used
    )
    return f"WITH {tables}\nSELECT * FROM (\n{_load_sql_statements()[name]})"


def build_sql_queries(names: Iterable[str]) -> dict[str, str]:
    """The queries for those of `names` that have a statement."""
    return {
        name: build_sql_query(name) for name in names if name in _load_sql_statements()
    }


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependency_order(name: str) -> list[str]:
    first_line = _load_sql_statements()[name].partition("\n")[0]
    used = (
        first_line.removeprefix(_USES_DIRECTIVE).split(",")
        if first_line.startswith(_USES_DIRECTIVE)
        else []
    )
    earlier = [
        table for other in used for table in _resolve_dependency_order(other.strip())
    ]
    return list(dict.fromkeys([*earlier, name]))
