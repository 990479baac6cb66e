"""Reference SQL for job results, in the DuckDB dialect.

A ``.sql`` file next to a job defines its expected result as simply as possible, ignoring scalability, and the
tests compare the two. A file may declare dependencies on other files in a ``-- uses:`` line, and may call
the macros below with plain column names.
"""

import re
from functools import cache
from pathlib import Path

SQL_MACROS = {
    "text_of": "CASE WHEN json_type({0}, {1}) = 'VARCHAR' THEN {0} ->> {1} END",
    "number_of": (
        r"CASE WHEN regexp_full_match({0} ->> {1}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') "
        "AND isfinite(try_cast({0} ->> {1} AS DOUBLE)) THEN try_cast({0} ->> {1} AS DOUBLE) END"
    ),
    "seconds_of": r"CASE WHEN regexp_full_match({0} ->> {1}, '\d{{1,10}}') THEN try_cast({0} ->> {1} AS BIGINT) END",
    "is_falsy": """(coalesce({0}::VARCHAR, 'null') IN ('null', '""', '0', '0.0', '-0.0', 'false', '[]', '{{}}'))""",
    "step_change": "CASE WHEN {1} IS NULL THEN 0 ELSE ({0} - {1}) / nullif({1}, 0) * 100 END",
}

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(SQL_MACROS)})\(([^()]*)\)")


def definition(name: str) -> str:
    """Build the named reference query over the input tables, inlining dependencies as CTEs and expanding macros."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    expanded = _MACRO_CALL_PATTERN.sub(
        lambda match: SQL_MACROS[match[1]].format(*match[2].split(", ")), ctes
    )
    return f"WITH {expanded}\nSELECT * FROM {name}"


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    dependencies = []
    for line in _USES_PATTERN.findall(_read_sql_files()[name]):
        for dependency in line.split(", "):
            dependencies += _resolve_dependencies(dependency)
    return list(dict.fromkeys([*dependencies, name]))
