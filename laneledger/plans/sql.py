"""Reference implementations of each query in DuckDB SQL, for testing and auditing.

The statements favor clarity over speed and share no code with the Spark queries. A file can
reference other files' results by name if it declares them in a ``-- uses:`` line, and can apply
the macros below to a column.
"""

import re
from collections.abc import Mapping
from pathlib import Path

SQL_MACROS = {
    "number_text": r"(CASE WHEN regexp_full_match({0}, ' *[-+]?\d+([.]\d+)? *') THEN trim({0}) END)",
    "time_text": (
        r"(CASE WHEN regexp_full_match({0}, '\d\d\d\d-\d\d-\d\d([T ]\d\d:\d\d:\d\d)?')"
        " AND {0}[1:4] > '0000' AND {0}[12:13] < '24' THEN try_cast({0} AS TIMESTAMP) END)"
    ),
    "in_utc": "make_timestamp(epoch_us({0}))",
    "folded": "translate({0}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')",
}


def find_sql_files(*extra_dirs: Path) -> dict[str, Path]:
    """Return the SQL files in this package and in ``extra_dirs``, keyed by file stem."""
    return {
        path.stem: path
        for directory in (Path(__file__).parent, *extra_dirs)
        for path in directory.rglob("*.sql")
    }


def render_equivalent_sql(name: str, files: Mapping[str, Path] | None = None) -> str:
    """Render the named query as one self-contained SQL statement over the source tables."""
    files = files or find_sql_files()
    statements: dict[str, str] = {}

    def add_with_dependencies(query_name: str) -> None:
        sql = files[query_name].read_text(encoding="utf-8")
        for dependency in ", ".join(
            re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE)
        ).split(", "):
            if dependency and dependency not in statements:
                add_with_dependencies(dependency)
        statements[query_name] = sql

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    macro_pattern = re.compile(rf"\b({'|'.join(SQL_MACROS)})\(([\w.]+)\)")
    return macro_pattern.sub(
        lambda match: SQL_MACROS[match[1]].format(match[2]),
        f"WITH {ctes}\nSELECT * FROM {name}",
    )
