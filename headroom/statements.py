"""Reference DuckDB statements for independently verifying the results of the built-in queries.

Each package stores its statements in a ``sql`` folder. Each file is a single SELECT over the dataset's
tables. A ``-- uses: a, b as c`` directive prepends other files as common table expressions (CTEs),
optionally under an alias.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def list_statement_names(package: str) -> list[str]:
    """Return the sorted names of a package's SQL statements."""
    return sorted(path.stem for path in (_PACKAGE_DIR / package / "sql").glob("*.sql"))


def load_statement(name: str) -> str:
    """Load the named SQL statement with all of its dependencies included as CTEs."""
    ctes: dict[str, str] = {}
    body = _read_statement(name, ctes)
    cte_definitions = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql})" for alias, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{body})" if ctes else body


def _read_statement(name: str, ctes: dict[str, str]) -> str:
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
        for dependency, _, alias in (
            item.partition(" as ") for item in line.split(", ")
        ):
            ctes.setdefault(alias or dependency, _read_statement(dependency, ctes))
    return sql
