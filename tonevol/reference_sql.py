"""Reference SQL of the queries whose result plain SQL can state.

Each query's SQL lives in ``plans/sql/<name>.sql``, written for DuckDB over
the raw tables registered as views under their table names. A file whose
first line is ``-- chain: <fragment>`` is the final step of a longer
computation: it is prefixed with ``WITH`` and the common table expressions
of ``plans/sql/shared/<fragment>.sql`` (for example the chain from raw tables
to the clean panel, lexicon scoring included). Tests run the SQL and compare
with the Spark job.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "plans", "sql")


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def compose(text: str) -> str:
    """Expand a ``-- chain:`` header into a complete statement."""
    first, _, rest = text.partition("\n")
    if not first.startswith("-- chain:"):
        return text
    fragment = first.split(":", 1)[1].strip()
    shared = _read(os.path.join(SQL_DIR, "shared", f"{fragment}.sql"))
    ctes = "\n".join(line for line in shared.splitlines() if not line.startswith("--")).strip()
    body = "\n".join(line for line in rest.splitlines() if not line.startswith("--")).strip()
    if body.startswith(","):
        return f"WITH {ctes}\n{body}"
    return f"WITH {ctes}\n{body}"


def all_sql() -> dict[str, str]:
    """{query name: SQL text} for every reference query present."""
    out = {}
    if os.path.isdir(SQL_DIR):
        for name in sorted(os.listdir(SQL_DIR)):
            if name.endswith(".sql"):
                out[name[:-4]] = compose(_read(os.path.join(SQL_DIR, name)))
    return out
