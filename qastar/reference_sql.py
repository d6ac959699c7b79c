"""Reference SQL of the queries, for DuckDB over the source tables.

Each ``<query>.sql`` file beside a query's code states what the query returns
in plain SQL over views named after the source tables. The star schema's
common table expressions (``plans/star.sql``) are prepended, so a query's SQL
can use ``stg_questions``, ``fact_questions``, ``bridge_question_tags`` and the
other models by name. Tests run it in DuckDB and compare it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent
_FOLDERS = ("plans", "streaming")


def read_sql_file(path: str | Path) -> str:
    """The statement in a ``.sql`` file, without its comment lines."""
    return _read(Path(path))


def _read(path: Path) -> str:
    lines = [line for line in path.read_text().splitlines() if not line.lstrip().startswith("--")]
    return "\n".join(lines).strip()


def names() -> list[str]:
    """Queries that have reference SQL."""
    found = []
    for folder in _FOLDERS:
        for path in sorted((_ROOT / folder).glob("*.sql")):
            if path.stem != "star":
                found.append(path.stem)
    return found


def reference_sql(name: str) -> str | None:
    """The complete DuckDB statement for a query, or None when it has none."""
    for folder in _FOLDERS:
        path = _ROOT / folder / f"{name}.sql"
        if path.exists():
            break
    else:
        return None
    return with_star(_read(path))


def with_star(query: str) -> str:
    """``query`` with the star schema's common table expressions in front."""
    star = _read(_ROOT / "plans" / "star.sql")
    query = query.strip().rstrip(";")
    if query[:4].upper() == "WITH":
        return f"WITH\n{star},\n{query[4:].lstrip()}"
    return f"WITH\n{star}\n{query}"
