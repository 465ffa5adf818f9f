"""Reference SQL for the dataset and report queries.

Each ``sql/<name>.sql`` file states what one table computes, in plain SQL over
the landed tables registered as views under their own names. A first line
``-- requires: a, b`` names the files it builds on; :func:`statement` inlines
them as common table expressions. The test suite runs these statements on an
independent engine and compares the results with the Spark plans.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


@lru_cache(maxsize=None)
def _body(name: str) -> tuple[tuple[str, ...], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    requires: tuple[str, ...] = ()
    lines = text.splitlines()
    if lines and lines[0].startswith("-- requires:"):
        requires = tuple(r.strip() for r in lines[0].split(":", 1)[1].split(",") if r.strip())
    return requires, text.strip().rstrip(";")


def _dependencies(name: str, seen: list[str]) -> None:
    for dep in _body(name)[0]:
        if dep not in seen:
            _dependencies(dep, seen)
            seen.append(dep)


def statement(name: str) -> str:
    """The full SQL statement for ``name``, with its dependencies inlined."""
    deps: list[str] = []
    _dependencies(name, deps)
    body = _body(name)[1]
    if not deps:
        return f"SELECT * FROM (\n{body}\n) AS result"
    ctes = ",\n".join(f"{dep} AS (\n{_body(dep)[1]}\n)" for dep in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result"
