"""Reference SQL for the queries, as plain SQL over the landed tables.

Each ``<query>.sql`` file states in portable SQL (DuckDB dialect) what the
query of the same name returns, reading the landed tables by name.  The test
suite runs it next to the Spark job and compares results.  A file may start
with ``-- uses: a, b`` to reuse other files as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def _body(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        line = line.strip()
        if line.startswith("-- uses:"):
            return [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
    return []


def reference_sql(name: str) -> str:
    """The complete SQL of one query, with the views it uses inlined as CTEs."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(_body(n)):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    body = _body(name).strip().rstrip(";")
    if not order:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_body(dep).strip().rstrip(';')}\n)" for dep in order)
    lines = [ln for ln in body.splitlines() if not ln.strip().startswith("--")]
    body = "\n".join(lines).strip()
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(p.stem for p in _DIR.glob("*.sql"))
