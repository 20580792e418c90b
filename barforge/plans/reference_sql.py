"""Independent DuckDB SQL for queries whose result SQL can state; used by the tests.

Each ``sql/<query>.sql`` reads the tables by their plain names. A first line
``-- requires: _part`` pulls in shared common table expressions from
``sql/_part.sql``, so every loaded text is one self-contained statement.
"""

from __future__ import annotations

from importlib import resources

_FOLDER = resources.files("barforge.plans").joinpath("sql")


def _text(name: str) -> str:
    return _FOLDER.joinpath(f"{name}.sql").read_text()


def load(name: str) -> str:
    """The SQL of one query, with its shared CTEs inlined."""
    text = _text(name)
    lines = text.splitlines()
    parts = []
    if lines and lines[0].startswith("-- requires:"):
        parts = [p.strip() for p in lines[0].split(":", 1)[1].split(",") if p.strip()]
        text = "\n".join(lines[1:])
    if not parts:
        return text
    shared = ",\n".join(_part(p) for p in parts)
    body_lines = [ln for ln in text.splitlines() if not ln.startswith("--")]
    body = "\n".join(body_lines).lstrip()
    if body.upper().startswith("WITH RECURSIVE "):
        return f"WITH RECURSIVE {shared},\n{body[15:]}"
    if body.upper().startswith("WITH "):
        return f"WITH {shared},\n{body[5:]}"
    return f"WITH {shared}\n{body}"


def _part(spec: str) -> str:
    """A shared CTE file, or ``lib:<query> AS <name>``: another query as a CTE."""
    if spec.startswith("lib:"):
        query, alias = [x.strip() for x in spec[4:].split(" AS ")]
        return f"{alias} AS (\n{load(query)}\n)"
    return _text(spec).strip()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in _FOLDER.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))
