"""Reference SQL of the jobs, for checking them against a second engine.

Each ``sql/<job>.sql`` states in plain SQL (DuckDB dialect, raw tables as
views under their own names) what the job of the same name returns.
"""

from __future__ import annotations

from importlib import resources

from litmine.functions.text import ENGLISH_STOP_WORDS


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


# shared constants the SQL names by placeholder, so both engines use one list
PLACEHOLDERS = {"{ENGLISH_STOP_WORDS}": _sql_list(ENGLISH_STOP_WORDS)}


def reference_sql() -> dict[str, str]:
    folder = resources.files("litmine.plans") / "sql"
    out = {}
    for p in folder.iterdir():
        if p.name.endswith(".sql"):
            text = p.read_text()
            for key, value in PLACEHOLDERS.items():
                text = text.replace(key, value)
            out[p.name[:-4]] = text
    return out
