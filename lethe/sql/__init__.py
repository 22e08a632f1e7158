"""Reference SQL that states, for DuckDB over the stored tables, the exact
result of some jobs.  Each file is named for the job it describes; tests
compare the job's rows with the SQL's."""

from __future__ import annotations

from importlib import resources


def _load() -> dict[str, str]:
    out = {}
    for entry in sorted(resources.files(__name__).iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out


QUERIES: dict[str, str] = _load()
