"""Plain-SQL statements of what some jobs compute, for cross-checking.

Each ``sql/<name>.sql`` states a job's result as one DuckDB-compatible
SELECT over the source tables registered under their own names. Tests run
both and compare. Placeholders such as ``{as_of}`` take job parameters.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    folder = resources.files("ledgerlens.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def statement(name: str, **params) -> str:
    text = (resources.files("ledgerlens.plans") / "sql" / f"{name}.sql").read_text()
    for key, value in params.items():
        text = text.replace("{" + key + "}", str(value))
    return text
