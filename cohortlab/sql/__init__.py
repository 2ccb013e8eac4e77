"""Reference SQL (DuckDB dialect) stating what some jobs return, used by the tests to check the
Spark plans on the same tables. Each file is named after the job whose result it states."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
