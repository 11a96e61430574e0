"""Reference SQL (DuckDB dialect) stating what each ledger query returns.

Each ``<name>.sql`` is written in the plain multi-join form over views named after the tables,
at the default reporting instant, so it checks the fused Spark plans independently.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    """Every query that has reference SQL."""
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
