"""SQL statements (DuckDB dialect) of what some jobs return.

Each file is named for what it computes and reads the tables as views named
``change_log``, ``sites``, ``consumer_offsets`` and ``capture_lines``. Tests
compare the Spark jobs with these statements on small tables.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
