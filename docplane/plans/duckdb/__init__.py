"""DuckDB statements of what some jobs return, kept as ``.sql`` files named for their result.

They state the same results independently of Spark, over the same tables
registered as views under their names, and serve as checks of the jobs.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def statement(name: str) -> str:
    """Text of ``{name}.sql``."""
    return (HERE / f"{name}.sql").read_text()
