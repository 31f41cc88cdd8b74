"""Brute-force DuckDB reference SQL for the exact (non-approximate) parts of the corpus queries."""

from pathlib import Path


def load_sql(name: str) -> str:
    """Return the contents of ``<name>.sql``, which queries a view named ``documents``."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
