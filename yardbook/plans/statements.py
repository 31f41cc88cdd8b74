"""DuckDB reference SQL that defines the built-in queries' results independently of Spark."""

import re
from functools import cache
from pathlib import Path

from yardbook.functions.text import WHITE_SPACE

_PLACEHOLDER = re.compile(r"\$\{(\w+)\}")
_WHITE_SPACE_SQL = " || ".join(f"chr({ord(character)})" for character in WHITE_SPACE)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {file.stem: file for file in Path(__file__).parent.rglob("*.sql")}


def statement_names() -> set[str]:
    """Return the names of all statements, including those used only as subqueries."""
    return set(_find_sql_files())


def expand_placeholders(sql: str) -> str:
    """Expand the placeholders in a SQL statement.

    ``${other}`` expands to another statement as a subquery, and ``${white_space}`` to the
    characters that are stripped from labels.
    """
    return _PLACEHOLDER.sub(lambda match: f"(\n{load_statement(match[1])}\n)", sql)


def load_statement(name: str) -> str:
    """Load and expand ``<name>.sql``, which queries views named after a data folder's tables."""
    if name == "white_space":
        return _WHITE_SPACE_SQL
    return expand_placeholders(_find_sql_files()[name].read_text(encoding="utf-8"))
