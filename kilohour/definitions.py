"""Reference SQL definitions of the job results, in the DuckDB dialect.

Each definition is in the `sql` folder next to its job. It is written for readability, runs on a
single machine and shares no logic with the Spark plan, so it validates that plan independently.
A `{{name}}` placeholder expands to the definition with that name.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_definition_names() -> list[str]:
    return sorted(_SQL_FILES)


def load_sql_definition(name: str) -> str:
    """Return a self-contained query over the input tables, expanding placeholders recursively."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql_definition(match[1])})", template
    )
