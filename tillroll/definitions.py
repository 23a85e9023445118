"""Reference SQL definitions of job results.

A job's ``.sql`` file sits next to its module and defines, in unoptimised DuckDB SQL, what the job
computes from the input tables. The tests run both and compare the rows. A ``${name}`` placeholder
expands to the contents of ``name.sql`` as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_SUBQUERY_PATTERN = re.compile(r"\$\{(\w+)\}")


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether ``name`` has a SQL definition. Estimates, models and free-text results do not."""
    return name in _files()


def load_sql_definition(name: str) -> str:
    """Return a self-contained SQL statement for ``name``, with subquery placeholders expanded."""
    template = _files()[name].read_text(encoding="utf-8")
    return _SUBQUERY_PATTERN.sub(
        lambda match: f"(\n{load_sql_definition(match[1])})", template
    )
