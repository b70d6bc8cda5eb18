"""SQL restatements of queries, as DuckDB runs them over the input tables.

Each ``<name>.sql`` file computes one result from the tables registered as
views under their own names (``point_lines``, ``run_specs``, ...). A file may
embed another as a subquery with ``{{other_name}}``. The test suite runs
these statements and compares them with the Spark jobs.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def load(name: str) -> str:
    """The SQL text of one statement, with embedded statements expanded."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda m: "(" + load(m.group(1)).strip().rstrip(";") + ")", text).strip()


def available() -> list[str]:
    """Names of all statements."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
