"""DuckDB reference queries over the same tables as the plans, used by the tests to verify plan results.

Each file is named after the plan it mirrors. A `{{name}}` placeholder expands to the query in `parts/name.sql`.
"""

import re
from importlib.resources import files


def get_statement(plan_name: str) -> str:
    """Return a plan's SQL statement with its fragments expanded."""
    return expand_fragments((files(__name__) / f"{plan_name}.sql").read_text("utf-8"))


def get_statements() -> dict[str, str]:
    """Return all SQL statements, keyed by plan name."""
    plan_names = (
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )
    return {plan_name: get_statement(plan_name) for plan_name in plan_names}


def expand_fragments(sql: str) -> str:
    """Recursively replace each `{{name}}` placeholder with its shared SQL fragment."""
    parts_dir = files(__name__) / "parts"
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: expand_fragments(
            (parts_dir / f"{match[1]}.sql").read_text("utf-8")
        ),
        sql,
    )
