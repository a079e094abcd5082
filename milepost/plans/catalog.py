"""Look up plans and their expected-result SQL by name."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from milepost.plans import driving, feeds, fleet, ingest, monitor, places, roads, state

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (ingest, monitor, state, feeds, fleet, driving, places, roads)
_SQL_DIR = Path(__file__).parent / "sql"


def all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by function name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def plans_with_sql() -> list[str]:
    """Return the names of the plans that have an exact SQL equivalent."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_expected_sql(name: str) -> str:
    """Load a self-contained DuckDB query that computes a plan's result from the recorded tables."""
    return prepend_shared_ctes((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def prepend_shared_ctes(query: str) -> str:
    """Prepend the ``sql/shared`` files listed in a query's ``-- uses:`` line as CTEs.

    The first definition of a name takes precedence, so ``on_time/fixes, legs`` builds legs from
    the fixes that arrived on time.
    """
    definitions: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for line in re.findall(r"^-- uses: (.+)$", sql, flags=re.MULTILINE):
            for path in (
                _SQL_DIR / "shared" / f"{name}.sql" for name in line.split(", ")
            ):
                if path.stem not in definitions:
                    body = path.read_text(encoding="utf-8")
                    resolve_dependencies(body)
                    definitions[path.stem] = body

    resolve_dependencies(query)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in definitions.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query}\n)" if ctes else query
