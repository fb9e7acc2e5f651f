"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file lives in a ``sql`` folder beside the code of the job
it describes and reads the stored tables as views under their table names.
The tests run them with DuckDB and compare the results with the jobs'.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """``{job name: SQL}`` for every reference query of the library."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(PACKAGE.glob("*/sql/*.sql"))}
