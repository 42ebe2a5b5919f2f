"""Reference SQL (DuckDB dialect) stating what several jobs return.

The queries read the source tables registered as views under their own names
(`season_batting`, `season_advanced`, `pay_records`, `season_floors`). They
take the direct route: join every matching line, then rank, which is simple to
check by eye but would not scale. Tests compare the Spark jobs with them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def shared_definitions() -> str:
    """The common CTE list (without the leading WITH)."""
    lines = [ln for ln in _read("source_lines").splitlines() if not ln.startswith("--")]
    return "\n".join(lines)


def with_shared(body: str) -> str:
    """A complete query: the shared CTEs followed by `body`."""
    return f"WITH {shared_definitions()}\n{body}"


def reference_query(name: str) -> str:
    """The reference SQL of one job, from `<name>.sql` beside this module."""
    return with_shared(_read(name))
