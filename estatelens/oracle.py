"""SQL statements of what some queries return, for checking them with DuckDB.

Each ``<query>.sql`` file beside a module's code states, over the raw landed
tables (registered as views under their own names), the rows the query of
that name returns.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE_DIR = Path(__file__).resolve().parent


def oracle_queries(root: Path | None = None) -> dict[str, str]:
    """Query name to SQL text for every ``.sql`` file under ``root``."""
    base = root or PACKAGE_DIR
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(base.rglob("*.sql"))}
