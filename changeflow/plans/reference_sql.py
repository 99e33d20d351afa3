"""DuckDB SQL stating what some jobs return, kept beside the jobs as their test."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    """Every ``<job>.sql`` in this folder, keyed by job name."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
