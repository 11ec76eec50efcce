"""Reference implementations of some corpus jobs in plain DuckDB SQL, used by the tests to verify job results."""

from __future__ import annotations

from pathlib import Path


def plain_sql(name: str) -> str:
    """Load a job's reference SQL, which queries views of the corpus tables."""
    return (Path(__file__).parent / f"{name}.sql").read_text(encoding="utf-8")
