"""Reference SQL for the jobs, kept as ``.sql`` files beside each job's code.

Each file states, in DuckDB SQL over the raw tables (views named ``users``, ``posts``,
``comments``, ``badges`` and ``position_reports``), what the job of the same name returns with
its default parameters. The tests run both and compare the results as multisets.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE_DIR = Path(__file__).resolve().parents[1]


def load_reference_sql() -> dict[str, str]:
    """Map of job name to its reference SQL text, from every module folder of the package."""
    return {p.stem: p.read_text() for p in sorted(PACKAGE_DIR.rglob("*.sql"))}
