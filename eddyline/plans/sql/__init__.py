"""Reference SQL for the jobs, one ``<job name>.sql`` file per job.

Each file states, in DuckDB SQL over the raw tables registered as views under
their own names, what the job of the same name returns.  The test suite runs
both and compares the rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
