"""Plain SQL statements of what each report returns, one ``.sql`` file per report.

They are written in DuckDB's dialect over the tables registered as views under
their own names, and in union form (one SELECT per seat and per rule), so they
state the result independently of the DataFrame plans, which classify and seat
each call in a single pass.  The test suite compares every plan with its
statement.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the reports that have a SQL statement."""
    folder = resources.files("crewscore.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    """The SQL statement for report ``name``."""
    return resources.files("crewscore.plans").joinpath("sql", f"{name}.sql").read_text()
