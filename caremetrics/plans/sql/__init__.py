"""DuckDB SQL stating what some queries return, used to test the Spark jobs.

Each `<query>.sql` file here is written independently of the DataFrame code (correlated
subqueries where the jobs use joins and aggregates) over the raw tables registered as views
under their own names, for the default parameters of the job.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for every .sql file in this folder."""
    out = {}
    for entry in sorted(resources.files(__name__).iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
