"""Reference SQL for queries whose result plain SQL can state.

Each ``<name>.sql`` file computes, over the source tables registered as views
under their own names, what the job of the same name returns.  The tests run
these files in DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Map of job name to its reference SQL text."""
    out = {}
    for entry in sorted(resources.files(__name__).iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out
