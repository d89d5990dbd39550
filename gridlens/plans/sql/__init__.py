"""Reference SQL of the reports, one ``<report>.sql`` file each, for DuckDB.

Each file states a report's result over the input tables registered as views under
their own names; the tests compare the Spark report with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Report name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for f in sorted(resources.files(__name__).iterdir(), key=lambda p: p.name):
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return out
