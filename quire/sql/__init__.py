"""Reference SQL (DuckDB dialect) stating what some queries return, over the source tables as views.

Each file is named for the query whose result it states; tests run it in
DuckDB and compare with the Spark query.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to SQL text for every ``.sql`` file here."""
    out = {}
    for f in resources.files(__name__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return out
