"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file here computes, over the input tables registered as
views under their own names, the same table as the job of that name.  The
tests run both and compare them.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return out
