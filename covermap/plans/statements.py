"""DuckDB statements of what the jobs return, one ``.sql`` file per job in ``sql/``.

They run over views named after the landed tables and serve as independent checks of the
Spark jobs: the same rows, computed by a different engine from the written definition.
"""

from __future__ import annotations

from importlib import resources


def duckdb_statements() -> dict[str, str]:
    """Map of job name to its DuckDB SQL text."""
    folder = resources.files("covermap.plans") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out
