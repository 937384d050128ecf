"""SQL for DuckDB stating what each job returns, one ``<job>.sql`` file per job.

Each file reads the tables as views named after them (``submissions``,
``comments``, ``releases``, ...). Tests run the file next to the job and
compare results.
"""

from __future__ import annotations

from importlib import resources


def expected_queries() -> dict[str, str]:
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
