"""DuckDB SQL stating what some jobs return, one ``sql/<job name>.sql`` file per job.

Each statement reads the input folder's tables registered as views under their own names
(``po_extract``, ``po_order``, ...). The tests run them next to the Spark jobs and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def load() -> dict[str, str]:
    """Job name to its reference SQL."""
    return {p.stem: p.read_text() for p in sorted(SQL_FOLDER.glob("*.sql"))}


REFERENCE_SQL: dict[str, str] = load()
