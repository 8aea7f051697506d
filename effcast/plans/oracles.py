"""Reference SQL for the jobs, kept beside them as ``<job>.sql`` files.

Each file states what a job returns in plain SQL over the dataset's tables
(DuckDB dialect), and serves as an independent check of the Spark job.  A
line ``{{name}}`` is replaced by the text of ``name.sql``, so shared
building blocks such as the enriched usage rows are written once.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def load_sql(name: str, folder: Path = HERE) -> str:
    """The SQL of ``name.sql`` in ``folder``, includes resolved there or here."""
    text = (Path(folder) / f"{name}.sql").read_text()

    def include(m):
        part = m.group(1)
        where = Path(folder) if (Path(folder) / f"{part}.sql").exists() else HERE
        return load_sql(part, where)

    return _INCLUDE.sub(include, text)


def available(folder: Path = HERE) -> list[str]:
    return sorted(p.stem for p in folder.glob("*.sql") if not p.stem.startswith("_"))
