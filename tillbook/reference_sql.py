"""Reference SQL of the queries, for checking them against an independent engine.

Each ``<query>.sql`` file beside the operator code states, in plain SQL over
the four input tables (registered as views under their own names), what that
query returns. ``${as_of}`` stands for the report date, and the name of a file in
``sql_parts`` for the table expressions in it, which several queries begin with.
"""

from __future__ import annotations

import datetime as dt
import os
from string import Template

from tillbook.config import DEFAULT_CONFIG

_FOLDERS = [os.path.join(os.path.dirname(__file__), sub) for sub in ("operators", "plans", "sources")]
_PARTS = os.path.join(os.path.dirname(__file__), "sql_parts")


def names() -> list[str]:
    """Every query that has a reference SQL file."""
    found = []
    for folder in _FOLDERS:
        found += [f[:-4] for f in os.listdir(folder) if f.endswith(".sql")]
    return sorted(found)


def _read(folder: str, name: str) -> str:
    with open(os.path.join(folder, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def load(name: str, as_of: dt.date = DEFAULT_CONFIG.as_of) -> str:
    """The reference SQL of ``name`` for ``as_of``."""
    parts = {f[:-4]: _read(_PARTS, f[:-4]).rstrip() for f in os.listdir(_PARTS)}
    for folder in _FOLDERS:
        if os.path.exists(os.path.join(folder, f"{name}.sql")):
            whole = Template(_read(folder, name)).safe_substitute(parts)
            return Template(whole).substitute(as_of=as_of.isoformat())
    raise KeyError(name)
