"""DuckDB SQL stating what some queries return, used to test them.

Each file is named after the result it computes and reads the landed tables
as views of the same names.  ``{{other}}`` placeholders are replaced by the SQL
of the query ``other``, so derived queries build on their inputs' SQL.
"""

from __future__ import annotations

import re
from importlib import resources


def names() -> list[str]:
    files = resources.files(__package__).iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql"))


def load(name: str) -> str:
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))

    def expand(match):
        return load(match.group(1))

    return re.sub(r"\{\{([a-z_0-9]+)\}\}", expand, body).strip()


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
