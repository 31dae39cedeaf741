"""DuckDB SQL reference implementations that the tests compare job output against.

Each file contains one SELECT over views named after the input tables, written for clarity rather than
scale. ``$name`` expands to the statement in ``name.sql``. ``$name(x)`` expands to the expression in
``name.sql`` with ``x`` substituted for ``@``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\$([a-z_]+)(?:\(([\w.]+)\))?")


def load_statement(name: str, argument: str | None = None) -> str:
    """Load ``<name>.sql``, substitute ``argument`` for ``@`` if given, and expand all includes."""
    template = (
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()
    )
    return expand_includes(template.replace("@", argument) if argument else template)


def expand_includes(sql: str) -> str:
    """Recursively inline the statements and expressions that ``sql`` includes."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"({load_statement(*match.groups())})", sql
    )
