"""Reference implementations of the queries, in plain DuckDB SQL over the input tables.

The statements live in the ``sql`` directory next to each query's code. They are written for
clarity rather than scale, and the tests validate the Spark jobs against them.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql"))


def load_definition(name: str) -> str:
    """Load the named SQL definition as a complete statement, including the common views."""
    for path in _PACKAGE_DIR.glob(f"*/sql/{name}.sql"):
        return with_common_views(path.read_text(encoding="utf-8"))
    raise KeyError(f"no SQL definition of {name}")


def with_common_views(statement: str) -> str:
    """Prepend ``common_views.sql`` so the statement can reference views such as ``requests``."""
    views = (_PACKAGE_DIR / "common_views.sql").read_text(encoding="utf-8")
    return f"{views}\nSELECT * FROM (\n{statement}\n)"
