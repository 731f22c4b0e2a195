"""What the queries return, stated a second time in plain DuckDB SQL, for tests to compare them with.

Each definition is a file in the ``sql`` folder beside the code it describes. ``$name`` stands for
another definition as a subquery. The source tables are expected under their own names.

The definitions find NaN by its text, because DuckDB can answer ``isnan`` from Parquet statistics,
which leave NaN out.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def expand_sql(text: str) -> str:
    """Put the definitions that ``text`` names with ``$`` in their places."""
    return re.sub(r"\$(\w+)", lambda found: f"(\n{get_sql_definition(found[1])})", text)


def get_sql_definition(name: str) -> str:
    """One self-contained SELECT statement."""
    for path in _PACKAGE_DIR.glob(f"*/sql/{name}.sql"):
        return expand_sql(path.read_text(encoding="utf-8"))
    raise KeyError(f"there is no SQL definition of {name}")


def list_definition_names() -> set[str]:
    """The names of all definitions, including those that only serve others."""
    return {path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql")}
