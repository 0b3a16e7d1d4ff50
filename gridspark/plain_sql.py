"""Plain SQL reference implementations of the queries.

Each package's `sql` directory defines its queries' expected results in straightforward DuckDB SQL,
with no regard for scale. The tests compare the Spark output against these statements. They
reference input tables by name, and `${name}` expands to the contents of `name.sql`.
"""

import re
from functools import cache
from importlib.resources import files


def has_plain_sql(name: str) -> bool:
    """Return whether the named statement exists. Approximate queries and ML models have none."""
    return name in _load_statements()


def load_plain_sql(name: str) -> str:
    """Load the named SQL statement and expand the fragments it references."""
    return expand_fragments(_load_statements()[name])


def expand_fragments(sql: str) -> str:
    """Replace each `${name}` placeholder with the named SQL statement."""
    return re.sub(r"\$\{(\w+)\}", lambda match: load_plain_sql(match[1]), sql)


@cache
def _load_statements() -> dict[str, str]:
    sql_dirs = (package / "sql" for package in files(__package__).iterdir())
    return {
        sql_file.name.removesuffix(".sql"): sql_file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for sql_file in sql_dir.iterdir()
    }
