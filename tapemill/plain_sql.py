"""Reference DuckDB SQL for the queries, stored in each package's ``sql`` directory.

The statements are written for clarity rather than scale, and the tests compare the Spark jobs
against them. A statement can include another with an ``${other_name}`` placeholder.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether the query ``name`` has a reference SQL statement."""
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Load the SQL statement ``name``, recursively expanding its includes."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: statement(match[1]), sql)
