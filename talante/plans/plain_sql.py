"""Load the reference DuckDB SQL that defines each query's expected result.

The SQL is stored next to the query as `<function name>.sql`. It shares no code with the Spark jobs,
not even the hash function, so it serves as an independent test oracle. A `-- include: name` line
expands to the common table expressions in `shared_sql/name.sql`.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).with_name("shared_sql")
_INCLUDE_PATTERN = re.compile(r"^-- include: (\w+)$", re.MULTILINE)


def load_query_sql(query: Callable) -> str | None:
    """Return a query function's reference SQL, or None if it has no exact SQL equivalent."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return expand_includes(path.read_text(encoding="utf-8")) if path.exists() else None


def expand_includes(sql: str) -> str:
    """Recursively replace the include directives in `sql` with the shared SQL they reference."""
    return _INCLUDE_PATTERN.sub(
        lambda match: expand_includes(
            (_SHARED_SQL_DIR / f"{match[1]}.sql").read_text(encoding="utf-8")
        ),
        sql,
    )
