"""Named queries and sync jobs over a folder of catalogue tables.

Many queries also have a plain-SQL statement of what they return (``sql/NAME.sql``),
written over the same tables as views.  The tests run each statement on DuckDB and
compare it with the Spark plan, which is shaped very differently (branch-first
aggregation, distributed numbering, streaming state).
"""

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def reference_sql(name: str) -> str:
    """Plain-SQL statement of what query ``name`` returns; ``{{other}}`` includes another statement."""
    text = resources.files("reelsync.plans").joinpath("sql", f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)), text)


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("reelsync.plans").joinpath("sql").iterdir()
                  if p.name.endswith(".sql"))
