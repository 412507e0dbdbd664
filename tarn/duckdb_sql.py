"""Reference DuckDB queries used to test job output.

The queries live in the `sql` directories next to the jobs and expect the input tables as views.
A `{{name}}` placeholder expands to the named query in parentheses.
"""

import re
from importlib.resources import files

SQL_FILES = {
    path.name.removesuffix(".sql"): path
    for package in ("tarn.plans", "tarn.streaming")
    for path in (files(package) / "sql").iterdir()
}


def load_sql(name: str) -> str:
    """Load `<name>.sql` and recursively expand its placeholders."""
    template = SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)
