"""Plain DuckDB reference queries used to test some of the corpus queries."""

from importlib.resources import files


def load_sql(name: str) -> str:
    """Load the statement in `sql/<name>.sql`, which expects the corpus tables as views."""
    return (files("tarn.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
