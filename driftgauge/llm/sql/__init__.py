"""DuckDB reference SQL for the exact corpus queries, run against the same tables."""

from importlib.resources import files


def get_query_sql(query_name: str) -> str:
    """Return the reference SQL for the named function in `queries`."""
    return files(__name__).joinpath(f"{query_name}.sql").read_text(encoding="utf-8")
