"""Reference implementations of the exact plans, written in DuckDB SQL over the landing tables.

The queries favour clarity and correctness over performance, and share no code with the plans.
"""

from importlib.resources import files


def _read(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text("utf-8")


def prepend_shared_definitions(query: str) -> str:
    """Prefix a query with the definitions shared by all statements."""
    return f"{_read('definitions')}SELECT * FROM (\n{query})"


def load_statement(name: str) -> str:
    """Load the complete SQL statement for the named plan."""
    return prepend_shared_definitions(_read(name))
