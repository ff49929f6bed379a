"""Reference DuckDB SQL for the relational jobs, written against views named after the capture tables.

Each file is a plain single-node query for one job's expected result, used to document and validate that job.
"""

from importlib.resources import files


def statement(name: str) -> str:
    """Return the query in ``<name>.sql``, prefixed with the shared definitions."""
    shared_sql, query_sql = (
        files(__name__).joinpath(f"{stem}.sql").read_text()
        for stem in ("shared_definitions", name)
    )
    return f"{shared_sql}SELECT * FROM (\n{query_sql})"
