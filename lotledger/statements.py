"""Reference SQL statements for verifying query results on small tables.

Each is a DuckDB query in the ``sql`` folder of the package it verifies. They favour obvious
correctness over scalability. ``{{package/name}}`` includes another statement as a subquery.
"""

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load the SQL statement ``package/name``, recursively expanding its includes."""
    package, stem = name.split("/")
    sql = (
        files("lotledger")
        .joinpath(package, "sql", f"{stem}.sql")
        .read_text(encoding="utf-8")
    )
    return re.sub(
        r"\{\{(\w+/\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )
