"""Reference SQL that defines the expected output of jobs.

Each job with an exact result has a `.sql` file of the same name in its package. The queries run on
DuckDB against the source tables and are written for clarity rather than scale. They document the
jobs, and the tests compare each job's output with its query. A query may use the CTEs defined in
`shared_terms.sql`, and may select from another file by naming it in braces.
"""

import re
from importlib.resources import files


def load_definition(name: str) -> str:
    """Return the complete SQL statement for a name such as `marts/top_products`."""
    return with_shared_ctes(f"SELECT * FROM {_load_subquery(name)}")


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to a SELECT statement."""
    return _text("shared_terms") + query


def _load_subquery(name: str) -> str:
    body = re.sub(r"\{(\w+/\w+)\}", lambda match: _load_subquery(match[1]), _text(name))
    return f"(\n{body})"


def _text(name: str) -> str:
    return files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
