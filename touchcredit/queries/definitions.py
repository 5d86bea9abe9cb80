"""Reference definitions of the queries in DuckDB SQL, over views named after the input tables.

The files in ``sql/`` use naive pairwise and row-by-row logic, so they serve as an independent
check on the Spark jobs. A file references another by its name in double braces. In
``{{with_ratios of channel_report}}``, the second name is substituted for ``$source`` in the first
file.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"
_REFERENCE_PATTERN = re.compile(r"\{\{([\w ]+)\}\}")


def load_definition(name: str) -> str:
    """Load a SQL definition with all references expanded."""
    return expand_references(_read_sql(name))


def has_definition(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def expand_references(sql: str) -> str:
    """Prepend a statement's direct and transitive references as CTEs."""
    ctes: dict[str, str] = {}

    def resolve_reference(match: re.Match) -> str:
        alias = match[1].replace(" ", "_")
        if alias not in ctes:
            ctes[alias] = _REFERENCE_PATTERN.sub(resolve_reference, _read_sql(match[1]))
        return alias

    body = _REFERENCE_PATTERN.sub(resolve_reference, sql)
    if not ctes:
        return body
    cte_sql = ",\n".join(f"{alias} AS (\n{query})" for alias, query in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{body}\n)"


def _read_sql(reference: str) -> str:
    name, _, source = reference.partition(" of ")
    return (
        (_SQL_DIR / f"{name}.sql")
        .read_text(encoding="utf-8")
        .replace("$source", source)
    )
