"""Reference SQL that specifies each query's expected result, in DuckDB's dialect.

Each statement is in the ``sql`` directory next to its query. Statements reference archive tables and each other by
name, and favor simplicity over speed. Tests validate the Spark plans against them. A comment line such as
``-- With previous_fact_sends as fact_sends.`` overrides a definition in a statement and all of its dependencies.
"""

import re
from collections.abc import Collection
from functools import cache
from pathlib import Path

_RELATION_REF_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_SUBSTITUTION_PATTERN = re.compile(r"^-- With (\w+) as (\w+)\.$", re.MULTILINE)


@cache
def definitions() -> dict[str, str]:
    """Return the raw text of every SQL definition, keyed by name."""
    return {
        path.stem: path.read_text("utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def build_standalone_sql(sql: str, given: Collection[str] = ()) -> str:
    """Prepend the dependencies of ``sql`` as CTEs, except for those ``given`` as existing tables."""
    ctes = {
        old: build_standalone_sql(definitions()[new], given)
        for new, old in _SUBSTITUTION_PATTERN.findall(sql)
    }

    def collect_dependencies(query: str) -> None:
        for name in _RELATION_REF_PATTERN.findall(query):
            if name in definitions() and name not in ctes and name not in given:
                definition = definitions()[name]
                if _SUBSTITUTION_PATTERN.search(definition):
                    definition = build_standalone_sql(definition, given)
                else:
                    collect_dependencies(definition)
                ctes[name] = definition

    collect_dependencies(sql)
    clauses = ",\n".join(
        f"{name} AS (\n{query})" for name, query in (ctes | {"result": sql}).items()
    )
    return f"WITH {clauses}\nSELECT * FROM result"


def get_statement(name: str) -> str:
    """Return the standalone SQL for the named query or relation."""
    return build_standalone_sql(definitions()[name])
