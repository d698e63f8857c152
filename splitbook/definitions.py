"""Reference SQL definitions of job outputs, in the DuckDB dialect.

Each definition is a `.sql` file next to its job, written for readability rather than scale. Jobs
never execute them; tests compare their results with the job output. A `-- uses: a, b` directive
declares dependencies. A `-- as of: <day>` directive filters out later receipts and plan versions
for the query and all its dependencies.
"""

import re
from functools import cache
from pathlib import Path

from splitbook.sources.schemas import DATE_COLUMN_BY_SHEET


def get_definition_sql(name: str) -> str:
    """Build a self-contained query over the raw sheets, which must exist as tables or views."""
    as_of_queries = {
        sheet: f"FROM main.{sheet} WHERE coalesce({date_col}::DATE <= DATE '{as_of}', true)"
        for as_of in re.findall(
            r"^-- as of: (.+)$", _load_statements()[name], re.MULTILINE
        )
        for sheet, date_col in DATE_COLUMN_BY_SHEET.items()
        if date_col != "form_timestamp"
    }
    statements = as_of_queries | {
        cte_name: _load_statements()[cte_name]
        for cte_name in _resolve_dependencies(name)
    }
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def has_definition(name: str) -> bool:
    """Return whether a SQL definition exists. Estimates and trained models cannot have one."""
    return name in _load_statements()


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies in topological order, followed by `name` itself."""
    directives = re.findall(r"^-- uses: (.+)$", _load_statements()[name], re.MULTILINE)
    deps = [
        dep
        for line in directives
        for direct_dep in line.split(", ")
        for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*deps, name]))


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
