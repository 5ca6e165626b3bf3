"""Reference SQL implementations of the queries, in the DuckDB dialect.

Each package stores them in its ``sql`` folder. They are written for clarity, not for scale, and
share no code with the Spark jobs, so the tests use them as an independent check.

A statement reads the input tables by name and can declare dependencies on other statements.
``-- uses: model.lines`` adds the CTE ``lines``. ``-- uses: model.typed_lines(feed)`` adds the CTE
``typed_lines_of_feed``, which is that statement with ``feed`` substituted for ``$input``.
"""

import re
from importlib import resources

_REFERENCE_PATTERN = re.compile(
    r"(?P<package>\w+)\.(?P<result>\w+)(?:\((?P<input>\w+)\))?"
)


def definition(reference: str) -> str:
    """Return self-contained SQL for ``<package>.<result>``, such as ``model.dim_store``."""
    ctes: dict[str, str] = {}
    final_cte = _add_cte(reference, ctes)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {final_cte}"


def _add_cte(reference: str, ctes: dict[str, str]) -> str:
    package, query_name, input_table = _REFERENCE_PATTERN.fullmatch(reference).groups()
    sql = (
        resources.files(f"tillstar.{package}") / "sql" / f"{query_name}.sql"
    ).read_text("utf-8")
    for dependency in " ".join(
        re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE)
    ).split():
        _add_cte(dependency, ctes)
    cte_name = f"{query_name}_of_{input_table}" if input_table else query_name
    ctes.setdefault(cte_name, sql.replace("$input", input_table or ""))
    return cte_name
