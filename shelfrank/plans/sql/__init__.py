"""DuckDB SQL reference implementations that specify and cross-check the query results.

Each file contains one ``SELECT`` over the input tables and is named after what it computes. It can
reference another file's result as a table.
"""

import re
from importlib.resources import files

SELECT_STATEMENTS = {
    file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
    for file in files(__name__).iterdir()
    if file.name.endswith(".sql")
}


def build_statement(name: str) -> str:
    """Build a complete statement for the named ``SELECT``, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{SELECT_STATEMENTS[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    sources = re.findall(r"\b(?:FROM|JOIN) (\w+)", SELECT_STATEMENTS[name])
    return [
        dep
        for source in sources
        if source in SELECT_STATEMENTS
        for dep in _resolve_dependencies(source)
    ] + [name]
