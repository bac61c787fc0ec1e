"""Reference implementations of the predefined queries in DuckDB SQL.

``sql/<module>/<query>.sql`` defines a query from that module. A definition references source tables and other
definitions by name, and ``${name}`` expands to a column list from ``sql/columns``. The definitions specify
the expected results, and the tests validate the Spark implementations against them.
"""

import re
from functools import cache
from importlib import resources


def names() -> list[str]:
    return sorted(_load_sql_files(column_lists=False))


def statement(name: str) -> str:
    """Build a self-contained SQL statement for a definition, with its dependencies as preceding CTEs."""
    sql_by_name = _load_sql_files(column_lists=False)
    columns_by_name = _load_sql_files(column_lists=True)
    ctes = (
        f"{cte_name} AS (\n{sql_by_name[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name, sql_by_name))
    )
    sql = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    return re.sub(r"\$\{(\w+)\}", lambda match: columns_by_name[match[1]].strip(), sql)


def _resolve_dependencies(name: str, sql_by_name: dict[str, str]) -> list[str]:
    referenced_tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_by_name[name])
    return [
        dep
        for table in referenced_tables
        if table in sql_by_name
        for dep in _resolve_dependencies(table, sql_by_name)
    ] + [name]


@cache
def _load_sql_files(column_lists: bool) -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for folder in resources.files(__package__).joinpath("sql").iterdir()
        if (folder.name == "columns") == column_lists
        for file in folder.iterdir()
    }
