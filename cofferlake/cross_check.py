"""DuckDB reference queries over the raw tables, used to cross-check the Spark results.

Each query has its own file in the `sql` directory next to the code it validates. The queries
favour clarity over scalability, share no code with Spark, and use the Spark queries' default
arguments. Two header comments declare dependencies between files::

    -- uses: stg_account, stg_product       upstream queries that this query reads
    -- with: stg_account=incremental_merge  overrides a query or raw table in all dependencies
"""

from graphlib import TopologicalSorter
from pathlib import Path


def build_sql_statement(name: str) -> str:
    """Build a self-contained SQL statement for the named query, with its dependencies inlined as CTEs."""
    sql_files = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
    overrides = dict(
        pair.split("=")
        for pair in _parse_header_list(
            sql_files[name].read_text(encoding="utf-8"), "with"
        )
    )
    sql_by_name: dict[str, str] = {}
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        cte_name = pending.pop()
        sql_by_name[cte_name] = sql_files[cte_name].read_text(encoding="utf-8")
        dependencies[cte_name] = [
            dep
            for dep in _parse_header_list(sql_by_name[cte_name], "uses")
            if dep not in overrides
        ]
        pending += [dep for dep in dependencies[cte_name] if dep not in sql_by_name]
    # Define all overrides before shadowing any name, so each override still reads the original raw tables.
    ctes = [
        f"{cte_name}_stand_in AS (\n{build_sql_statement(replacement)})"
        for cte_name, replacement in overrides.items()
    ]
    ctes += [f"{cte_name} AS (FROM {cte_name}_stand_in)" for cte_name in overrides]
    ctes += [
        f"{cte_name} AS (\n{sql_by_name[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _parse_header_list(sql: str, keyword: str) -> list[str]:
    prefix = f"-- {keyword}: "
    lines = [
        line.removeprefix(prefix)
        for line in sql.splitlines()
        if line.startswith(prefix)
    ]
    return [entry for line in lines for entry in line.split(", ")]
