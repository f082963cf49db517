"""DuckDB SQL equivalents of the jobs under the default settings, written against the input tables.

Each file is named after the result it computes. A `-- uses: a, b` line lists the other files it reads as tables.
"""

import re
from importlib.resources import files


def list_statement_names() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load a SQL file and prepend its transitive dependencies as common table expressions (CTEs)."""
    ctes: dict[str, str] = {}

    def collect_ctes(cte_name: str) -> None:
        sql = files(__name__).joinpath(f"{cte_name}.sql").read_text()
        for dependency in re.findall(
            r"\w+", "".join(re.findall(r"^-- uses:(.*)", sql, re.MULTILINE))
        ):
            collect_ctes(dependency)
        ctes.setdefault(cte_name, sql)

    collect_ctes(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
