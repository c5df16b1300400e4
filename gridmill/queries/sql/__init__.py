"""DuckDB SQL reference implementations of selected queries, used to cross-check their results.

Each file is a single ``SELECT`` over the input tables and other files, which it references by name like tables.
"""

import re
from importlib.resources import files

from gridmill.functions.text import SPACE

# The full repair has no SQL file: each pass reads the previous pass's output in place of ``clean_cells``.
REPAIR_PASSES = (
    "split_titles_after_blank_run",
    "split_embedded_titles",
    "split_numeric_suffix",
    "drop_duplicate_columns",
    "merge_wrapped_rows",
)

# Named pipelines that run other SQL files before or after the repair passes.
CHAINS = {
    "repair_tables": (*REPAIR_PASSES, "promote_header"),
    "repaired_tables": (*REPAIR_PASSES, "labelled_grids"),
    "repair_misread_tables": ("respelled_rows", *REPAIR_PASSES, "promote_header"),
}

_AMOUNT_PATTERN = (
    r"(?:[$£€] ?)?(?:[0-9]{1,18}|[0-9]{1,3}(?:,[0-9]{3}){1,5})(?:\.[0-9]{1,4})?"
)

# ``{NAME}`` macros for SQL files: ``cell`` cleaning, amount parsing, full Unicode lowercasing and a whitespace regex.
SQL_MACROS = {
    "CLEAN": (
        "regexp_replace(replace(replace(replace(cell, chr(10) || '_ _', ''), chr(10) || '_', ''), chr(10), ' '), "
        f"'^{SPACE}+|{SPACE}+$', '', 'g')"
    ),
    "AMOUNT": (
        rf"if(regexp_full_match(cell, '[-−]?{_AMOUNT_PATTERN}|\({_AMOUNT_PATTERN}\)'), "
        "regexp_replace(regexp_replace(cell, '^[(−]', '-'), '[^-0-9.]', '', 'g'), NULL)::DECIMAL(22, 4)"
    ),
    "LOWER": (
        "lower(regexp_replace(replace(cell, 'İ', 'i' || chr(775)), "
        r"'([\p{Lu}\p{Ll}])Σ([^\p{Lu}\p{Ll}]|$)', '\1ς\2', 'g'))"
    ),
    "SPACE": SPACE,
}


def has_statement(name: str) -> bool:
    """Return whether a chain or SQL file with this name exists."""
    return name in CHAINS or (files(__name__) / f"{name}.sql").is_file()


def build_statement(name: str, clean_cells_sql: str | None = None) -> str:
    """Build a self-contained SQL statement, with its dependencies as common table expressions.

    ``clean_cells_sql`` overrides the ``clean_cells`` statement.
    """
    ctes = {"clean_cells": clean_cells_sql} if clean_cells_sql else {}

    def add_cte(cte_name: str) -> None:
        if cte_name in CHAINS:
            ctes[cte_name] = _chain_statements(CHAINS[cte_name])
            return
        sql = (files(__name__) / f"{cte_name}.sql").read_text(encoding="utf-8")
        sql = re.sub(r"{([A-Z]{3,})}", lambda match: SQL_MACROS[match[1]], sql)
        for dependency in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if dependency not in ctes and has_statement(dependency):
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}\n"


def _chain_statements(names: tuple[str, ...]) -> str:
    sql = None
    for name in names:
        sql = build_statement(name, sql)
    return sql
