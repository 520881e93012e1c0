"""Helpers for SQL quoting and qualified table names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(value: str | None) -> str:
    """Format ``value`` as a SQL string literal, for DDL clauses that do not support parameters."""
    if value is None:
        return "NULL"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_key(name_cols: Sequence[str]) -> Column:
    """Build a key that identifies a table from its catalog, schema and table name columns.

    The key is case-insensitive but whitespace-sensitive. It is a struct, so a dot inside a name
    cannot cause a collision. If any part is null, the key is null and matches nothing.
    """
    catalog, schema, table = map(quoted, name_cols)
    return expr(
        f"CASE WHEN {catalog} IS NOT NULL AND {schema} IS NOT NULL AND {table} IS NOT NULL"
        f" THEN named_struct('catalog', lower({catalog}), 'schema', lower({schema}),"
        f" 'table', lower({table})) END"
    )


def qualified_table_name(name_cols: Sequence[str]) -> Column:
    """Return ``catalog.schema.table`` without normalization, or null if any part is null."""
    return expr(" || '.' || ".join(map(quoted, name_cols)))
