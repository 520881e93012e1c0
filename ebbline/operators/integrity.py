"""Column defaults and constraint checks for file-based tables, which have little built-in enforcement.

The checks work on any table. All except the key checks run in a single scan without a shuffle.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from ebbline.functions.clock import timestamp_ntz_lit
from ebbline.functions.json_text import is_json_container
from ebbline.functions.names import quoted
from ebbline.operators.skew import lookup_join


def fill_defaults(
    df: DataFrame, schema: StructType, defaults: Mapping[str, object]
) -> DataFrame:
    """Add the columns of ``schema`` missing from ``df``, set to their default or else null.

    As in a SQL ``INSERT``, nulls in existing columns are preserved.
    """
    existing_columns = {name.lower() for name in df.columns}
    missing_columns = {}
    for field in schema.fields:
        if field.name.lower() not in existing_columns:
            default = defaults.get(field.name)
            value = (
                timestamp_ntz_lit(default)
                if isinstance(default, datetime)
                else lit(default)
            )
            missing_columns[field.name] = value.cast(field.dataType)
    return df.withColumns(missing_columns)


def count_non_null(columns: Sequence[str]) -> Column:
    """Count how many of the columns are non-null in each row."""
    return expr(" + ".join(f"int({quoted(name)} IS NOT NULL)" for name in columns))


def has_null(columns: Sequence[str]) -> Column:
    """Return whether any of the columns is null."""
    return count_non_null(columns) < len(columns)


def is_partially_null(columns: Sequence[str]) -> Column:
    """Return whether some, but not all, of the columns are null."""
    return ~count_non_null(columns).isin(0, len(columns))


def is_too_long(max_lengths: Mapping[str, int]) -> Column:
    """Return whether any column exceeds its maximum length in code points; never null."""
    conditions = (
        f"length({quoted(name)}) > {limit}" for name, limit in max_lengths.items()
    )
    return expr(f"({' OR '.join(conditions)}) IS TRUE")


def is_invalid_json(column: str) -> Column:
    """Return whether the column holds text that is not exactly one JSON object or array; never null."""
    text = col(quoted(column))
    return text.isNotNull() & ~is_json_container(text)


def find_column_violations(
    df: DataFrame,
    passthrough_columns: Sequence[str],
    required_columns: Sequence[str],
    max_lengths: Mapping[str, int],
) -> DataFrame:
    """Return one row per not-null or maximum-length violation, with ``passthrough_columns``."""
    column_checks = []
    for name in dict.fromkeys([*required_columns, *max_lengths]):
        violations = (
            [when(has_null([name]), "NULL_VALUE")] if name in required_columns else []
        )
        length = lit(None).cast("int")
        if name in max_lengths:
            length = F.length(quoted(name))
            violations.append(when(length > max_lengths[name], "TOO_LONG"))
        column_checks.append(
            struct(
                lit(name).alias("column_name"),
                coalesce(*violations).alias("violation"),
                length.alias("actual_length"),
            )
        )
    return df.select(*passthrough_columns, inline(array(*column_checks))).filter(
        "violation IS NOT NULL"
    )


def find_partially_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows in which only some of ``columns`` are populated, with their non-null count."""
    invalid_df = df.filter(is_partially_null(columns))
    return invalid_df.withColumn("filled_columns", count_non_null(columns))


def find_invalid_json_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows whose ``column`` is neither null nor a JSON object or array."""
    return df.filter(is_invalid_json(column))


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the duplicated values of a single or composite key, with the row count in ``copies``."""
    return (
        df.groupBy(*map(quoted, key_columns))
        .agg(count("*").alias("copies"))
        .filter("copies > 1")
    )


def find_unique_key_conflicts(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    passthrough_columns: Sequence[str],
    unique_keys: Mapping[str, Column],
) -> DataFrame:
    """Return one row per incoming row and named unique key that it violates.

    ``incoming_rows`` and ``stored_rows`` count the incoming and existing rows with that key value.
    Comparisons are null-safe. Values are aggregated before being joined back, so the cost of a
    heavily duplicated value is linear rather than quadratic.
    """

    def find_conflicts(key_name: str, key_expr: Column) -> DataFrame:
        keyed_df = incoming_df.select(*passthrough_columns, key_expr.alias("_value"))
        duplicate_counts = (
            keyed_df.select("_value", lit(True).alias("_incoming"))
            .union(existing_df.select(key_expr, lit(False)))
            .groupBy("_value")
            .agg(
                expr("count_if(_incoming) AS incoming_rows"),
                expr("count_if(NOT _incoming) AS stored_rows"),
            )
            .filter("incoming_rows > 0 AND incoming_rows + stored_rows > 1")
        )
        return lookup_join(
            keyed_df, duplicate_counts, ["_value"], "inner", nulls_match=True
        ).select(
            *passthrough_columns,
            lit(key_name).alias("key_name"),
            "incoming_rows",
            "stored_rows",
        )

    return reduce(
        DataFrame.union,
        (
            find_conflicts(key_name, key_expr)
            for key_name, key_expr in unique_keys.items()
        ),
    )
