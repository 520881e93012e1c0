"""Shared test data and comparison helpers."""

import json
import re
from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ebbline.model import POLICY_SCHEMA, get_policy_defaults
from ebbline.sources.datasets import create_local_df
from ebbline.sources.disposal import SUPERSEDED_FOLDER
from ebbline.sources.tables import Table

at = datetime.fromisoformat

NOW = at("2024-12-31 12:00:00")
FINISHED_FILTER = "stage = 2 AND status = 'Processed'"

# The cutoffs for 90 and 365 days are 2024-10-02 12:00 and 2024-01-01 12:00.
STEP_SCHEMA = "id bigint, changed_at timestamp_ntz, stage int, status string"
STEPS = [
    (1, at("2024-12-30 12:00:00"), 2, "Processed"),
    (2, at("2024-10-02 12:00:00"), 2, "Processed"),
    (3, at("2024-10-02 11:59:59"), 2, "Processed"),
    (4, at("2024-01-01 12:00:00"), 2, "Processed"),
    (5, at("2024-01-01 11:59:59"), 2, "Processed"),
    (6, at("2023-06-01 00:00:00"), 1, "Pending"),
    (7, None, 2, "Processed"),
    (8, at("2024-06-01 00:00:00"), 2, None),
    (9, at("2024-06-01 00:00:00"), 2, "processed"),
    (10, at("2024-12-30 12:00:00"), 1, "Failed"),
]
ALL_STEP_IDS = list(range(1, 11))

AGE_RULES = {
    "ARCHV_DTL": {"ARCHV_IN_DAYS": 90, "DATE_FILTER": "changed_at"},
    "PURGE_DTL": {"PURGE_IN_DAYS": 365, "DATE_FILTER": "changed_at"},
}


class Stop(BaseException):
    """Simulates a killed process. Extends ``BaseException`` so that ``except Exception`` cannot catch it."""


def frame(spark: SparkSession, schema: str, rows) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    return create_local_df(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def steps(spark: SparkSession) -> DataFrame:
    return frame(spark, STEP_SCHEMA, STEPS).coalesce(2)


def policy_row(
    policy_id: int, table: str, rules: dict | None = AGE_RULES, **overrides
) -> dict:
    """Build an active policy row with every section of ``rules`` enabled."""
    return get_policy_defaults(at("2024-01-01")) | {
        "policy_id": policy_id,
        "sort_order": 10 * policy_id,
        "source_catalog": "MAIN",
        "source_schema": "DBO",
        "source_table": table,
        "archive_enabled": "ARCHV_DTL" in (rules or {}),
        "purge_enabled": "PURGE_DTL" in (rules or {}),
        "rules_json": None if rules is None else json.dumps(rules),
        **overrides,
    }


def policy_frame(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_local_df(spark, rows, POLICY_SCHEMA).coalesce(1)


def ids(rows: DataFrame | Table, column: str = "id") -> list:
    rows = rows.read() if isinstance(rows, Table) else rows
    return sorted(row[0] for row in rows.select(column).collect())


def to_multiset(rows: DataFrame | pa.Table | list) -> Counter:
    """Convert rows to a multiset of tuples, rounding floats to nine digits for comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(tuple(map(_to_comparable, row)) for row in rows)


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{round(value, 9):.9g}")
    return repr(value) if isinstance(value, (list, dict)) else value


def to_local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def data_files(table: Table) -> set[str]:
    """Return the table's data file paths relative to its directory, excluding superseded files."""
    table_dir = to_local_path(table.location)
    return {
        str(path.relative_to(table_dir))
        for path in table_dir.rglob("part-*")
        if SUPERSEDED_FOLDER not in path.parts
    }


def physical_plan(rows: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        rows.explain()
    return output.getvalue()


def shuffles(rows: DataFrame) -> int:
    return len(re.findall(r"\bExchange\b", physical_plan(rows)))


def connect_duckdb(directory: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet file in ``directory``."""
    connection = duckdb.connect()
    for path in directory.glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(actual: pa.Table, directory: Path, sql: str) -> None:
    expected = connect_duckdb(directory).sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)
