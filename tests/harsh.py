"""Derive adversarial test tables with extra nulls, edge-case values, a hot key and a heavily duplicated row."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ebbline.model import NON_NULLABLE_COLUMNS

_POLICY_REQUIRED_COLUMNS = set(NON_NULLABLE_COLUMNS)
_CATALOG_KEY_COLUMNS = {"table_catalog", "table_schema", "table_name", "column_name"}

# Per table: the non-nullable columns, and the key columns on which only exact duplicates may match.
NEVER_NULL = {
    "batch_log": {"log_id"},
    "batch_log_archv": {"log_id"},
    "batch_log_arrivals": {"log_id", "delivery_no"},
    "api_log": set(),
    "error_log": {"error_id"},
    "error_log_archv": {"error_id"},
    "fleet_policies": _POLICY_REQUIRED_COLUMNS,
    "policy_history": _POLICY_REQUIRED_COLUMNS | {"valid_from", "valid_to"},
    "policy_changes": {"change_seq", "committed_at", "op", "policy_id"},
    "policy_requests": {"request_id", "received_at"},
    "catalog_columns": _CATALOG_KEY_COLUMNS
    | {"table_type", "ordinal_position", "data_type"},
    "run_outcomes": {"outcome_id", "run_id", "policy_id", "state", "reported_at"},
    "events": {"event_id"},
    "orders": {"o_orderkey"},
}
IDENTITY_COLUMNS = {
    "policy_changes": {"change_seq"},
    "run_outcomes": {"outcome_id"},
    "catalog_columns": _CATALOG_KEY_COLUMNS,
}
KEYED_TABLES = {"fleet_policies", "policy_requests", "orders"}

SKEWED_KEY_COLUMNS = ("policy_id", "feed_id", "batch_id")
EDGE_CASE_VALUES = {
    "op": ["delete", "MERGE"],
    "state": ["failed", "PAUSED"],
    "table_type": ["view", "FOREIGN"],
    "column_name": ["Archived_At"],
    "sort_order": [7],
    "valid_to": [
        datetime(9999, 12, 31),
        datetime(2024, 7, 1),
        datetime(2024, 3, 10, 2, 30),
    ],
    "valid_from": [datetime(2024, 7, 1), datetime(2024, 12, 26)],
    "committed_at": [
        datetime(2024, 7, 1),
        datetime(2024, 12, 24),
        datetime(2024, 12, 26),
    ],
    "changed_at": [datetime(2024, 10, 2, 12), datetime(2024, 10, 2, 12, 0, 0, 500_000)],
}


def write_adversarial_tables(source_dir: Path, target_dir: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    for name in ("site_policies", "hook_policies", "lookup_policies"):
        pq.write_table(
            pq.read_table(source_dir / f"{name}.parquet"),
            target_dir / f"{name}.parquet",
        )
    for name, non_nullable in NEVER_NULL.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        for row in rows:
            for column in row:
                if (
                    column in SKEWED_KEY_COLUMNS
                    and name not in KEYED_TABLES
                    and rng.random() < 0.33
                ):
                    row[column] = 1000
                elif column in EDGE_CASE_VALUES and rng.random() < 0.03:
                    row[column] = rng.choice(EDGE_CASE_VALUES[column])
                elif column not in non_nullable and rng.random() < 0.04:
                    row[column] = None
        if name in IDENTITY_COLUMNS:
            rows = list(
                {
                    tuple(row[column] for column in IDENTITY_COLUMNS[name]): row
                    for row in rows
                }.values()
            )
        if name not in KEYED_TABLES:
            rows += rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * (
                len(rows) // 2
            )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
