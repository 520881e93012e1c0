"""Expose Spark catalog column metadata as a DataFrame for audits that expect an ``information_schema``."""

from collections.abc import Iterable
from functools import partial
from itertools import chain

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from ebbline.model import CATALOG_SCHEMA
from ebbline.parallel import run_in_parallel_batches
from ebbline.sources.datasets import create_paged_df
from ebbline.sources.tables import Table
from ebbline.sources.warehouse import Warehouse


def catalog_columns(
    warehouse: Warehouse, namespaces: Iterable[tuple[str, str]]
) -> DataFrame:
    """Return one row per column of each table and view in ``namespaces``, skipping unknown namespaces.

    No table data is read, and only one page of rows is held in memory at a time.
    """
    tasks = (
        partial(_build_column_rows, namespace, table)
        for namespace in filter(warehouse.knows, namespaces)
        for table in warehouse.tables(namespace)
    )
    rows = chain.from_iterable(run_in_parallel_batches(warehouse.spark, tasks))
    return create_paged_df(warehouse.spark, rows, CATALOG_SCHEMA)


def _build_column_rows(namespace: tuple[str, str], table: Table) -> list[dict]:
    try:
        columns = table.read().dtypes
    except AnalysisException:
        # A view over a dropped table is still listed but cannot be resolved, so treat it as missing.
        return []
    return [
        {
            "table_catalog": namespace[0],
            "table_schema": namespace[1],
            "table_name": table.name,
            "table_type": "VIEW" if table.is_view else "BASE TABLE",
            "column_name": name,
            "ordinal_position": position,
            "data_type": data_type,
        }
        for position, (name, data_type) in enumerate(columns, 1)
    ]
