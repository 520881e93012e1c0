"""Read Parquet datasets in batch or streaming mode, and create DataFrames from Python rows."""

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbline.parallel import run_in_parallel
from ebbline.sources.files import HadoopFileSystem
from ebbline.sources.scratch import scratch_path

FILES_PER_BATCH = 1000
ROWS_PER_PAGE = 10_000


def dataset_path(folder: str, name: str) -> str:
    """Return the path of the named dataset's file or folder."""
    return f"{folder}/{name}.parquet"


def read_dataset(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet dataset ``name`` from ``folder``."""
    return spark.read.parquet(dataset_path(folder, name))


def read_datasets(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several datasets, inferring their schemas in parallel."""
    return run_in_parallel(
        spark, [partial(read_dataset, spark, folder, name) for name in names]
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read existing and newly arriving Parquet files at ``path`` as a stream."""
    if HadoopFileSystem(spark).is_file(path):
        # Spark can only stream from a single file if the path is a glob pattern.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it needs no Python worker.

    Columns missing from a row are set to null.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def create_paged_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Any number of rows that Python produces, stored in the shared folder a page at a time."""
    path = scratch_path(spark, "pages")
    row_iter = iter(rows)
    is_last_page = False
    while not is_last_page:
        page = list(islice(row_iter, ROWS_PER_PAGE))
        create_local_df(spark, page, schema).coalesce(1).write.mode("append").parquet(
            path
        )
        is_last_page = len(page) < ROWS_PER_PAGE
    return spark.read.schema(schema).parquet(path)


def count_rows_per_df(dfs: Sequence[DataFrame]) -> list[int]:
    """Return the row count of each DataFrame using a single query."""
    tagged_dfs = [df.select(lit(index).alias("frame")) for index, df in enumerate(dfs)]
    counts = (
        dict(reduce(DataFrame.union, tagged_dfs).groupBy("frame").count().collect())
        if dfs
        else {}
    )
    return [counts.get(index, 0) for index in range(len(dfs))]
