"""Scratch storage for intermediate results, accessible to all executors."""

import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="ebbline-")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under the shared folder that ``spark.checkpoint.dir`` names.

    Only a session that runs on one machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        root = f"file:{_get_local_temp_folder()}"
    return f"{root.rstrip('/')}/{prefix}-{uuid4().hex}"


def pin(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet in a new folder, by default in scratch storage, and read it back.

    The result has no lineage, survives executor loss, is unaffected by later changes to its inputs, and
    has size statistics that Spark can use to choose a join strategy.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark, "pinned")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
