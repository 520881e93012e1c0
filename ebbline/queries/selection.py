"""Preview the rows a rule matches without modifying any table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ebbline.operators import tiering
from ebbline.operators.rules import Policy, Rule
from ebbline.queries.common import ARCHIVE_DAYS, AS_OF, FINISHED_FILTER
from ebbline.sources.datasets import read_dataset

ORDERS_AS_OF = datetime(2001, 8, 2)
ORDER_RULES = """{"ARCHV_DTL": {
    "ARCHV_IN_DAYS": 90,
    "DATE_FILTER": "o_orderdate",
    "COLUMN_FILTER": "o_orderstatus = 'F' OR o_orderpriority = '5-LOW'"}}"""


def select_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select errors resolved over 90 days ago. Dates compare as midnight; the cutoff is not truncated."""
    errors_df = read_dataset(spark, data_dir, "error_log")
    return tiering.select(errors_df, Rule(ARCHIVE_DAYS, "resolved_on"), AS_OF)


def select_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select finished batch log rows regardless of age, including those with a null date."""
    return tiering.select(
        read_dataset(spark, data_dir, "batch_log"), Rule(filter=FINISHED_FILTER), AS_OF
    )


def select_by_age_and_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select fulfilled or low-priority orders older than 90 days, using a JSON rule document."""
    rule = Policy.from_document(spark, ORDER_RULES, archive=True).archive
    return tiering.select(
        read_dataset(spark, data_dir, "orders"), rule, ORDERS_AS_OF
    ).select(
        "o_orderkey", "o_custkey", "o_orderstatus", "o_orderpriority", "o_orderdate"
    )
