"""Evaluate a rule's subquery once per distinct combination of input values instead of once per row.

If the subquery's table is too large to broadcast, Spark shuffles the log table on the join key: once
to count the eligible rows and once each for the matching and remaining rows. Every shuffle sends all
rows of a skewed key to a single task. To avoid this, the filter is evaluated only on the distinct values
of the columns it references. The results are materialized and joined back without shuffling skewed keys.
"""

import re
from datetime import datetime
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, struct
from pyspark.sql.types import (
    AtomicType,
    DataType,
    DoubleType,
    FloatType,
    StringType,
    VariantType,
)

from ebbline.functions.names import quoted
from ebbline.operators.rules import Rule
from ebbline.operators.skew import find_skewed_keys, lookup_join
from ebbline.sources.changes import Transaction
from ebbline.sources.tables import Criterion

_SHUFFLED_JOIN = re.compile("SortMergeJoin|ShuffledHashJoin")
_INNER_STAR = re.compile(r"\bselect\s*\*|\bcount\s*\(\s*\*", re.IGNORECASE)


def _explain_plan(df: DataFrame) -> str:
    return df.sparkSession.sql("EXPLAIN SELECT * FROM {rows}", rows=df).first()[0]


def _find_referenced_columns(df: DataFrame, filter_sql: str) -> list[str]:
    """Return the columns that ``filter_sql`` may reference, or all columns if a ``*`` could expand to the row."""
    if "*" in _INNER_STAR.sub("", filter_sql):
        return df.columns
    tokens = set(re.findall(r"\w+", filter_sql.lower()))
    return [
        name
        for name in df.columns
        if tokens.issuperset(re.findall(r"\w+", name.lower()))
    ]


def _has_exact_equality(data_type: DataType) -> bool:
    """Return whether values of this type that Spark groups together are identical (unlike 0.0 and -0.0)."""
    if isinstance(data_type, StringType):
        return data_type == StringType()
    return isinstance(data_type, AtomicType) and not isinstance(
        data_type, (FloatType, DoubleType, VariantType)
    )


def build_criterion(
    txn: Transaction, df: DataFrame, table_name: str, rule: Rule, as_of: datetime
) -> Criterion:
    """Build the criterion that selects the eligible rows of ``df``, or of any subset of it.

    The rule's original condition is used if it needs no shuffle join, or if its filter cannot be
    evaluated safely on distinct column values alone.
    """
    original_criterion = Criterion(rule.condition(as_of))
    count_df = df.alias(table_name).agg(count_if(original_criterion.condition))
    if not (
        rule.filter
        and rule.consults_tables
        and _SHUFFLED_JOIN.search(_explain_plan(count_df))
    ):
        return original_criterion
    columns = list(map(quoted, _find_referenced_columns(df, rule.filter)))
    candidates_df = df.alias(table_name).filter(rule.is_old(as_of)).select(*columns)
    if not columns or not all(
        _has_exact_equality(field.dataType) for field in candidates_df.schema
    ):
        return original_criterion

    key_col, match_col = (f"_{label}_{uuid4().hex}" for label in ("values", "is_met"))
    distinct_df = txn.pin(candidates_df.distinct()).alias(table_name)
    try:
        matched_df = distinct_df.filter(rule.meets_filter(as_of))
    except AnalysisException:
        # The filter references something available only on the source table, such as file metadata.
        return original_criterion
    lookup_df = txn.pin(
        matched_df.select(struct(*columns).alias(key_col), lit(True).alias(match_col))
    )
    skewed_keys = find_skewed_keys(
        df.select(struct(*columns).alias(key_col)), [key_col]
    )

    def with_match_flag(subset_df: DataFrame) -> DataFrame:
        return lookup_join(
            subset_df.withColumn(key_col, struct(*columns)),
            lookup_df,
            [key_col],
            heavy=skewed_keys,
        ).alias(table_name)

    return Criterion(rule.is_old(as_of) & col(match_col), with_match_flag)
