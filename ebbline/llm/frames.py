"""Sampling and join helpers with bounded resource usage per machine."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, octet_length, pmod, struct, xxhash64

from ebbline.operators.skew import equi_join, lookup_join

BROADCAST_BYTES_CONF_KEY = "spark.ebbline.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

_ROW_OVERHEAD_BYTES = 48
_SAMPLE_HASH_RANGE = 1 << 53


def size_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: Literal["left", "inner", "semi", "anti"] = "left",
) -> DataFrame:
    """Null-safe join ``df`` to a materialized ``lookup_df`` that has at most one row per join key.

    The lookup table's size is estimated first. If it fits within ``spark.ebbline.maxBroadcastBytes``,
    it is broadcast and ``df`` is not shuffled. Otherwise both sides are shuffled, except for hot keys.
    """
    max_broadcast_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_CONF_KEY, str(DEFAULT_BROADCAST_BYTES))
    )
    row_bytes = octet_length(struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    if (lookup_df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_broadcast_bytes:
        return equi_join(df, broadcast(lookup_df), keys, how, nulls_match=True)
    return lookup_join(df, lookup_df, keys, how, nulls_match=True)


def hash_sample(df: DataFrame, key: Column | str, sample_size: int) -> DataFrame:
    """Deterministically sample up to ``sample_size`` rows by taking the smallest hashes of ``key``.

    A pre-filter keeps about twice that many rows, which bounds the input to the final sort.
    """
    sample_hash = pmod(xxhash64(key, lit("sample")), lit(_SAMPLE_HASH_RANGE))
    fraction = min(1.0, (2 * sample_size + 64) / max(df.count(), 1))
    return (
        df.filter(sample_hash < int(fraction * _SAMPLE_HASH_RANGE))
        .orderBy(sample_hash)
        .limit(sample_size)
    )


def sample_texts(
    docs: DataFrame, ids_by_class: Sequence[DataFrame], sample_size: int
) -> DataFrame:
    """Return the ``text`` of up to ``sample_size`` IDs per class, with the class index as ``label``.

    Each class is a DataFrame of ``doc_id``. Only the sampled IDs are broadcast. If an ID has multiple
    texts, the lexicographic maximum is used. Unknown IDs, null IDs and null texts are dropped.
    """
    labeled_ids = None
    for label, ids in enumerate(ids_by_class):
        sampled_ids = hash_sample(
            ids.select("doc_id").dropna().distinct(), "doc_id", sample_size
        )
        sampled_ids = sampled_ids.withColumn("label", lit(label))
        labeled_ids = (
            sampled_ids if labeled_ids is None else labeled_ids.union(sampled_ids)
        )
    texts = (
        docs.select("doc_id", "text").dropna().join(broadcast(labeled_ids), "doc_id")
    )
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
