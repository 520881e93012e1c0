"""Corpus pipeline: filter toxic, duplicate and contaminated documents, mix sources, and tokenize.

Each stage takes ``(spark, docs, sf_dir)``. ``docs`` is the output of the previous stage, and ``sf_dir`` is
the directory containing the Parquet tables ``documents``, ``labels`` and ``benchmark``. All stages except
the last preserve the columns of ``docs``, regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from ebbline.llm import queries
from ebbline.llm.decontamination import decontaminate
from ebbline.llm.mixing import apply_mix_plan, plan_mix
from ebbline.llm.simhash import drop_near_duplicates
from ebbline.llm.toxicity import drop_toxic
from ebbline.sources.datasets import read_dataset
from ebbline.sources.scratch import pin

# Output directory for token files; must be empty. Defaults to a new one under the shared scratch directory.
TOKEN_STORE_CONF_KEY = "spark.ebbline.tokenStore"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on the labelled data. Null and empty texts are kept."""
    return drop_toxic(
        docs, queries.train_toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each SimHash group. Null and empty texts form a single group."""
    return drop_near_duplicates(docs, queries.TEXT_DEDUP_CONFIG)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose overlap with the benchmark reaches 5%. Null and empty texts are kept."""
    return decontaminate(
        docs, read_dataset(spark, sf_dir, "benchmark"), queries.CONTAMINATION_RULE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample rows so that each source, including null, is close to its target."""
    return apply_mix_plan(
        docs, plan_mix(queries.compute_document_sizes(docs), **queries.MIX_CONFIG)
    )


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, to token files and return their locations. Null text counts as empty."""
    return queries.store_tokens(docs, spark.conf.get(TOKEN_STORE_CONF_KEY, None))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's documents, storing each one's result in the shared folder."""
    docs = read_dataset(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = pin(stage(spark, docs, sf_dir))
    return docs
