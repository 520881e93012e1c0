"""Predefined jobs that run each operator with production settings on a folder of Parquet tables.

Each job takes ``(spark, folder)`` and returns one row per input row. Files are written to the shared
directory set by ``spark.checkpoint.dir``. Model jobs exclude some documents from training and flag them
as ``held_out``, so that accuracy can be evaluated from the output.
"""

import os
from datetime import datetime
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, length, lower, lpad

from ebbline.llm import chat, embeddings, mixing, simhash, token_store, warc
from ebbline.llm.decontamination import ContaminationRule, compute_overlap
from ebbline.llm.language import fit_language_identifier
from ebbline.llm.quality import fit_quality_model
from ebbline.llm.toxicity import ToxicityModel, fit_toxicity_model
from ebbline.sources.datasets import read_dataset, read_datasets
from ebbline.sources.scratch import pin, scratch_path

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
CAPTURED_AT = datetime(2024, 12, 31, 12)
CONTAMINATION_RULE = ContaminationRule(window=13, one_in=20)
TEXT_DEDUP_CONFIG = simhash.SimHash(shingle_words=4, max_distance=4, seed=42)
EMBEDDING_DEDUP_CONFIG = embeddings.HyperplaneLSH(threshold=0.98)
MIX_CONFIG = {"weights": (5, 2, 1), "budget_ratio": 1.5, "max_repeats": 2}
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 0


def get_expected_sql(name: str) -> str:
    """Return the DuckDB reference query for a job's expected result. Not every job has one."""
    return files(__package__).joinpath(f"sql/{name}.sql").read_text(encoding="utf-8")


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _classify_held_out(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, using those labelled good as positives and the rest as unlabelled."""
    docs, labels = read_datasets(spark, folder, "documents", "labels")
    held_out = _in_fold(0, 5)
    model = fit_quality_model(docs, labels.filter(~held_out & (col("quality") == 1)))
    return _classify_held_out(docs, held_out, model.score("text"), QUALITY_THRESHOLD)


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the classifier used by ``toxicity_scores`` on two thirds of the labels."""
    docs, labels = read_datasets(spark, folder, "documents", "labels")
    return fit_toxicity_model(docs, labels.filter(~_in_fold(1, 3)))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity."""
    score = train_toxicity_model(spark, folder).score("text")
    return _classify_held_out(
        read_dataset(spark, folder, "documents"),
        _in_fold(1, 3),
        score,
        TOXICITY_THRESHOLD,
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's most likely language, setting ``rejected`` if even the best match is poor."""
    docs = read_dataset(spark, folder, "documents")
    held_out = _in_fold(2, 4)
    prediction = fit_language_identifier(docs.filter(~held_out)).identify("text")
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).selectExpr(
        "doc_id",
        "held_out",
        "found.lang AS lang_pred",
        "found.score",
        "found.cross_entropy",
        "found.rejected",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to deduplicated WARC archives, then read them back and return one row per record."""
    archive_dir = scratch_path(spark, "archives")
    responses = warc.build_response_records(
        read_dataset(spark, folder, "pages"), CAPTURED_AT
    )
    warc.write_archives(warc.deduplicate(responses, min_bytes=0), archive_dir)
    return warc.resolve_revisits(warc.read_archives(spark, archive_dir)).selectExpr(
        "page_id",
        "original.payload_bytes",
        f"substring(payload_digest, {len(warc.DIGEST_PREFIX) + 1}) AS payload_digest",
        "record_type",
        "if(refers_to_id = original.record_id, original.page_id, NULL) AS refers_to",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that overlap a benchmark item, and flag contaminated documents."""
    docs, benchmark_items = read_datasets(spark, folder, "documents", "benchmark")
    return docs.select(
        "doc_id",
        compute_overlap("text", benchmark_items, CONTAMINATION_RULE).alias("found"),
    ).selectExpr(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        "bigint(size(found.item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(found.item_ids AS array<string>)), ','), 256) AS items_sha256",
        "found.contaminated",
        "found.longest_match",
        "found.longest_start",
    )


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each document's id, source and word count, materialised so that words are counted only once."""
    return pin(docs.select("doc_id", "source", mixing.word_count("text").alias("size")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix 1.5 times the size of the corpus."""
    doc_sizes = compute_document_sizes(read_dataset(spark, folder, "documents"))
    return mixing.compute_repeat_counts(
        doc_sizes, mixing.plan_mix(doc_sizes, **MIX_CONFIG)
    ).selectExpr(
        "row.doc_id",
        "row.size",
        "source_size",
        "target",
        "copies * row.size AS taken",
        "source",
        "copies",
    )


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its transitive near-duplicate cluster."""
    clusters = simhash.find_near_duplicates(
        read_dataset(spark, folder, "documents"), TEXT_DEDUP_CONFIG
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings within each label by cosine similarity, and select one to keep per cluster."""
    return embeddings.find_near_duplicates(
        read_dataset(spark, folder, "embeddings"), "label", EMBEDDING_DEDUP_CONFIG
    )


def store_tokens(
    docs: DataFrame, store_path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` to a new token ``store``, by default in the shared folder, and read back where each lies.

    The tokenizer is looked for in ``tokenizer_dir``, or else in the folder that TOKENIZER_DIR names.
    """
    store_path = store_path or scratch_path(docs.sparkSession, "tokens")
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    token_store.write_store(
        docs, store_path, token_store.EncodingConfig(tokenizer_file, END_OF_DOCUMENT_ID)
    )
    return token_store.read_documents(docs.sparkSession, store_path, with_ids=False)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into token files, then read back each document's location and checksum."""
    return store_tokens(read_dataset(spark, folder, "documents"))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Format turns as conversations, parse them back, and return counts and hashes of the turns and loss text."""
    parsed = chat.format_conversations(chat.build_trees_from_turns(turns)).select(
        "conv_id",
        chat.parse_turns(col("text")).alias("turns"),
        array_join(chat.extract_masked_texts(col("text"), col("loss_mask")), "").alias(
            "learned"
        ),
        length("text").alias("formatted_chars"),
    )
    return parsed.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256) AS turns_sha256",
        "bigint(length(learned)) AS loss_chars",
        "sha2(learned, 256) AS loss_sha256",
        "bigint(formatted_chars)",
    )
