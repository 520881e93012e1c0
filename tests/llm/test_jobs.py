"""Tests for the built-in jobs and the corpus pipeline on sample data, injected cases and empty tables."""

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ebbline.llm import queries
from ebbline.sources.datasets import read_dataset
from ebbline.sources.scratch import pin
from tests.llm.support import with_conflicting_columns
from tests.llm.test_decontamination import reference_overlaps
from tests.llm.test_simhash import reference_components, plain_fingerprint
from tests.support import assert_matches_sql, to_multiset, frame, ids

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings", "conversations")
JOBS = [
    queries.quality_scores,
    queries.archived_pages,
    queries.benchmark_overlap,
    queries.language_predictions,
    queries.source_mix,
    queries.near_duplicate_texts,
    queries.stored_tokens,
    queries.near_duplicate_vectors,
    queries.toxicity_scores,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def given(data_dir):
    return data_dir / "sf0.01"


def read_rows(directory, table_name):
    return pq.read_table(directory / f"{table_name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def with_copies(given, tmp_path_factory):
    """Add synthetic duplicates and near-duplicates to the sample pages and embeddings, which have none."""
    directory = tmp_path_factory.mktemp("copies")
    rng = random.Random(1)
    mutators = {
        "pages": lambda row: {
            "page_id": -1 - row["page_id"],
            "html": rng.choice([row["html"], None, ""]),
        },
        "embeddings": lambda row: {
            "vec_id": -1 - row["vec_id"],
            "embedding": [value * rng.gauss(1, 0.2) for value in row["embedding"]],
        },
    }
    for name, mutate in mutators.items():
        table = pq.read_table(given / f"{name}.parquet")
        duplicates = pa.Table.from_pylist(
            [row | mutate(row) for row in table.to_pylist()[::3]], table.schema
        )
        pq.write_table(
            pa.concat_tables([table, duplicates]), directory / f"{name}.parquet"
        )
    return directory


@pytest.mark.parametrize(
    "job", [queries.archived_pages, queries.near_duplicate_vectors]
)
def test_job_matches_reference_sql(spark, with_copies, job):
    assert_matches_sql(
        job(spark, str(with_copies)).toArrow(),
        with_copies,
        queries.get_expected_sql(job.__name__),
    )


def test_benchmark_overlap_matches_brute_force(spark, given):
    docs = read_rows(given, "documents")
    items = [tuple(item.values()) for item in read_rows(given, "benchmark")]
    expected = []
    overlaps = reference_overlaps([doc["text"] for doc in docs], items)
    for doc, (n_words, n_hit, matched_items, *longest_match, contaminated) in zip(
        docs, overlaps
    ):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_items))).encode()
        ).hexdigest()
        expected.append(
            (
                doc["doc_id"],
                n_words,
                n_hit,
                len(matched_items),
                digest,
                contaminated,
                *longest_match,
            )
        )
    assert to_multiset(queries.benchmark_overlap(spark, str(given))) == to_multiset(
        expected
    )


def test_near_duplicate_texts_match_brute_force(spark, given):
    docs = sorted(read_rows(given, "documents"), key=lambda doc: doc["doc_id"])
    fingerprints = [plain_fingerprint(doc["text"]) for doc in docs]
    components = reference_components(fingerprints).items()
    expected = [
        (docs[i]["doc_id"], f"{fingerprints[i]:016x}", docs[root]["doc_id"])
        for i, root in components
    ]
    assert to_multiset(queries.near_duplicate_texts(spark, str(given))) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    ("job", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifier_predicts_both_classes_on_held_out_documents(
    spark, data_dir, job, label
):
    dataset_dir = str(data_dir / "sf0.1")
    held_out_df = (
        job(spark, dataset_dir)
        .filter("held_out")
        .join(read_dataset(spark, dataset_dir, "labels"), "doc_id")
    )
    positive_rates = dict(held_out_df.groupBy(label).avg("predicted").collect())
    assert positive_rates[0] < 0.1 and positive_rates[1] > 0.9


def test_language_predictions_are_accurate_on_held_out_documents(spark, given):
    predictions_df = queries.language_predictions(spark, str(given)).join(
        read_dataset(spark, str(given), "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang_pred = lang))")
        .first()[0]
        > 0.97
    )


def test_each_source_is_within_half_a_document_of_its_target(spark, given):
    mix_pdf = queries.source_mix(spark, str(given)).toArrow().to_pandas()
    source_stats = mix_pdf.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "max"}
    )
    assert (
        len(mix_pdf) == len(read_rows(given, "documents"))
        and (mix_pdf["taken"] <= 2 * mix_pdf["size"]).all()
    )
    assert (
        (source_stats["taken"] - source_stats["target"]).abs()
        <= source_stats["size"] / 2
    ).all()
    assert source_stats["target"].sum() == pytest.approx(1.5 * mix_pdf["size"].sum())


@pytest.fixture(scope="module")
def empty(given, tmp_path_factory):
    directory = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        pq.write_table(
            pq.read_schema(given / f"{name}.parquet").empty_table(),
            directory / f"{name}.parquet",
        )
    return str(directory)


@pytest.mark.parametrize("job", JOBS)
def test_job_returns_no_rows_for_empty_tables(spark, empty, job):
    assert job(spark, empty).collect() == []


def test_audit_conversations_returns_no_rows_for_empty_input(spark, empty):
    assert (
        queries.audit_conversations(
            read_dataset(spark, empty, "conversations")
        ).collect()
        == []
    )


def test_each_pipeline_stage_takes_effect(spark, given):
    docs_df = read_dataset(spark, str(given), "documents")
    texts = {doc["doc_id"]: doc["text"] for doc in read_rows(given, "documents")}
    toxic_ids, clean_ids = (
        {row["doc_id"] for row in read_rows(given, "labels") if row["toxic"] == flag}
        for flag in (1, 0)
    )
    longest_id = max(clean_ids, key=lambda doc_id: len(texts[doc_id]))
    injected_rows = [
        (5001, texts[longest_id]),
        (5002, texts[longest_id] + " more"),
        (5003, read_rows(given, "benchmark")[0]["text"]),
    ]
    rows_with_nulls = [(None, "a text without an id"), (5004, None), (5004, None)]
    docs_df = docs_df.unionByName(
        frame(spark, "doc_id bigint, text string", injected_rows + rows_with_nulls),
        allowMissingColumns=True,
    )
    results = [with_conflicting_columns(docs_df)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(pin(stage(spark, results[-1], str(given))))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])

    id_counts = [
        Counter(ids(df.selectExpr("nvl(doc_id, -1) AS id"))) for df in results[1:]
    ]
    non_toxic, deduplicated, decontaminated, mixed, stored = id_counts
    assert len(toxic_ids & non_toxic.keys()) <= 0.1 * len(toxic_ids) and len(
        clean_ids - non_toxic.keys()
    ) <= 0.01 * len(clean_ids)
    assert [
        deduplicated[doc_id] for doc_id in (longest_id, 5001, 5002, 5003, 5004, -1)
    ] == [1, 0, 0, 1, 1, 1]
    assert 5003 not in decontaminated and len(decontaminated) > 0.9 * len(deduplicated)
    assert mixed.keys() < decontaminated.keys() and set(mixed.values()) == {1, 2}
    assert stored == mixed
