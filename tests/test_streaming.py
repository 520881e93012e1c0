"""Run each stream on out-of-order input with a mid-batch failure, then compare its output with reference SQL."""

import random
from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ebbline import Warehouse, model
from ebbline.functions.clock import timestamp_ntz_sql
from ebbline.operators import policies
from ebbline.operators.history import POLICY_FEED
from ebbline.plans.retention import read_tiers
from ebbline.queries import common, load_expected_sql
from ebbline.sources.datasets import read_parquet_stream
from ebbline.streaming import sink
from ebbline.streaming.changes import CurrentStateWriter
from ebbline.streaming.routing import RequestValidator, TierRouter
from ebbline.streaming.runs import HealthCounter, StuckRunDetector
from tests.support import NOW, to_multiset, data_files, connect_duckdb, frame


@pytest.fixture
def folder(data_dir):
    return data_dir / "sf0.01"


@pytest.fixture
def feed(warehouse, folder, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_stream_with_failure(plan, table_name, schema, redeliver, fail_on_write=2):
        source = pq.read_table(folder / f"{table_name}.parquet")
        shuffled_indices = random.Random(5).sample(range(len(source)), len(source))
        batches = [source.take(shuffled_indices[start::3]) for start in range(3)]
        batches[2:2] = [source.slice(0, 0), *batches[:1] * redeliver]
        writes = []

        def inject_write_failure(write):
            writes.append(write)
            if len(writes) == fail_on_write:
                raise OSError("made up for the test")

        def process_batches(batch_indices, target):
            for i in batch_indices:
                pq.write_table(batches[i], input_dir / f"{i}.parquet")
            stream_df = read_parquet_stream(
                target.spark, str(input_dir), schema, files_per_batch=1
            )
            sink.start(
                stream_df, target, plan, str(tmp_path / "checkpoint")
            ).awaitTermination()

        process_batches([0], warehouse)
        with pytest.raises(StreamingQueryException):
            process_batches(
                [1],
                Warehouse(
                    warehouse.spark, warehouse.database, None, inject_write_failure
                ),
            )
        process_batches(range(2, len(batches)), warehouse)

    return run_stream_with_failure


@pytest.fixture
def many_tasks(spark):
    """Spread small batches over 24 tasks to mimic the parallelism of a large batch."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "24",
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": "48",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        "spark.sql.files.minPartitionNum": "24",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def count_files_per_partition(table):
    return Counter(path.rpartition("/")[0] for path in data_files(table))


def make_run_reports(spark, run_ids, state, offset_minutes=0, policies_per_run=1):
    reported_at = NOW + timedelta(minutes=offset_minutes)
    rows = [
        (run_id, policy_id, state, reported_at)
        for run_id in run_ids
        for policy_id in range(policies_per_run)
    ]
    return frame(
        spark,
        "run_id bigint, policy_id bigint, state string, reported_at timestamp_ntz",
        rows,
    )


def assert_columns_match_sql(df, dataset_dir, sql):
    expected = connect_duckdb(dataset_dir).sql(sql).to_arrow_table()
    assert to_multiset(df.select(*expected.column_names)) == to_multiset(expected)


def test_current_state_upsert(warehouse, folder, feed):
    current = warehouse.table("current")
    writer = CurrentStateWriter(
        POLICY_FEED,
        current,
        warehouse.table("changes"),
        policies.derive_targets,
        settle_share=1.0,
    )
    feed(writer, "policy_changes", model.CHANGE_SCHEMA, redeliver=True, fail_on_write=1)
    assert_columns_match_sql(
        current.read(), folder, load_expected_sql("policy_upsert_stream")
    )


def test_hourly_health(warehouse, folder, feed):
    counter = HealthCounter(warehouse.table("hours"), warehouse.table("counted"))
    feed(counter, "run_outcomes", model.OUTCOME_SCHEMA, redeliver=True)
    assert_columns_match_sql(
        counter.hours.read(), folder, load_expected_sql("run_health_stream")
    )


def test_stuck_runs(warehouse, folder, feed):
    detector = StuckRunDetector(
        warehouse.table("findings"), warehouse.table("attempts"), runs_per_folder=30
    )
    feed(detector, "run_outcomes", model.OUTCOME_SCHEMA, redeliver=True)
    assert_columns_match_sql(
        detector.findings.read(), folder, load_expected_sql("stuck_run_stream")
    )


def test_tier_routing(warehouse, folder, feed):
    router = TierRouter(
        warehouse.tiered("steps"), common.FINISHED_POLICY, lambda: common.AS_OF
    )
    feed(router, "batch_log", common.LOG_SCHEMA, redeliver=False)
    assert_columns_match_sql(
        read_tiers(router.tables).stacked(),
        folder,
        load_expected_sql("tier_routing_stream"),
    )


def test_request_validation(spark, warehouse, folder, feed):
    policies_df = common.fleet_policies(spark, str(folder))
    validator = RequestValidator(
        lambda: policies_df, warehouse.table("accepted"), warehouse.table("quarantine")
    )
    feed(validator, "policy_requests", model.REQUEST_SCHEMA, redeliver=False)
    join_sql = f"policy_requests JOIN ({load_expected_sql('request_check_stream')}) USING (request_id)"
    assert_columns_match_sql(
        validator.accepted.read(),
        folder,
        f"SELECT policy_requests.* FROM {join_sql} WHERE accepted",
    )
    assert_columns_match_sql(
        validator.quarantine.read(),
        folder,
        f"SELECT * EXCLUDE (accepted) FROM {join_sql} WHERE NOT accepted",
    )


def test_small_batch_does_not_rewrite_change_log_files(spark, warehouse):
    def make_changes(start, stop, step, operation):
        columns = (
            f"id + {start} * 10000 AS change_seq",
            f"{timestamp_ntz_sql(NOW)} AS committed_at",
            f"'{operation}' AS op",
        )
        return spark.range(start, stop, step).selectExpr("id AS policy_id", *columns)

    writer = CurrentStateWriter(
        POLICY_FEED, warehouse.table("current"), warehouse.table("changes")
    )
    warehouse.apply("large", writer, make_changes(0, 5000, 1, "INSERT"))
    files_before = data_files(writer.changes)
    warehouse.apply("small", writer, make_changes(1, 5000, 50, "DELETE"))
    assert files_before < data_files(writer.changes)
    assert (writer.current.read().count(), writer.changes.read().count()) == (
        4900,
        5100,
    )
    for name in ("redelivered", "redelivered again"):
        warehouse.apply(name, writer, make_changes(0, 5000, 1, "INSERT"))
    assert (writer.current.read().count(), writer.changes.read().count()) == (
        4900,
        5000,
    )


def test_small_batch_rewrites_only_affected_findings_partitions(spark, warehouse):
    def make_reports(num_rows, state):
        columns = (
            "id DIV 500 AS run_id",
            "id AS policy_id",
            f"'{state}' AS state",
            f"{timestamp_ntz_sql(NOW)} AS reported_at",
        )
        return spark.range(num_rows).selectExpr(*columns)

    detector = StuckRunDetector(
        warehouse.table("findings"), warehouse.table("attempts"), runs_per_folder=1
    )
    warehouse.apply("large", detector, make_reports(5000, "RUNNING"))
    attempt_files = data_files(detector.attempts)
    finding_files = data_files(detector.findings)
    warehouse.apply("small", detector, make_reports(100, "COMPLETED"))
    assert attempt_files < data_files(detector.attempts)
    assert {
        path.partition("/")[0] for path in finding_files - data_files(detector.findings)
    } == {"run_range=0"}
    assert detector.findings.read().count() == 4900


def test_batch_of_many_small_runs_writes_few_files(spark, warehouse, many_tasks):
    detector = StuckRunDetector(
        warehouse.table("findings"), warehouse.table("attempts")
    )
    warehouse.apply(
        "large",
        detector,
        make_run_reports(spark, range(0, 20_000, 100), "RUNNING", policies_per_run=4),
    )
    for table in (detector.attempts, detector.findings):
        file_counts = count_files_per_partition(table)
        assert 1 < len(file_counts) <= 64
        assert set(file_counts.values()) == {1}
    finding_files = data_files(detector.findings)
    warehouse.apply("small", detector, make_run_reports(spark, [12_300], "COMPLETED"))
    assert len(finding_files - data_files(detector.findings)) == 1
    assert detector.findings.read().count() == 799


@pytest.mark.parametrize(
    "order", [(0, 1, 2, 3), (3, 2, 1, 0)], ids=["narrow first", "wide first"]
)
def test_reports_are_matched_across_batches_regardless_of_run_id_range(
    spark, warehouse, order
):
    small_run_ids = list(range(-10_000, 10_000, 100))
    extreme_run_ids = [-(2**63), 2**63 - 1, *range(2**55, 2**63, 2**55)]
    batches = [
        make_run_reports(spark, [-3_700, 3_700, 2**63 - 1, None], "COMPLETED", 30),
        make_run_reports(spark, [9_900], "RUNNING", -30),
        make_run_reports(spark, small_run_ids, "FAILED", 60),
        make_run_reports(
            spark, [*small_run_ids[1:], *extreme_run_ids, None], "RUNNING"
        ),
    ]
    detector = StuckRunDetector(
        warehouse.table("findings"), warehouse.table("attempts")
    )
    for i in order:
        warehouse.apply(f"batch {i}", detector, batches[i])
    ended_at = NOW + timedelta(hours=1)
    assert to_multiset(
        detector.findings.read().select("run_id", "started_at", "ended_at", "problem")
    ) == to_multiset(
        [
            (-10_000, None, ended_at, "NO_START"),
            (9_900, NOW - timedelta(minutes=30), ended_at, "OVERRAN"),
            *(
                (run_id, NOW, None, "NO_END")
                for run_id in extreme_run_ids
                if run_id != 2**63 - 1
            ),
        ]
    )


def test_counted_reports_are_written_as_one_file_per_day(spark, warehouse, many_tasks):
    reported_at_expr = (
        f"{timestamp_ntz_sql(NOW)} + make_dt_interval(int(id % 5)) AS reported_at"
    )
    columns = (
        "id AS outcome_id",
        reported_at_expr,
        "'RUNNING' AS state",
        "false AS archive_created",
    )
    counter = HealthCounter(warehouse.table("hours"), warehouse.table("counted"))
    warehouse.apply(
        "large", counter, spark.range(5000, numPartitions=24).selectExpr(*columns)
    )
    assert list(count_files_per_partition(counter.counted).values()) == [1] * 5
    assert to_multiset(counter.hours.read().select("started")) == to_multiset(
        [(1000,)] * 5
    )
