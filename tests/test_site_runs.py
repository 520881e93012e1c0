"""Compare the site jobs with a DuckDB reference that applies the same policies using transactional INSERT/DELETE."""

import json
import re
from dataclasses import dataclass

import duckdb
import pytest

from ebbline import RetentionRun
from ebbline.plans.dry_run import dry_run, make_parquet_opener
from ebbline.plans.retention import read_tiers
from ebbline.queries import runs
from tests.support import NOW, to_multiset

NOW_SQL = f"TIMESTAMP '{NOW}'"


@dataclass
class ReferenceResult:
    outcome: str
    moved: int = 0
    purged: int = 0
    announced: bool = False


class ReferenceDatabase:
    def __init__(self, folder, policies="site_policies"):
        self.connection = duckdb.connect()
        for name in runs.SITE_TABLES:
            self.connection.read_parquet(f"{folder}/{name}.parquet").create(name)
        policies = self.connection.read_parquet(f"{folder}/{policies}.parquet")
        self.policies = (
            policies.order("sort_order, policy_id").to_arrow_table().to_pylist()
        )

    def value(self, sql):
        return self.connection.execute(sql).fetchall()[0][0]

    def size(self, table_name):
        exists = self.value(
            f"SELECT count(*) FROM duckdb_tables() WHERE lower(table_name) = '{table_name.lower()}'"
        )
        return self.value(f"SELECT count(*) FROM {table_name}") if exists else None

    def attempt(self, policy, keep=True):
        self.connection.begin()
        try:
            result = self._apply(policy)
        except (duckdb.Error, ValueError):
            result, keep = ReferenceResult("FAILED", announced=True), False
        (self.connection.commit if keep else self.connection.rollback)()
        return result

    def _apply(self, policy):
        target = live = policy["source_table"]
        rules = json.loads(policy["rules_json"] or "{}")
        result = ReferenceResult("COMPLETED")
        hook = None
        self.value(f"SELECT count(*) FROM {live}")
        if policy["archive_enabled"]:
            target = f"{live}_archv"
            hook = rules["ARCHV_DTL"].get("ARCHVL_PROC")
            if self.size(target) is None:
                self.value(
                    f"CREATE TABLE {target} AS SELECT *, {NOW_SQL} AS archived_at FROM {live} LIMIT 0"
                )
                result.announced = not hook
            is_superseded = f"reported_at < (SELECT max(reported_at) FROM {live} t WHERE policy_id = {live}.policy_id)"
            from_clause = f"FROM {live} WHERE {is_superseded if hook else condition(rules, 'ARCHV')}"
            self.value(
                f"INSERT INTO {target} BY NAME SELECT *, {NOW_SQL} AS archived_at {from_clause}"
            )
            result.moved = self.value(f"DELETE {from_clause}")
        if policy["purge_enabled"] and not hook:
            result.purged = self.value(
                f"DELETE FROM {target} WHERE {condition(rules, 'PURGE')}"
            )
        return result


def condition(rules, prefix):
    section = rules[f"{prefix}_DTL"]
    predicates = [f"({section.get('COLUMN_FILTER', 'true')})"]
    if f"{prefix}_IN_DAYS" in section:
        days = int(section[f"{prefix}_IN_DAYS"])
        if days <= 0:
            raise ValueError(days)
        predicates.append(f"{section['DATE_FILTER']} < {NOW_SQL} - INTERVAL {days} DAY")
    return " AND ".join(predicates)


@pytest.fixture(scope="module")
def after_run(harsh_dir):
    database = ReferenceDatabase(harsh_dir)
    results = [
        database.attempt(policy) if policy["active"] else ReferenceResult("SKIPPED")
        for policy in database.policies
    ]
    assert {result.outcome for result in results} == {"COMPLETED", "FAILED", "SKIPPED"}
    return database, list(zip(database.policies, results))


def test_retention_run(spark, harsh_dir, after_run):
    database, results = after_run
    expected = [
        (
            policy["policy_id"],
            result.outcome,
            result.outcome == "COMPLETED",
            NOW if policy["active"] else policy["last_run_at"],
            database.size(policy["source_table"]),
            database.size(f"{policy['source_table']}_archv"),
        )
        for policy, result in results
    ]
    assert to_multiset(runs.retention_run(spark, str(harsh_dir))) == to_multiset(
        expected
    )


def test_retention_run_resume(spark, harsh_dir, after_run, monkeypatch):
    original_resume = RetentionRun.resume
    counts_at_resume = []

    def record_counts_and_resume(run, **kwargs):
        row_count = (
            read_tiers(run.store.warehouse.tiered("batch_log")).stacked().count()
        )
        counts_at_resume.append(
            (row_count, run.reports().filter("state != 'RUNNING'").count())
        )
        return original_resume(run, **kwargs)

    monkeypatch.setattr(RetentionRun, "resume", record_counts_and_resume)
    expected = [
        (
            policy["policy_id"],
            result.outcome,
            result.moved,
            result.purged,
            int(result.announced),
        )
        for policy, result in after_run[1]
    ]
    assert to_multiset(runs.retention_run_resume(spark, str(harsh_dir))) == to_multiset(
        expected
    )
    (row_count_with_duplicates, first_finished_count), (
        row_count,
        second_finished_count,
    ) = counts_at_resume
    assert (
        row_count_with_duplicates > row_count
        and 0 == first_finished_count < second_finished_count < 10
    )


def test_run_policies(spark, harsh_dir, after_run):
    active_results = [pair for pair in after_run[1] if pair[0]["active"]]
    expected = [
        (position, policy["policy_id"], result.outcome, result.moved, result.purged)
        for position, (policy, result) in enumerate(active_results, 1)
    ]
    outcomes_df = runs.run_policies(spark, str(harsh_dir))
    assert to_multiset(
        outcomes_df.drop("error_code", "archive_created")
    ) == to_multiset(expected)
    assert dict(
        outcomes_df.filter("state = 'FAILED'")
        .select("policy_id", "error_code")
        .collect()
    ) == {
        4: "SOURCE_MISSING",
        7: "DAYS_INVALID",
        3: "SCHEMA_MISMATCH",
        11: "UNRESOLVED_COLUMN",
    }


def test_retention_dry_run(spark, harsh_dir):
    database = ReferenceDatabase(harsh_dir)
    # A dry run still reports counts when a missing archive column would fail a real run.
    database.connection.execute(
        "ALTER TABLE error_log_archv ADD COLUMN session_ref VARCHAR"
    )
    expected = []
    for policy in database.policies:
        result = database.attempt(policy, keep=False)
        has_counts = result.outcome == "COMPLETED" and "ARCHVL_PROC" not in (
            policy["rules_json"] or ""
        )
        due_counts = (result.moved, result.purged) if has_counts else (None, None)
        expected.append(
            (policy["policy_id"], database.size(policy["source_table"]), *due_counts)
        )
    assert to_multiset(runs.retention_dry_run(spark, str(harsh_dir))) == to_multiset(
        expected
    )


def get_tier_row_counts(database, policy):
    return database.size(policy["source_table"]), database.size(
        f"{policy['source_table']}_archv"
    )


@pytest.mark.parametrize("tables_count_as_large", [False, True])
def test_cross_table_run(spark, harsh_dir, request, tables_count_as_large):
    if tables_count_as_large:
        request.getfixturevalue("no_broadcasts")
    database = ReferenceDatabase(harsh_dir, "lookup_policies")
    results = [
        (policy, database.attempt(policy))
        for policy in database.policies
        if policy["active"]
    ]
    assert sorted(result.outcome for _, result in results) == ["COMPLETED"] * 4 + [
        "FAILED"
    ]
    expected = [
        (
            policy["policy_id"],
            result.outcome,
            result.moved,
            result.purged,
            *get_tier_row_counts(database, policy),
        )
        for policy, result in results
    ]
    assert to_multiset(runs.cross_table_run(spark, str(harsh_dir))) == to_multiset(
        expected
    )


def test_parquet_dry_run_resolves_table_names_like_real_run(spark, harsh_dir):
    database = ReferenceDatabase(harsh_dir, "lookup_policies")
    results = {
        policy["policy_id"]: database.attempt(policy, keep=False)
        for policy in database.policies
    }
    expected = [
        (key, result.moved, result.purged)
        for key, result in results.items()
        if result.outcome == "COMPLETED"
    ]
    opener = make_parquet_opener(
        spark, {name: f"{harsh_dir}/{name}.parquet" for name in runs.LOG_TABLES}
    )
    counts_df = dry_run(
        spark.read.parquet(f"{harsh_dir}/lookup_policies.parquet"), opener, NOW
    )
    assert to_multiset(counts_df.drop("source_rows").dropna()) == to_multiset(expected)


def test_sql_hook_archiver(spark, harsh_dir):
    database = ReferenceDatabase(harsh_dir, "hook_policies")

    def run_reference_policy(policy):
        if not policy["active"]:
            return "SKIPPED"
        if (
            not policy["archive_enabled"]
            or database.size(policy["source_table"]) is None
        ):
            return database.attempt(policy).outcome
        script = json.loads(policy["rules_json"])["ARCHV_DTL"]["ARCHVL_PROC"]
        script = re.sub(
            r"INSERT OVERWRITE (\w+)", r"DELETE FROM \1; INSERT INTO \1", script
        )
        try:
            for statement in duckdb.extract_statements(
                script.replace(":as_of", NOW_SQL).replace("_NTZ", "")
            ):
                database.connection.execute(statement)
        except duckdb.Error:
            return "FAILED"
        return "COMPLETED"

    outcomes = list(map(run_reference_policy, database.policies))
    assert outcomes.count("COMPLETED") == 4
    expected = [
        (policy["policy_id"], state, *get_tier_row_counts(database, policy))
        for policy, state in zip(database.policies, outcomes)
    ]
    assert to_multiset(
        runs.sql_hook_archiver(spark, str(harsh_dir)).drop("active", "last_run_at")
    ) == to_multiset(expected)
