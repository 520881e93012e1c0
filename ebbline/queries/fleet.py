"""Jobs that read and maintain the policy table for a fleet of databases."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ebbline.model import ARCHIVE_NAME_COLUMNS
from ebbline.operators import policies, rule_documents
from ebbline.operators.history import POLICY_FEED
from ebbline.plans.policy_store import PolicyStore
from ebbline.queries.common import AS_OF, MID_YEAR, fleet_policies, create_fleet_store
from ebbline.sources.datasets import read_dataset
from ebbline.sources.scratch import pin
from ebbline.sources.warehouse import Warehouse

# Snapshot timestamp of the input policy table.
FLEET_STATE_TIME = datetime(2024, 12, 24)


def parse_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each policy's rule document into typed columns."""
    return rule_documents.parse(fleet_policies(spark, folder))


def validate_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Report how each enabled rule selects rows, or the error that would fail its policy."""
    return rule_documents.validate(fleet_policies(spark, folder))


def rule_hazard_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find rules that raise no error but may delete more or fewer rows than intended."""
    return rule_documents.lint_rules(fleet_policies(spark, folder))


def derive_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the archive and view names for each insert or update in the change feed."""
    upserts_df = read_dataset(spark, folder, "policy_changes").filter(
        ~POLICY_FEED.is_delete()
    )
    targets_df = policies.derive_targets(upserts_df)
    return targets_df.select(
        "change_seq", "policy_id", *ARCHIVE_NAME_COLUMNS, "view_name"
    ).distinct()


def policy_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active policies in run order, materialized so that later edits do not affect the result."""
    return pin(policies.worklist(fleet_policies(spark, folder)).drop("view_name"))


def register_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Register the requested policies; return each request's validation result and stored values."""
    store = create_fleet_store(spark, folder)
    requests_df = read_dataset(spark, folder, "policy_requests")
    store.warehouse.apply("register", store.register, requests_df, AS_OF)
    policies_df = store.policies.read().select(
        "policy_id", "status", "created_at", "archive_table", "view_name"
    )
    results_df = store.verdicts()
    rejected_df = results_df.filter("policy_id IS NULL")
    return rejected_df.unionByName(
        results_df.join(policies_df, "policy_id"), allowMissingColumns=True
    )


def apply_policy_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change feed into the policy table and its history; return the policy table."""
    store = create_fleet_store(spark, folder)
    changes_df = read_dataset(spark, folder, "policy_changes")
    store.warehouse.apply("apply feed", store.apply_feed, changes_df, FLEET_STATE_TIME)
    return store.policies.read()


def policy_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Roll back policy flags and rules to their values as of 1 July 2024; return the policy table."""
    store = create_fleet_store(spark, folder)
    columns = ["archive_enabled", "purge_enabled", "rules_json"]
    store.warehouse.apply("roll back", store.roll_back, columns, MID_YEAR, AS_OF)
    return store.policies.read()


def record_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge run reports into the policy table, deactivating failed policies; return the statuses."""
    store = PolicyStore(Warehouse.scratch(spark))
    store.warehouse.load({store.policies.name: fleet_policies(spark, folder)})
    reports_df = read_dataset(spark, folder, "run_outcomes")
    store.warehouse.apply("record", store.record_outcomes, reports_df, versioned=False)
    return store.policies.read().select(
        "policy_id", "active", "status", "last_run_at", "changed_at"
    )


def stalled_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Find active policies with no run activity for three days, taking unmerged reports into account."""
    reports_df = read_dataset(spark, folder, "run_outcomes")
    updated_policies_df = policies.record_outcomes(
        fleet_policies(spark, folder), reports_df
    )
    return policies.find_stalled_policies(updated_policies_df, AS_OF, patience_days=3)


def run_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Write a notice for each newly created archive and each failure; return the notices."""
    store = PolicyStore(Warehouse.scratch(spark))
    reports_df = read_dataset(spark, folder, "run_outcomes")
    store.warehouse.apply(
        "announce", store.announce, reports_df, fleet_policies(spark, folder)
    )
    return store.notices.read()
