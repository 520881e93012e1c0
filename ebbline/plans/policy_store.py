"""Policy table storage. Writes through this module derive archive targets and maintain the history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from ebbline.errors import RetentionError
from ebbline.functions.clock import timestamp_ntz_lit
from ebbline.model import POLICY_COLUMNS, POLICY_SCHEMA, RUN_ORDER_COLUMNS, Site
from ebbline.operators import history, policies, time_travel
from ebbline.operators.history import POLICY_FEED
from ebbline.operators.numbering import get_next_key, add_row_numbers
from ebbline.operators.skew import lookup_join
from ebbline.plans.history_store import HISTORY_LAYOUT, ProcessedChangeLog, HistoryStore
from ebbline.sources.changes import Transaction, Chunking
from ebbline.sources.datasets import create_local_df
from ebbline.sources.tables import Snapshot, Table
from ebbline.sources.warehouse import Warehouse


class PolicyStore:
    """Manage a warehouse's policy table, its history and the associated log tables."""

    def __init__(self, warehouse: Warehouse, site: Site = Site()):
        self.warehouse = warehouse
        self.site = site
        self.policies = warehouse.table("retention_policies")
        self.history = HistoryStore(
            warehouse.table("retention_policy_history"), POLICY_FEED.keys
        )
        self.feed_log = ProcessedChangeLog(
            POLICY_FEED,
            applied=warehouse.table("retention_applied_changes"),
            rejected=warehouse.table("retention_rejected_changes"),
        )
        self.accepted_requests = warehouse.table("retention_accepted_requests")
        self.rejected_requests = warehouse.table("retention_rejected_requests")
        self.notices = warehouse.table("retention_notices")

    def install(
        self, policies_df: DataFrame | None = None, versions_df: DataFrame | None = None
    ) -> None:
        """Create the policy and history tables if they are missing, optionally seeded with data.

        If no history is given, each policy gets an open version starting at its ``changed_at``.
        """
        if policies_df is None or self.policies.exists():
            policies_df = self._read(self.policies)
        if versions_df is None:
            versions_df = history.open_versions(policies_df, col("changed_at"))
        history_name = self.history.table.name
        self.warehouse.load(
            {self.policies.name: policies_df, history_name: versions_df},
            {history_name: HISTORY_LAYOUT},
        )

    def _read(self, table: Table) -> DataFrame:
        """Read the policy or history table, returning an empty DataFrame if it does not exist."""
        return (
            table.read()
            if table.exists()
            else create_local_df(table.spark, [], POLICY_SCHEMA)
        )

    def register(
        self, txn: Transaction, requests_df: DataFrame, as_of: datetime
    ) -> None:
        """Insert the requests that satisfy the table's constraints as policies, and log every verdict.

        Surrogate keys are assigned in ``request_id`` order, starting above the highest key ever used.
        Duplicate and previously processed requests are skipped. Missing tables are created.
        """
        existing_df = self._read(self.policies)
        validated_df = txn.pin(
            policies.with_violations(self._undecided(requests_df, as_of))
        )
        verdicts_df = txn.pin(
            policies.assign_request_verdicts(validated_df, existing_df).select(
                "request_id", "verdict"
            )
        )
        is_accepted = col("verdict") == policies.ACCEPTED

        first_key = get_next_key(
            "policy_id", existing_df, self._read(self.history.table)
        )
        accepted_df = verdicts_df.filter(is_accepted).select("request_id")
        keys_df = txn.pin(
            add_row_numbers(
                accepted_df, ["request_id"], "policy_id", first_key, order_is_key=True
            )
        )
        new_policies_df = policies.derive_targets(
            validated_df.join(keys_df, "request_id"), self.site
        ).select(*POLICY_COLUMNS)
        txn.append(self.policies, new_policies_df)
        self.history.insert(txn, new_policies_df, timestamp_ntz_lit(as_of))
        txn.append(self.accepted_requests, keys_df)
        rejected_df = validated_df.join(
            verdicts_df.filter(~is_accepted), "request_id"
        ).select(*requests_df.columns, "verdict")
        txn.append(self.rejected_requests, rejected_df)

    def _undecided(self, requests_df: DataFrame, as_of: datetime) -> DataFrame:
        if self.accepted_requests.exists():
            requests_df = requests_df.join(self.verdicts(), "request_id", "anti")
        return policies.with_policy_defaults(
            requests_df.dropDuplicates(["request_id"]), as_of
        ).drop("policy_id")

    def verdicts(self) -> DataFrame:
        """Return each request's ``verdict`` and, if it was accepted, its assigned ``policy_id``."""
        accepted_df = self.accepted_requests.read().withColumn(
            "verdict", lit(policies.ACCEPTED)
        )
        rejected_df = self.rejected_requests.read().select("request_id", "verdict")
        return rejected_df.unionByName(accepted_df, allowMissingColumns=True)

    def update(
        self,
        txn: Transaction,
        condition: Column,
        values: dict[str, Column],
        as_of: datetime,
    ) -> int:
        """Set ``values`` on the policies matching ``condition``, version them, and return the count.

        If any updated policy would violate a constraint, none are changed.
        """
        if "policy_id" in values:
            raise ValueError("a policy's key cannot be changed")
        selection = self.policies.select(condition)
        if selection.taken_rows:
            updated_df = policies.derive_targets(
                selection.taken.withColumns(values), self.site
            )
            unmatched_df = self.policies.read().filter(~condition.eqNullSafe(True))
            if violation := policies.find_edit_violations(
                updated_df, unmatched_df, values
            ).first():
                raise RetentionError(
                    violation.fault, f"policy {violation.policy_id} cannot be edited so"
                )
            self._store_edits(
                txn, selection.snapshot, selection.kept, updated_df, as_of
            )
        return selection.taken_rows

    def roll_back(
        self,
        txn: Transaction,
        columns: Sequence[str],
        restore_point: datetime,
        as_of: datetime,
    ) -> None:
        """Restore ``columns`` to their values at ``restore_point``, as a new version starting at ``as_of``.

        A policy is skipped if it did not exist at that time or its history has conflicting values.
        """
        settings = struct(*columns)
        previous_df = (
            time_travel.as_of(self.history.table.read(), ["policy_id"], restore_point)
            .groupBy("policy_id")
            .agg(F.min(settings).alias("_then"), F.max(settings).alias("_rival"))
            .filter("_then = _rival")
            .drop("_rival")
        )
        snapshot = self.policies.snapshot()
        changed_df = snapshot.rows.join(previous_df, "policy_id").filter(
            settings != col("_then")
        )
        restored_df = changed_df.withColumns(
            {name: col("_then")[name] for name in columns}
        )
        restored_df = txn.pin(
            policies.derive_targets(restored_df.drop("_then"), self.site)
        )
        self._store_edits(
            txn,
            snapshot,
            snapshot.rows.join(restored_df, "policy_id", "anti"),
            restored_df,
            as_of,
        )

    def _store_edits(
        self,
        txn: Transaction,
        snapshot: Snapshot,
        unchanged_df: DataFrame,
        updated_df: DataFrame,
        as_of: datetime,
    ) -> None:
        updated_df = updated_df.withColumn("changed_at", timestamp_ntz_lit(as_of))
        txn.replace(snapshot, unchanged_df.unionByName(updated_df))
        self.history.update(txn, updated_df, timestamp_ntz_lit(as_of))

    def reactivate(self, txn: Transaction, condition: Column, as_of: datetime) -> int:
        """Reactivate the matching policies, as required after a failure, and return the count."""
        return self.update(txn, condition, {"active": lit(True)}, as_of)

    def delete(self, txn: Transaction, condition: Column, as_of: datetime) -> int:
        """Delete the policies matching ``condition``, close their versions, and return the count."""
        selection = self.policies.select(condition)
        if selection.taken_rows:
            txn.delete(selection)
            self.history.delete(txn, selection.taken, timestamp_ntz_lit(as_of))
        return selection.taken_rows

    def apply_feed(
        self, txn: Transaction, changes_df: DataFrame, since: datetime
    ) -> None:
        """Apply a change feed to a policy table whose baseline state is as of ``since``.

        A change is rejected as late if it predates ``since`` or a change already applied to the same
        policy. The rest are applied without validation: each upserts or deletes a whole row.
        """
        flagged_df = self._mark_late(self.feed_log.unseen(changes_df), since)
        accepted_df = policies.derive_targets(
            self.feed_log.settle(txn, flagged_df), self.site
        )
        snapshot = self.policies.snapshot()
        txn.replace(
            snapshot, history.apply_changes(snapshot.rows, accepted_df, POLICY_FEED)
        )
        self.history.extend(txn, accepted_df, POLICY_FEED)

    def _mark_late(self, changes_df: DataFrame, since: datetime) -> DataFrame:
        is_late = col(POLICY_FEED.time) < timestamp_ntz_lit(since)
        deduplicated_df = changes_df.distinct()
        if self.feed_log.applied.exists():
            position = struct(*POLICY_FEED.order)
            applied_by_policy = self.feed_log.applied.read().groupBy("policy_id")
            watermarks_df = applied_by_policy.agg(F.max(position).alias("_reached"))
            deduplicated_df = lookup_join(
                deduplicated_df, watermarks_df, ["policy_id"], like=changes_df
            )
            is_late |= (position < col("_reached")).eqNullSafe(True)
        return deduplicated_df.withColumn("is_late", is_late).drop("_reached")

    def record_outcomes(
        self, txn: Transaction, reports_df: DataFrame, versioned: bool = True
    ) -> None:
        """Merge run reports into the policy table and add a version for each reported policy.

        If ``versioned`` is false, only the policy table is written, which makes the step idempotent.
        """
        snapshot = self.policies.snapshot()
        updated_df = policies.record_outcomes(snapshot.rows, reports_df)
        txn.replace(snapshot, updated_df)
        if versioned:
            reported_df = updated_df.join(
                reports_df.select("policy_id").distinct(), "policy_id", "semi"
            )
            self.history.update(txn, reported_df, col("changed_at"))

    def record_progress(
        self,
        txn: Transaction,
        reports_df: DataFrame,
        policy_ids: Sequence[int],
        policies_per_file: int,
    ) -> None:
        """Like ``record_outcomes``, but for the small batch of policies that a run has just reported on.

        Only the files containing these policies or their open versions are rewritten, as small files in
        run order. Later batches then touch only small files too, so a run's total write volume is
        linear in its number of policies.
        """
        is_reported = col("policy_id").isin(list(policy_ids))
        chunking = Chunking(RUN_ORDER_COLUMNS, policies_per_file)
        policy_snapshot, open_snapshot = (
            (
                snapshot
                if snapshot.n_files < 2
                else snapshot.holding(lambda df: df.filter(is_reported))
            )
            for snapshot in (self.policies.snapshot(), self.history.open_partition())
        )
        updated_df = policies.record_outcomes(policy_snapshot.rows, reports_df)
        txn.replace(policy_snapshot, updated_df, chunking=chunking)
        end_times_df = reports_df.groupBy("policy_id").agg(
            F.max("reported_at").alias("ended_at")
        )
        versions_df = history.close_versions(
            open_snapshot.rows, end_times_df, ["policy_id"], heavy=()
        )
        new_versions_df = history.open_versions(
            updated_df.filter(is_reported), col("changed_at")
        )
        txn.replace(
            open_snapshot, versions_df.unionByName(new_versions_df), chunking=chunking
        )

    def announce(
        self, txn: Transaction, reports_df: DataFrame, policies_df: DataFrame
    ) -> None:
        """Append the notices generated from run reports, skipping any that are already stored.

        ``policies_df`` supplies the table names used in the notices.
        """
        notices_df = policies.notices(reports_df, policies_df, self.site)
        if self.notices.exists():
            notices_df = notices_df.join(
                self.notices.read(), ["outcome_id", "kind"], "anti"
            )
        txn.append(self.notices, notices_df)
