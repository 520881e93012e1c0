"""The retention job: apply every active policy, record its outcome, and deactivate failed policies.

A run persists its ``as_of`` timestamp and worklist at startup, then processes the policies in waves.
A wave is a contiguous batch of the worklist in which no two policies share a table, so they can run
in parallel and still see the writes of all earlier policies. A wave's table writes, statuses, history,
reports and notices are committed in one transaction, which also marks the next wave as running. Each
policy is therefore applied and reported exactly once, no matter how often the run is interrupted.
"""

from __future__ import annotations

import hashlib
import logging
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import partial
from itertools import chain, islice, pairwise

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.types import StructType

from ebbline.errors import RetentionError
from ebbline.functions.clock import timestamp_ntz_lit
from ebbline.model import COMPLETED, FAILED, NOTICE_SCHEMA, POLICY_SCHEMA, RUNNING, Site
from ebbline.operators import policies
from ebbline.operators.rule_documents import with_parsed_rules
from ebbline.operators.rules import Policy, may_contain_subquery
from ebbline.parallel import run_in_parallel
from ebbline.plans import retention
from ebbline.plans.hooks import Hooks
from ebbline.plans.policy_store import PolicyStore
from ebbline.plans.retention import RetentionResult
from ebbline.sources.changes import Transaction
from ebbline.sources.datasets import count_rows_per_df, create_local_df, create_paged_df
from ebbline.sources.partitioning import Partitioning
from ebbline.sources.tables import TableDefinition, Table, TieredTable
from ebbline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "outcome_id bigint, run_position bigint, policy_id bigint, state string,"
    " reported_at timestamp_ntz, reason string, system_error string, archive_created boolean,"
    " view_created boolean, moved_rows bigint, purged_rows bigint, run_name string"
)

# Outcome of a policy that the run did not process.
SKIPPED = "SKIPPED"

# Maximum number of worklist rows collected to the driver at a time.
PAGE_ROWS = 1000

_POLICIES_PER_COUNT = 50
_RUN_PARTITIONING = Partitioning.by("run_name")

# Matches the Spark errors raised when a job is cancelled or exhausts its retries after executor loss.
_CLUSTER_FAILURE_PATTERN = re.compile(
    "SPARK_JOB_CANCELLED|SparkContext was shut|ExecutorLostFailure|FetchFailed"
)


def resolve_policy_tables(
    warehouse: Warehouse, policy: Row, site: Site = Site(), distinct_view: bool = True
) -> TieredTable:
    """Resolve a policy row to its tiered table. Raise ``RetentionError`` if it has no source table."""
    if not policy.source_table:
        raise RetentionError("SOURCE_MISSING", "the policy names no table")
    source = archive = (policy.source_catalog, policy.source_schema)
    if policy.archive_enabled:
        archive = (
            (
                site.archive_catalog
                if policy.archive_catalog is None
                else policy.archive_catalog
            ),
            (
                site.archive_schema
                if policy.archive_schema is None
                else policy.archive_schema
            ),
        )
    return warehouse.tiered(policy.source_table, source, archive, distinct_view)


@dataclass(frozen=True)
class _Outcome:
    """A policy's state and result. A ``RetentionError`` sets ``reason``; other errors set ``system_error``."""

    state: str
    effect: RetentionResult = RetentionResult()
    reason: str | None = None
    system_error: str | None = None


# Pairs of (worklist row, outcome to report).
_Reports = list[tuple[Row, _Outcome]]


@dataclass(frozen=True)
class RetentionRun:
    """A named, resumable run over the policies in ``store``.

    ``width`` is the maximum number of concurrent policies. ``strict_rules`` fails policies with invalid
    days or filter values instead of ignoring those values. ``report_clock`` supplies the timestamp of
    each status update, which defaults to the run's ``as_of``. If ``distinct_views`` is false, the views
    that the run creates are not deduplicated; this is required for tables with map or variant columns.
    ``policies_per_file`` is the number of policies per file when statuses are written.
    """

    store: PolicyStore
    name: str
    hooks: Hooks = field(default_factory=Hooks)
    width: int = 8
    strict_rules: bool = False
    report_clock: Callable[[], datetime] | None = None
    distinct_views: bool = True
    policies_per_file: int = 64

    @property
    def _warehouse(self) -> Warehouse:
        return self.store.warehouse

    @property
    def _worklists(self) -> Table:
        return self._warehouse.table("retention_worklists")

    @property
    def _reports(self) -> Table:
        return self._warehouse.table("retention_reports")

    def run(
        self, as_of: datetime, should_stop: Callable[[], bool] = lambda: False
    ) -> bool:
        """Start the run at ``as_of``, or resume it if it has already been started."""
        if self._warehouse.apply(f"run {self.name}: start", self._start, as_of):
            return self._proceed(0, 0, should_stop)
        return self.resume(should_stop)

    def resume(self, should_stop: Callable[[], bool] = lambda: False) -> bool:
        """Resume from the persisted state until the run finishes or ``should_stop`` returns true between waves.

        Returns whether the run is finished.
        """
        self._warehouse.recover()
        if not self._warehouse.is_applied(f"run {self.name}: start"):
            raise RetentionError(
                "RUN_UNKNOWN", f"no run named {self.name} has been started"
            )
        return self._proceed(*self._progress(), should_stop)

    def worklist(self) -> DataFrame:
        """Return the policies that were active at startup, with their position and the run's ``as_of``."""
        return self._worklists.read().filter(col("run_name") == self.name)

    def reports(self) -> DataFrame:
        """Return the run's reports so far: one when a policy starts and one when it ends."""
        return self._reports.read().filter(col("run_name") == self.name)

    def outcomes(self) -> DataFrame:
        """Return the stored policies with their ``outcome`` (``SKIPPED`` if none) and moved and purged row counts."""
        end_reports_df = self.reports().filter(col("state") != RUNNING)
        results_df = end_reports_df.selectExpr(
            "policy_id", "state AS outcome", "moved_rows", "purged_rows"
        )
        count_columns = {
            name: expr(f"if(outcome IS NULL, 0, {name})")
            for name in ("moved_rows", "purged_rows")
        }
        joined_df = self.store.policies.read().join(results_df, "policy_id", "left")
        return joined_df.withColumns(count_columns).fillna({"outcome": SKIPPED})

    def account(self) -> DataFrame:
        """Return ``outcomes`` with the current ``live_rows`` and ``archive_rows`` counts (null for a missing table)."""
        schema = "policy_id bigint, live_rows bigint, archive_rows bigint"
        return self.outcomes().join(
            create_paged_df(self._warehouse.spark, self._table_sizes(), schema),
            "policy_id",
            "left",
        )

    def _table_sizes(self) -> Iterator[dict]:
        policy_rows = self.store.policies.read().toLocalIterator()
        while batch := {
            row.policy_id: self._stored_tiers(row)
            for row in islice(policy_rows, _POLICIES_PER_COUNT)
        }:
            tables = {
                table.sql: table for tiers in batch.values() for table in tiers.values()
            }
            row_counts = dict(
                zip(
                    tables,
                    count_rows_per_df([table.read() for table in tables.values()]),
                )
            )
            for policy_id, tiers in batch.items():
                yield {"policy_id": policy_id} | {
                    f"{tier}_rows": row_counts[table.sql]
                    for tier, table in tiers.items()
                }

    def _stored_tiers(self, policy: Row) -> dict[str, Table]:
        try:
            tables = self._tables(policy)
        except RetentionError:
            return {}
        return {
            tier: table
            for tier, table in (("live", tables.live), ("archive", tables.archive))
            if table.exists()
        }

    def _start(self, txn: Transaction, as_of: datetime) -> bool:
        policies_df = policies.derive_targets(
            self.store.policies.read(), self.store.site
        )
        run_columns = {"as_of": timestamp_ntz_lit(as_of), "run_name": lit(self.name)}
        txn.append(
            self._worklists,
            policies.worklist(policies_df).withColumns(run_columns),
            _RUN_PARTITIONING,
        )
        if not self._reports.exists():
            txn.create_table(
                self._reports,
                TableDefinition(StructType.fromDDL(REPORT_SCHEMA), _RUN_PARTITIONING),
            )
        if not self.store.notices.exists():
            txn.create_table(
                self.store.notices, TableDefinition(StructType.fromDDL(NOTICE_SCHEMA))
            )
        return True

    def _proceed(
        self, last_started: int, last_finished: int, should_stop: Callable[[], bool]
    ) -> bool:
        for wave, next_wave in pairwise(chain(self._waves(after=last_finished), [[]])):
            txn_prefix = (
                f"run {self.name}: {wave[0].run_position} to {wave[-1].run_position}"
            )
            if wave[0].run_position == last_finished + 1:
                if should_stop():
                    return False
                if start_reports := _build_start_reports(wave, last_started):
                    self._warehouse.apply(
                        f"{txn_prefix} begin", self._report, start_reports
                    )
            next_reports = (
                _build_start_reports(next_wave, last_started) if next_wave else None
            )
            if not self._warehouse.apply(
                f"{txn_prefix} end", self._apply_wave, wave, next_reports, should_stop
            ):
                return False
        return True

    def _progress(self) -> tuple[int, int]:
        """Return the worklist positions of the last started and last finished policies."""
        finished_position = when(col("state") != RUNNING, col("run_position"))
        last_started, last_finished = (
            self.reports()
            .agg(F.max("run_position"), F.max(finished_position))
            .collect()[0]
        )
        return last_started or 0, last_finished or 0

    def _items(self, after: int) -> Iterator[Row]:
        while True:
            in_page = col("run_position").between(after + 1, after + PAGE_ROWS)
            page = with_parsed_rules(self.worklist().filter(in_page)).collect()
            yield from sorted(page, key=lambda item: item.run_position)
            if len(page) < PAGE_ROWS:
                return
            after += PAGE_ROWS

    def _waves(self, after: int) -> Iterator[list[Row]]:
        wave, wave_tables, wave_closed = [], set(), False
        for item in self._items(after):
            item_tables = self._names_touched(item)
            is_exclusive = self._may_reach_any_table(item)
            if wave and (
                wave_closed
                or is_exclusive
                or len(wave) >= self.width
                or item_tables & wave_tables
            ):
                yield wave
                wave, wave_tables = [], set()
            wave.append(item)
            wave_tables = wave_tables | item_tables
            wave_closed = is_exclusive
        if wave:
            yield wave

    def _tables(self, item: Row) -> TieredTable:
        return resolve_policy_tables(
            self._warehouse, item, self.store.site, self.distinct_views
        )

    def _names_touched(self, item: Row) -> set[str]:
        try:
            tables = self._tables(item)
        except RetentionError:
            return set()
        return {
            tables.live.sql,
            *((tables.archive.sql, tables.view.sql) if item.archive_enabled else ()),
        }

    def _may_reach_any_table(self, item: Row) -> bool:
        has_subquery = may_contain_subquery(
            item.archive.date, item.archive.filter, item.purge.date, item.purge.filter
        )
        return has_subquery or (
            item.archive_enabled and self.hooks.is_sql(item.archive.hook)
        )

    def _apply_wave(
        self,
        txn: Transaction,
        wave: Sequence[Row],
        next_reports: _Reports | None,
        should_stop: Callable[[], bool],
    ) -> bool:
        """Execute a wave, record its outcomes and the next wave's start reports, and return whether to continue."""
        branches = [txn.branch() for _ in wave]
        tasks = [
            partial(_try_policy_step, item, partial(self._stage, branch, item))
            for branch, item in zip(branches, wave)
        ]
        end_reports = []
        for item, branch, outcome in zip(
            wave, branches, run_in_parallel(self._warehouse.spark, tasks)
        ):
            if outcome.state == COMPLETED:
                outcome = _try_policy_step(
                    item, partial(_merge_branch, txn, branch, outcome.effect)
                )
            end_reports.append((item, outcome))
        stop_requested = next_reports is not None and should_stop()
        self._report(txn, end_reports + ([] if stop_requested else next_reports or []))
        return not stop_requested

    def _stage(self, branch: Transaction, item: Row) -> RetentionResult:
        tables = self._tables(item)
        retention.require_source(tables)
        policy = Policy.from_row(item, self.strict_rules)
        if self.hooks.is_sql(policy.hook):
            return self._run_script_once(item, tables, policy)
        result = self.hooks.apply_policy(branch, tables, policy, item.as_of)
        self._protect_current_policies(branch, tables.live)
        branch.stage()
        return result

    def _run_script_once(
        self, item: Row, tables: TieredTable, policy: Policy
    ) -> RetentionResult:
        """Run a SQL hook at most once.

        SQL hooks write immediately and are not safe to retry, so both start and completion are recorded.
        """
        txn_name = f"run {self.name}: {item.run_position} script"
        if not self._warehouse.is_applied(txn_name):
            if not self._warehouse.apply(f"{txn_name} started", lambda txn: True):
                raise RetentionError(
                    "HOOK_INTERRUPTED",
                    "the run stopped during its SQL; check what that has written",
                )
            self._warehouse.apply(
                txn_name, self.hooks.apply_policy, tables, policy, item.as_of
            )
        return RetentionResult(moved_rows=None, purged_rows=None)

    def _protect_current_policies(self, branch: Transaction, live: Table) -> None:
        """Reject retention on the policy table or the open history partition, which the run itself rewrites.

        The rest of the history table may be placed under retention.
        """
        history = self.store.history
        if live.sql == self.store.policies.sql or (
            live.sql == history.table.sql and branch.replaces(history.open_partition())
        ):
            raise RetentionError(
                "CONTROL_TABLE", f"the run itself writes these rows of {live}"
            )

    def _report(self, txn: Transaction, reports: _Reports) -> None:
        items, outcomes = zip(*reports)
        reported_at = self.report_clock() if self.report_clock else items[0].as_of
        rows = [
            {
                "outcome_id": _outcome_id(self.name, item.policy_id, outcome.state),
                "run_name": self.name,
                "run_position": item.run_position,
                "policy_id": item.policy_id,
                "state": outcome.state,
                "reported_at": reported_at,
                "reason": outcome.reason,
                "system_error": outcome.system_error,
                **asdict(outcome.effect),
            }
            for item, outcome in reports
        ]
        reports_df = create_local_df(
            self._warehouse.spark, rows, REPORT_SCHEMA
        ).coalesce(1)
        self.store.record_progress(
            txn, reports_df, [item.policy_id for item in items], self.policies_per_file
        )
        txn.append(self._reports, reports_df)
        if any(
            outcome.state == FAILED or outcome.effect.archive_created
            for outcome in outcomes
        ):
            policies_df = create_local_df(
                self._warehouse.spark, [item.asDict() for item in items], POLICY_SCHEMA
            )
            txn.append(
                self.store.notices,
                policies.notices(
                    reports_df, policies_df, self.store.site, heavy=()
                ).coalesce(1),
            )


def _build_start_reports(wave: Sequence[Row], last_started: int) -> _Reports:
    """Build a ``RUNNING`` report for each policy in the wave that is not yet marked as running."""
    return [
        (item, _Outcome(RUNNING)) for item in wave if item.run_position > last_started
    ]


def _merge_branch(
    txn: Transaction, branch: Transaction, effect: RetentionResult
) -> RetentionResult:
    txn.adopt(branch)
    return effect


def _try_policy_step(item: Row, step: Callable[[], RetentionResult]) -> _Outcome:
    """Run one step of a policy and return its outcome.

    Any exception fails the policy, except for cluster failures. Those are re-raised so that the run
    stops and can be resumed without deactivating any policy.
    """
    try:
        return _Outcome(COMPLETED, step())
    except Exception as error:
        if _CLUSTER_FAILURE_PATTERN.search(str(error)):
            raise
        log.warning("policy %s failed", item.policy_id, exc_info=error)
        if isinstance(error, RetentionError):
            return _Outcome(FAILED, reason=_format_error_message(error))
        return _Outcome(FAILED, system_error=_format_error_message(error))


def _outcome_id(run_name: str, policy_id: int, state: str) -> int:
    """Return a deterministic 63-bit ID hashed from the run name, policy ID and state."""
    digest = hashlib.sha256(f"{run_name}\n{policy_id}\n{state}".encode()).digest()
    return int.from_bytes(digest[:8], "big") >> 1


def _format_error_message(error: Exception) -> str:
    """Return the full error message without the stack trace, which is only logged."""
    cause = getattr(error, "java_exception", None)
    message = (
        cause.getMessage()
        if cause is not None
        else str(error).partition("\n\nJVM stacktrace:")[0]
    )
    return (message or type(error).__name__).strip()
