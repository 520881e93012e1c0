"""Stateless routing of incoming rows to their target tables."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from ebbline.operators import policies, tiering
from ebbline.operators.rules import Policy
from ebbline.operators.tiering import Tiers
from ebbline.sources.changes import Transaction
from ebbline.sources.partitioning import Partitioning
from ebbline.sources.tables import Table, TieredTable


@dataclass(frozen=True)
class TierRouter:
    """Applies a retention policy at ingestion, so that backfilled rows bypass the live table or are dropped.

    ``clock`` is called once per batch. Missing tables are created with ``partitioning``.
    """

    tables: TieredTable
    policy: Policy
    clock: Callable[[], datetime] = datetime.now
    partitioning: Partitioning = Partitioning()

    def __call__(self, txn: Transaction, batch_df: DataFrame) -> None:
        incoming = Tiers(batch_df, tiering.create_empty_archive(batch_df))
        routed = tiering.apply_policy(incoming, self.policy, self.clock())
        if self.policy.archive:
            txn.append(self.tables.archive, routed.archive, self.partitioning)
        txn.append(self.tables.live, routed.live, self.partitioning)


@dataclass(frozen=True)
class RequestValidator:
    """Writes valid policy requests to ``accepted``, and invalid ones with their flags to ``quarantine``.

    ``read_policies`` is called once per batch, so each batch is validated against the current policies.
    """

    read_policies: Callable[[], DataFrame]
    accepted: Table
    quarantine: Table

    def __call__(self, txn: Transaction, batch_df: DataFrame) -> None:
        flagged_df = txn.pin(policies.flag_requests(batch_df, self.read_policies()))
        txn.append(
            self.accepted, flagged_df.filter("accepted").select(*batch_df.columns)
        )
        txn.append(self.quarantine, flagged_df.filter("NOT accepted").drop("accepted"))
