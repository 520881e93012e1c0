"""Catch up on a retention backlog in resumable batches."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from datetime import date, datetime, time

from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ebbline.operators.rules import Policy, Rule
from ebbline.plans import retention
from ebbline.plans.binding import bind_table
from ebbline.sources.changes import Transaction
from ebbline.sources.datasets import create_local_df
from ebbline.sources.tables import TableDefinition, Table, TieredTable
from ebbline.sources.warehouse import Warehouse

LEDGER_SCHEMA = (
    "drain string, budget bigint, round_no int, first_day date, last_day date,"
    " purged_rows bigint, backlog_left bigint"
)


def run_schedule(
    warehouse: Warehouse,
    name: str,
    tables: TieredTable,
    policy: Policy,
    run_times: Iterable[datetime],
) -> None:
    """Apply a policy at each of ``run_times`` chronologically, skipping runs already committed under ``name``."""
    for as_of in sorted(run_times):
        warehouse.apply(
            f"{name} at {as_of}", retention.apply_policy, tables, policy, as_of
        )


@dataclass(frozen=True)
class _PurgeBatch:
    """A range of consecutive backlog days deleted in one transaction."""

    first_day: date
    last_day: date
    purged_rows: int
    backlog_left: int


def _split_into_batches(
    daily_counts: Sequence[tuple[date, int]], max_rows: int
) -> Iterator[_PurgeBatch]:
    """Group days, oldest first, into batches of at most ``max_rows`` rows; a larger day forms its own batch."""
    remaining_rows = sum(count for _, count in daily_counts)
    first_day, last_day, batch_rows = None, None, 0
    for day, count in daily_counts:
        if batch_rows and batch_rows + count > max_rows:
            remaining_rows -= batch_rows
            yield _PurgeBatch(first_day, last_day, batch_rows, remaining_rows)
            batch_rows = 0
        first_day = first_day if batch_rows else day
        last_day = day
        batch_rows = batch_rows + count
    if batch_rows:
        yield _PurgeBatch(first_day, last_day, batch_rows, 0)


@dataclass(frozen=True)
class BacklogPurge:
    """An age-based purge that deletes about ``share`` of its backlog per batch, oldest days first.

    Each batch is committed together with its row in ``ledger``, the only state needed to resume.
    On a date-partitioned table, a batch reads only the partitions for its own days.
    """

    warehouse: Warehouse
    name: str
    table: Table
    ledger: Table
    rule: Rule
    as_of: datetime
    share: float = 0.25

    def run(self, should_stop: Callable[[], bool] = lambda: False) -> bool:
        """Purge batches until done or ``should_stop`` returns true; return whether the backlog is cleared."""
        if self.rule.days is None:
            raise ValueError("only a rule with an age can be drained day by day")
        self.warehouse.recover()
        definition = TableDefinition(StructType.fromDDL(LEDGER_SCHEMA))
        self.warehouse.spark.sql(definition.create_statement(self.ledger))
        daily_counts = self._backlog_by_day()
        ledger_df = self.ledger.read().filter(col("drain") == self.name)
        max_rows, completed_batches = ledger_df.agg(
            F.max("budget"), F.count("*")
        ).collect()[0]
        max_rows = max_rows or math.ceil(
            self.share * sum(count for _, count in daily_counts)
        )
        for batch_number, batch in enumerate(
            _split_into_batches(daily_counts, max_rows), completed_batches + 1
        ):
            if should_stop():
                return False
            ledger_entry = {
                "drain": self.name,
                "budget": max_rows,
                "round_no": batch_number,
                **asdict(batch),
            }
            self.warehouse.apply(
                f"drain {self.name} #{batch_number}", self._delete, batch, ledger_entry
            )
        return True

    def _backlog_by_day(self) -> list[tuple[date, int]]:
        """Return the number of due rows per day. The result has one row per date, so it is safe to collect."""
        cutoff = self.rule.cutoff(self.as_of)
        table = bind_table(self.table, self.rule)
        candidates_df = table.rows_with_file(
            lambda layout: layout.between(self.rule.date, last=cutoff)
        )
        due_df = candidates_df.filter(self.rule.condition(self.as_of))
        return sorted(
            map(
                tuple,
                due_df.groupBy(self.rule.day(self.as_of).alias("day"))
                .count()
                .collect(),
            )
        )

    def _delete(self, txn: Transaction, batch: _PurgeBatch, ledger_entry: dict) -> None:
        batch_end = datetime.combine(batch.last_day, time.max)
        in_batch = self.rule.condition(self.as_of) & (
            self.rule.day(self.as_of) <= batch.last_day
        )
        table = bind_table(self.table, self.rule)
        selection = table.select(
            in_batch, lambda layout: layout.between(self.rule.date, last=batch_end)
        )
        txn.delete(selection)
        ledger_row = ledger_entry | {"purged_rows": selection.taken_rows}
        txn.append(
            self.ledger,
            create_local_df(self.warehouse.spark, [ledger_row], LEDGER_SCHEMA),
        )
