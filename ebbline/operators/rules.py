"""Dataclasses for a single policy's retention rules, and the Spark predicates they compile to."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, Row, SparkSession
from pyspark.sql.functions import expr, lit

from ebbline.errors import RetentionError
from ebbline.functions.clock import subtract_days, timestamp_ntz_lit, timestamp_ntz_sql
from ebbline.functions.names import quoted
from ebbline.operators.rule_documents import SECTION_KEYS, with_parsed_rules
from ebbline.sources.datasets import create_local_df

_SQL_TOKEN_PATTERN = re.compile(
    r"""
      '(?:[^'\\]|\\.)*' | `[^`]*` | --[^\n]* | /\*.*?\*/    # strings, names and comments stay as they are
    | "(?P<name>(?:[^"]|"")*)"
    | (?<![\w:`)\]]) :(?P<time>as_of|cutoff)\b              # but not a cast or a path into a variant
    """,
    re.DOTALL | re.VERBOSE,
)
_SUBQUERY_PATTERN = re.compile(r"\b(select|table|from)\b", re.IGNORECASE)


def may_contain_subquery(*expressions: str | None) -> bool:
    """Return whether any of the SQL expressions might contain a subquery."""
    return any(_SUBQUERY_PATTERN.search(sql or "") for sql in expressions)


def _compile_expression(sql: str, time_params: Mapping[str, datetime | None]) -> Column:
    """Compile Spark SQL, substituting ``time_params`` and treating double quotes as identifiers.

    This follows standard SQL. By default, Spark would parse ``"status" <> 'x'`` as a comparison of
    two string literals and select every row.
    """

    def rewrite_token(match: re.Match) -> str:
        if match["name"] is not None:
            return quoted(match["name"].replace('""', '"'))
        timestamp = time_params.get(match["time"])
        return timestamp_ntz_sql(timestamp) if timestamp else match[0]

    return expr(_SQL_TOKEN_PATTERN.sub(rewrite_token, sql))


@dataclass(frozen=True)
class Rule:
    """A retention rule selecting rows whose ``date`` is over ``days`` old and that match ``filter``.

    Either the age limit or the filter may be omitted. ``date`` is a column or expression and
    ``filter`` is a predicate; both are Spark SQL and are executed as trusted code. They may reference
    the run timestamp as ``:as_of`` and the rule's cutoff as ``:cutoff``.
    """

    days: int | None = None
    date: str | None = None
    filter: str | None = None

    def __post_init__(self) -> None:
        if self.days is None:
            if not self.filter:
                raise RetentionError("EMPTY_RULE", "a rule needs an age or a filter")
        elif self.days <= 0:
            raise RetentionError(
                "DAYS_INVALID", f"an age must be positive, not {self.days} days"
            )
        elif not self.date:
            raise RetentionError(
                "DATE_COLUMN_MISSING", "an age needs a date to be measured from"
            )

    @property
    def consults_tables(self) -> bool:
        """Whether the rule may contain a subquery and so depend on data outside the current row."""
        return may_contain_subquery(self.date, self.filter)

    def cutoff(self, as_of: datetime) -> datetime | None:
        """Return the exclusive upper bound on a selected row's date, or None without an age limit."""
        return None if self.days is None else subtract_days(as_of, self.days)

    def day(self, as_of: datetime) -> Column:
        """Return the rule's ``date`` expression cast to a calendar date."""
        return self._read(self.date, as_of).cast("date")

    def is_old(self, as_of: datetime) -> Column:
        """Return whether a row is older than the cutoff; always true without an age limit."""
        cutoff = self.cutoff(as_of)
        return (
            self._read(self.date, as_of) < timestamp_ntz_lit(cutoff)
            if cutoff
            else lit(True)
        )

    def meets_filter(self, as_of: datetime) -> Column:
        """Return the filter as a self-contained predicate; always true without a filter."""
        return self._read(self.filter, as_of) if self.filter else lit(True)

    def condition(self, as_of: datetime) -> Column:
        """Return a predicate that is true for rows the rule selects and false or null otherwise."""
        return self.is_old(as_of) & self.meets_filter(as_of)

    def _read(self, sql: str, as_of: datetime) -> Column:
        return _compile_expression(sql, {"as_of": as_of, "cutoff": self.cutoff(as_of)})


@dataclass(frozen=True)
class Policy:
    """The retention policy for one table. A rule set to None is disabled.

    The purge rule applies to the archive table if there is an archive rule, and to the live table
    otherwise. A hook overrides both rules.
    """

    archive: Rule | None = None
    purge: Rule | None = None
    hook: str | None = None

    @property
    def consults_tables(self) -> bool:
        """Whether either rule may contain a subquery."""
        return any(rule.consults_tables for rule in (self.archive, self.purge) if rule)

    @classmethod
    def from_row(cls, row: Row, strict: bool = False) -> Policy:
        """Build a policy from a ``with_parsed_rules`` row, raising if an enabled rule is invalid.

        Malformed days or filter values are ignored, so the rule may select more rows than intended.
        With ``strict``, they raise an error instead.
        """
        if row.archive_enabled and row.archive.hook:
            return cls(hook=row.archive.hook)
        return cls(
            archive=(
                _build_rule(row.archive, "archive", strict)
                if row.archive_enabled
                else None
            ),
            purge=(
                _build_rule(row.purge, "purge", strict) if row.purge_enabled else None
            ),
        )

    @classmethod
    def from_document(
        cls,
        spark: SparkSession,
        document: str,
        *,
        archive: bool = False,
        purge: bool = False,
    ) -> Policy:
        """Build a policy from a JSON rule document with the given actions enabled."""
        row = {
            "rules_json": document,
            "archive_enabled": archive,
            "purge_enabled": purge,
        }
        schema = "rules_json string, archive_enabled boolean, purge_enabled boolean"
        return cls.from_row(
            with_parsed_rules(create_local_df(spark, [row], schema)).collect()[0]
        )


def _build_rule(section: Row, action: str, strict: bool) -> Rule:
    section_key = SECTION_KEYS[action]
    if not section.present:
        raise RetentionError(
            "SECTION_MISSING", f"the rule document has no {section_key} section"
        )
    if strict and section.days_ignored:
        raise RetentionError(
            "DAYS_INVALID", f"the days in {section_key} are not a whole number"
        )
    if strict and section.filter_ignored:
        raise RetentionError(
            "FILTER_INVALID", f"the filter in {section_key} is not text"
        )
    try:
        return Rule(section.days, section.date, section.filter)
    except RetentionError as error:
        raise RetentionError(error.code, f"in {section_key}, {error.detail}") from None
