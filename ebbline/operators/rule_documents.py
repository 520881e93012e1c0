"""Parse, validate and lint the JSON rule documents in a DataFrame of policies.

A document has an archive section and a purge section::

    {"ARCHV_DTL": {"ARCHV_IN_DAYS": 30, "DATE_FILTER": "created_at", "COLUMN_FILTER": "stage = 3"},
     "PURGE_DTL": {"PURGE_IN_DAYS": 180, "DATE_FILTER": "archived_at"}}

All transformations here are projections: nothing is shuffled, and rule expressions are not evaluated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    when,
)

from ebbline.functions import json_text

ACTIONS = ("archive", "purge")

# JSON keys of the rule document format (case-sensitive).
SECTION_KEYS = {"archive": "ARCHV_DTL", "purge": "PURGE_DTL"}
DAYS_KEYS = {"archive": "ARCHV_IN_DAYS", "purge": "PURGE_IN_DAYS"}
DATE_KEY = "DATE_FILTER"
FILTER_KEY = "COLUMN_FILTER"
HOOK_KEY = "ARCHVL_PROC"


def _extract_section_nodes(action: str) -> Column:
    section = col(action)
    return struct(
        json_text.is_container(section).alias("present"),
        json_text.member(section, DAYS_KEYS[action]).alias("days"),
        json_text.member(section, DATE_KEY).alias("date"),
        json_text.member(section, FILTER_KEY).alias("filter"),
        json_text.member(section, HOOK_KEY).alias("hook"),
    )


def _extract_section_values(action: str) -> Column:
    days_node = col(f"{action}.days")
    filter_node = col(f"{action}.filter")
    days = json_text.whole_number(days_node)
    return struct(
        col(f"{action}.present"),
        days.alias("days"),
        json_text.scalar_text(col(f"{action}.date")).alias("date"),
        json_text.scalar_text(filter_node).alias("filter"),
        json_text.scalar_text(col(f"{action}.hook")).alias("hook"),
        (json_text.has_value(days_node) & days.isNull()).alias("days_ignored"),
        json_text.is_container(filter_node).alias("filter_ignored"),
    )


def with_parsed_rules(policies: DataFrame) -> DataFrame:
    """Parse ``rules_json`` and add its sections as the struct columns ``archive`` and ``purge``.

    Each struct has ``days``, ``date``, ``filter`` and ``hook``, which are null if missing or invalid;
    ``present``, which is false if the section is missing or a scalar; and ``days_ignored`` and
    ``filter_ignored``, which are true if a value was supplied but is invalid.
    """
    # Explode a one-element array so Spark does not inline the expensive JSON check downstream.
    document = explode(array(json_text.json_root(col("rules_json"))))
    sections = {
        action: json_text.member(col("_document"), SECTION_KEYS[action])
        for action in ACTIONS
    }
    return (
        policies.withColumn("_document", document)
        .withColumns(sections)
        .withColumns({action: _extract_section_nodes(action) for action in ACTIONS})
        .withColumns({action: _extract_section_values(action) for action in ACTIONS})
        .drop("_document")
    )


def _is_non_empty(field: str) -> Column:
    return expr(f"({field} != '') IS TRUE")


def has_active_hook() -> Column:
    """Return whether a non-empty hook overrides the policy's rules. Requires ``with_parsed_rules``."""
    return col("archive_enabled") & _is_non_empty("archive.hook")


def rule_error_code(action: str) -> Column:
    """Return the rule's validation error code, or null if valid. Requires ``with_parsed_rules``."""
    days = col(f"{action}.days")
    return (
        when(~col(f"{action}.present"), "SECTION_MISSING")
        .when(days <= 0, "DAYS_INVALID")
        .when(
            days.isNotNull() & ~_is_non_empty(f"{action}.date"), "DATE_COLUMN_MISSING"
        )
        .when(days.isNull() & ~_is_non_empty(f"{action}.filter"), "EMPTY_RULE")
    )


def _selection_mode(action: str) -> Column:
    return (
        when(col(f"{action}.days").isNull(), "filter")
        .when(_is_non_empty(f"{action}.filter"), "age_and_filter")
        .otherwise("age")
    )


def parse(policies: DataFrame) -> DataFrame:
    """Return one row per policy with its rule document flattened into typed columns."""
    return with_parsed_rules(policies).selectExpr(
        "policy_id",
        *[
            f"archive.{name} AS archive_{name}"
            for name in ("days", "date", "filter", "hook")
        ],
        *[f"purge.{name} AS purge_{name}" for name in ("days", "date", "filter")],
    )


def validate(policies: DataFrame) -> DataFrame:
    """Return one row per policy and enabled action with the rule's selection mode or error code."""
    hook_result = when(has_active_hook(), "hook")
    results = [
        when(
            col(f"{action}_enabled"),
            coalesce(hook_result, rule_error_code(action), _selection_mode(action)),
        ).alias(action)
        for action in ACTIONS
    ]
    results_by_action = expr("explode(map('archive', archive, 'purge', purge))")
    return (
        with_parsed_rules(policies)
        .select("policy_id", *results)
        .select("policy_id", results_by_action.alias("action", "result"))
        .filter("result IS NOT NULL")
    )


def _has_top_level_or(condition: Column) -> Column:
    """Return whether a SQL condition contains an OR outside string literals and parentheses.

    The text is tokenized into parentheses and one ``|`` per OR, then scanned while tracking the
    nesting depth.
    """
    without_literals = regexp_replace(condition, r"'[^']*+'|\|", " ")
    with_or_markers = regexp_replace(without_literals, r"(?i)(?<!\w)or(?!\w)", "|")
    tokens = regexp_extract_all(with_or_markers, lit(r"[()|]"), 0)

    def scan_token(acc: Column, token: Column) -> Column:
        depth_delta = when(token == "(", 1).when(token == ")", -1).otherwise(0)
        found = acc["found"] | ((token == "|") & (acc["depth"] <= 0))
        return struct((acc["depth"] + depth_delta).alias("depth"), found.alias("found"))

    return aggregate(tokens, expr("struct(0 AS depth, false AS found)"), scan_token)[
        "found"
    ]


def lint_rules(policies: DataFrame) -> DataFrame:
    """Return warnings for rules that are valid but probably do not behave as intended.

    * ``DAYS_IGNORED``: a days value such as ``"90d"`` is ignored, so the rule has no age limit.
    * ``FILTER_IGNORED``: a filter given as an array or object is ignored.
    * ``BARE_OR``: the filter has a top-level OR. Appended to the age predicate without parentheses,
      as other tools do, it would select recent rows.
    * ``EMPTY_HOOK``: an empty hook name is treated as no hook, so the standard rules still run.
    * ``PURGE_SKIPPED``: a hook also overrides the purge rule.
    * ``NEVER_KEPT``: rows are purged no later than they are archived.
    """
    checks = {}
    for action in ACTIONS:
        has_age_limit = col(f"{action}.days") > 0
        checks[action, "DAYS_IGNORED"] = col(f"{action}.days_ignored")
        checks[action, "FILTER_IGNORED"] = col(f"{action}.filter_ignored")
        checks[action, "BARE_OR"] = has_age_limit & _has_top_level_or(
            col(f"{action}.filter")
        )
    checks["archive", "EMPTY_HOOK"] = col("archive.hook") == ""
    checks["purge", "PURGE_SKIPPED"] = has_active_hook()
    checks["purge", "NEVER_KEPT"] = expr(
        "archive_enabled AND purge.days > 0 AND purge.days <= archive.days"
    )
    findings = [
        when(
            col(f"{action}_enabled") & check,
            expr(f"struct('{action}' AS action, '{warning_code}' AS hazard)"),
        )
        for (action, warning_code), check in checks.items()
    ]
    return (
        with_parsed_rules(policies)
        .select("policy_id", inline(array(*findings)))
        .filter("hazard IS NOT NULL")
    )
