import pytest

from ebbline import Policy, RetentionError, Rule
from ebbline.operators import rule_documents
from tests.support import to_multiset, policy_frame, policy_row, shuffles

DATE_SECTION = {"DATE_FILTER": "changed_at"}
FILTER_SECTION = {"COLUMN_FILTER": "stage = 2"}

# (section, default-mode result, strict-mode result). DAYS is a placeholder for the action's days key.
SECTION_CASES = [
    (7, "SECTION_MISSING", "SECTION_MISSING"),
    (None, "SECTION_MISSING", "SECTION_MISSING"),
    ({}, "EMPTY_RULE", "EMPTY_RULE"),
    (DATE_SECTION, "EMPTY_RULE", "EMPTY_RULE"),
    ([{"DAYS": 90, **DATE_SECTION}], "EMPTY_RULE", "EMPTY_RULE"),
    ({"DAYS": 0, **DATE_SECTION}, "DAYS_INVALID", "DAYS_INVALID"),
    ({"DAYS": -5, **FILTER_SECTION}, "DAYS_INVALID", "DAYS_INVALID"),
    (
        {"DAYS": 90, "DATE_FILTER": "", **FILTER_SECTION},
        "DATE_COLUMN_MISSING",
        "DATE_COLUMN_MISSING",
    ),
    ({"DAYS": "90", **DATE_SECTION}, "age", "age"),
    ({"DAYS": None, **DATE_SECTION, **FILTER_SECTION}, "filter", "filter"),
    ({"DAYS": 90.5, **DATE_SECTION, **FILTER_SECTION}, "filter", "DAYS_INVALID"),
    (
        {"DAYS": 90, **DATE_SECTION, "COLUMN_FILTER": ["stage = 2"]},
        "age",
        "FILTER_INVALID",
    ),
    (
        {"DAYS": 90, **DATE_SECTION, **FILTER_SECTION, "ARCHVL_PROC": ""},
        "age_and_filter",
        "age_and_filter",
    ),
]


def policies_with_sections(spark, action):
    rows = []
    for policy_id, (section, _, _) in enumerate(SECTION_CASES):
        row = policy_row(policy_id, "t", {rule_documents.SECTION_KEYS[action]: section})
        row["rules_json"] = row["rules_json"].replace(
            "DAYS", rule_documents.DAYS_KEYS[action]
        )
        rows.append(row)
    return policy_frame(spark, *rows)


def classify_rule(row, action, strict):
    try:
        rule = getattr(Policy.from_row(row, strict), action)
    except RetentionError as error:
        return error.code
    return "_and_".join(
        name for name, value in (("age", rule.days), ("filter", rule.filter)) if value
    )


@pytest.mark.parametrize("action", rule_documents.ACTIONS)
def test_dataframe_and_single_policy_validation_agree(spark, action):
    policies = policies_with_sections(spark, action)
    expected = [
        (policy_id, action, result)
        for policy_id, (_, result, _) in enumerate(SECTION_CASES)
    ]
    assert to_multiset(rule_documents.validate(policies)) == to_multiset(expected)
    for row in rule_documents.with_parsed_rules(policies).collect():
        results = (classify_rule(row, action, False), classify_rule(row, action, True))
        assert results == SECTION_CASES[row.policy_id][1:]


def test_hook_overrides_both_rules_only_when_archiving_is_enabled(spark):
    rules = {"ARCHV_DTL": {"ARCHVL_PROC": "mine"}, "PURGE_DTL": {}}
    policies = policy_frame(
        spark,
        policy_row(1, "t", rules),
        policy_row(2, "t", rules, archive_enabled=False),
    )
    assert to_multiset(rule_documents.validate(policies)) == to_multiset(
        [(1, "archive", "hook"), (1, "purge", "hook"), (2, "purge", "EMPTY_RULE")]
    )
    assert shuffles(rule_documents.validate(policies)) == 0


def test_disabled_section_is_ignored(spark):
    document = '{"ARCHV_DTL": {"ARCHV_IN_DAYS": 0}, "PURGE_DTL": {"COLUMN_FILTER": "stage = 2"}}'
    assert Policy.from_document(spark, document, purge=True) == Policy(
        purge=Rule(filter="stage = 2")
    )


def test_lint_flags_or_operator_only_outside_quotes_and_parentheses(spark):
    bare_or_filters = [
        "a = 1 or b = 2",
        "(a) OR (b)",
        "a = '('OR(b)",
        "a = 'it''s'\nOr b",
    ]
    safe_filters = [
        "(a OR b) AND c",
        "((a) OR (b))",
        "a = 'x OR y'",
        "colOR = OR_2",
        "a || b = c",
    ]
    rows = [
        policy_row(
            policy_id,
            "t",
            {
                "PURGE_DTL": {
                    "PURGE_IN_DAYS": 9,
                    **DATE_SECTION,
                    "COLUMN_FILTER": condition,
                }
            },
        )
        for policy_id, condition in enumerate(bare_or_filters + safe_filters)
    ]
    assert to_multiset(
        rule_documents.lint_rules(policy_frame(spark, *rows))
    ) == to_multiset(
        [(policy_id, "purge", "BARE_OR") for policy_id in range(len(bare_or_filters))]
    )
