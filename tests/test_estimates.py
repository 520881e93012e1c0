"""Validate the estimation jobs against exact results and held-out runs."""

import math
from bisect import bisect_left, bisect_right

import pytest

from ebbline.queries import history_reports, planning
from tests.support import connect_duckdb

BOTH_TIERS_SQL = """(
    SELECT 'live' AS tier, * FROM batch_log
    UNION ALL BY NAME SELECT 'archive' AS tier, * FROM batch_log_archv)"""
RUNS_SQL = """(
    SELECT policy_id, valid_from, max(starts_with(status, 'FAILED')::INTEGER) AS failed
    FROM policy_history
    WHERE last_run_at = valid_from AND (status = 'COMPLETED' OR starts_with(status, 'FAILED'))
    GROUP BY ALL)"""


@pytest.fixture(params=["sf0.1", "harsh"])
def folder(request, data_dir, harsh_dir):
    return harsh_dir if request.param == "harsh" else data_dir / request.param


def query_by_first_column(directory, sql):
    return {row[0]: row[1:] for row in connect_duckdb(directory).sql(sql).fetchall()}


def test_age_quantiles_are_within_one_percent_rank_error(spark, folder):
    timestamps_by_group = query_by_first_column(
        folder,
        f"""SELECT (tier, source_system), list(changed_at ORDER BY changed_at) FROM {BOTH_TIERS_SQL}
        WHERE changed_at IS NOT NULL GROUP BY ALL""",
    )
    for tier, system, row_count, *cutoffs in planning.age_quantiles_approx(
        spark, str(folder)
    ).collect():
        (timestamps,) = timestamps_by_group.pop((tier, system))
        assert row_count == len(timestamps)
        for quantile, cutoff in zip((0.1, 0.5, 0.9), cutoffs):
            lower_rank = bisect_left(timestamps, cutoff)
            upper_rank = bisect_right(timestamps, cutoff)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.01) * row_count + 1
                and upper_rank >= (quantile - 0.01) * row_count - 1
            )
    assert not timestamps_by_group


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact = query_by_first_column(
        folder,
        f"""SELECT period, count(*), count(DISTINCT batch_id), count(DISTINCT feed_id)
        FROM {BOTH_TIERS_SQL}, unnest(['all', coalesce(strftime(changed_at, '%Y-%m'), 'undated')]) AS p(period)
        GROUP BY period""",
    )
    for period, row_count, *estimates in planning.distinct_counts_approx(
        spark, str(folder)
    ).collect():
        exact_row_count, *distinct_counts = exact.pop(period)
        assert row_count == exact_row_count
        assert estimates == pytest.approx(distinct_counts, rel=0.05)
    assert not exact


def test_heavy_hitters_include_frequent_feeds_and_exclude_rare_ones(spark, folder):
    exact = query_by_first_column(
        folder,
        """SELECT feed_id, count(*) FROM batch_log
        WHERE feed_id IS NOT NULL AND changed_at < TIMESTAMP '2024-10-02 12:00:00' GROUP BY ALL""",
    )
    total = sum(row_count for (row_count,) in exact.values())
    heavy_hitters = dict(planning.heavy_feeds_approx(spark, str(folder)).collect())
    assert {
        feed for feed, (row_count,) in exact.items() if row_count >= 0.01 * total
    } <= heavy_hitters.keys()
    for feed, estimate in heavy_hitters.items():
        assert exact[feed][0] >= 0.005 * total >= abs(estimate - exact[feed][0])


def test_sampled_outcome_counts_are_within_six_standard_deviations(spark, folder):
    exact = query_by_first_column(
        folder,
        """SELECT CASE WHEN (stage = 2 AND status = 'Processed') IS NOT TRUE THEN 'live'
            WHEN changed_at < TIMESTAMP '2024-01-01 12:00:00' THEN 'purged'
            WHEN changed_at < TIMESTAMP '2024-10-02 12:00:00' THEN 'archived' ELSE 'live' END, count(*)
        FROM batch_log GROUP BY ALL""",
    )
    outcomes = planning.sampled_dry_run(spark, str(folder)).collect()
    assert len(outcomes) == 3
    for outcome, sample_count, estimate in outcomes:
        (row_count,) = exact[outcome]
        assert (
            estimate
            == 10 * sample_count
            == pytest.approx(row_count, abs=18 * math.sqrt(row_count))
        )


@pytest.mark.parametrize(("scale", "allowance"), [("sf0.1", 0.0), ("sf0.01", 0.02)])
def test_failure_risk_is_no_worse_than_base_rate_on_held_out_runs(
    spark, data_dir, scale, allowance
):
    dataset_dir = data_dir / scale
    per_policy_sql = f"SELECT policy_id, count(*), sum(failed) FROM {RUNS_SQL} WHERE valid_from {{}} GROUP BY ALL"
    training = query_by_first_column(
        dataset_dir, per_policy_sql.format("< TIMESTAMP '2024-10-01'")
    )
    held_out = query_by_first_column(
        dataset_dir, per_policy_sql.format(">= TIMESTAMP '2024-10-01'")
    )
    predictions = history_reports.policy_failure_risk(spark, str(dataset_dir)).collect()
    assert {row[0]: row[1:3] for row in predictions} == training
    assert all(0 <= row.risk <= 1 for row in predictions)

    def compute_brier_score(risks):
        eval_rows = [
            (risks[policy_id], *held_out[policy_id])
            for policy_id in risks.keys() & held_out.keys()
        ]
        squared_error = sum(
            failed * (1 - risk) ** 2 + (runs - failed) * risk**2
            for risk, runs, failed in eval_rows
        )
        return squared_error / sum(runs for _, runs, _ in eval_rows)

    base_rate = sum(failed for _, failed in training.values()) / sum(
        runs for runs, _ in training.values()
    )
    model_score = compute_brier_score({row.policy_id: row.risk for row in predictions})
    assert (
        model_score
        < compute_brier_score(dict.fromkeys(training, base_rate)) + allowance
    )
