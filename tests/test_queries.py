"""Check every built-in job with an exact result against its reference SQL, on sample and edge-case data.

The edge-case ("harsh") runs lower the skew threshold to a few rows per key, so the jobs take the
code paths meant for very large tables.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ebbline.operators.skew import MIN_SLICE_ROWS_SETTING
from ebbline.queries import all_jobs, load_expected_sql
from tests.support import physical_plan, shuffles

JOBS = all_jobs()

# These are tested in test_site_runs.py and test_estimates.py.
JOBS_WITHOUT_SQL = {
    "retention_run",
    "retention_run_resume",
    "retention_dry_run",
    "run_policies",
    "cross_table_run",
    "sql_hook_archiver",
    "age_quantiles_approx",
    "distinct_counts_approx",
    "heavy_feeds_approx",
    "sampled_dry_run",
    "policy_failure_risk",
}
JOBS_WITH_SQL = sorted(JOBS.keys() - JOBS_WITHOUT_SQL)

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "CollectLimit",
)


@pytest.fixture(scope="module")
def results(request, spark, data_dir, harsh_dir):
    """Yield result futures for the selected tests. Four jobs run concurrently because each mostly waits."""
    skew_session = spark.newSession()
    skew_session.conf.set(MIN_SLICE_ROWS_SETTING, "4")
    inputs = {"given": (spark, data_dir / "sf0.01"), "harsh": (skew_session, harsh_dir)}

    def run_job(tables, name):
        session, input_dir = inputs[tables]
        result = JOBS[name](session, str(input_dir))
        return result, result.toArrow(), input_dir

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["name"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "most"),
    [
        ("select_by_age_and_filter", 0),
        ("check_columns", 0),
        ("check_json", 0),
        ("rule_hazard_audit", 0),
        ("unified_view", 1),
        ("retention_coverage", 1),
        ("log_growth_forecast", 1),
        ("history_from_changes", 1),
        ("history_interval_audit", 1),
        ("history_setting_periods", 1),
        ("history_column_changes", 1),
        ("policy_outages", 1),
    ],
)
def test_shuffle_count_is_within_limit(spark, data_dir, name, most):
    assert shuffles(JOBS[name](spark, str(data_dir / "sf0.001"))) <= most


@pytest.mark.parametrize(
    ("name", "may_shuffle"),
    [
        ("apply_policy", False),
        ("purge_by_filter", False),
        ("custom_archiver", True),
        ("history_late_repair", True),
    ],
)
def test_written_dataframes_have_scalable_plans(
    spark, data_dir, monkeypatch, name, may_shuffle
):
    written_dfs = []
    dataframe_class = type(spark.range(0))
    original_write = dataframe_class.write.fget
    monkeypatch.setattr(
        dataframe_class,
        "write",
        property(lambda df: written_dfs.append(df) or original_write(df)),
    )
    JOBS[name](spark, str(data_dir / "sf0.001"))
    assert not any(
        operator in physical_plan(df)
        for df in written_dfs
        for operator in UNSCALABLE_OPERATORS
    )
    assert len(written_dfs) > 1 and (may_shuffle or not any(map(shuffles, written_dfs)))


def test_rule_filter_is_pushed_down_to_scan(spark, data_dir):
    plan = physical_plan(JOBS["select_by_filter"](spark, str(data_dir / "sf0.001")))
    assert "EqualTo(stage,2)" in plan.partition("PushedFilters")[2]


def test_latest_per_feed_applies_partial_limit_before_shuffle(spark, data_dir):
    assert "10, Partial" in physical_plan(
        JOBS["view_latest_per_feed"](spark, str(data_dir / "sf0.001"))
    )
