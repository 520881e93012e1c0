"""Compare forecasts with the result of applying the policy, for settings the built-in jobs do not use."""

from datetime import timedelta

import pytest

from ebbline import Policy, Rule, Tiers
from ebbline.operators import forecasts, tiering
from tests.support import NOW, STEPS, to_multiset, frame, steps


@pytest.mark.parametrize(("archive_days", "purge_days"), [(2, 5), (5, 2)])
def test_volume_forecast_matches_daily_simulation(spark, archive_days, purge_days):
    timestamps = [
        None,
        *(NOW + timedelta(hours=hours) for hours in range(-200, 100, 12)),
    ]
    live, archive, expected = timestamps, timestamps[::3], []
    tiers = Tiers(
        *(frame(spark, "seen timestamp_ntz", zip(rows)) for rows in (live, archive))
    )

    def split_by_cutoff(rows, cutoff):
        expired = [ts for ts in rows if ts and ts < cutoff]
        return expired, [ts for ts in rows if ts not in expired]

    for run_at in (NOW + timedelta(days) for days in range(9)):
        moved, live = split_by_cutoff(live, run_at - timedelta(archive_days))
        purged, archive = split_by_cutoff(
            archive + moved, run_at - timedelta(purge_days)
        )
        expected.append(
            (run_at.date(), len(moved), len(purged), len(live), len(archive))
        )
    assert to_multiset(
        forecasts.forecast_daily_volumes(
            tiers, "seen", archive_days, purge_days, NOW, 9
        )
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "policy",
    [
        Policy(archive=Rule(90, "changed_at")),
        Policy(purge=Rule(365, "changed_at")),
        Policy(
            Rule(90, "changed_at"), Rule(filter="archived_at IS NOT NULL AND stage = 1")
        ),
    ],
)
def test_full_sample_estimate_matches_applied_policy_counts(spark, policy):
    steps_df = steps(spark)
    result = tiering.apply_policy(
        Tiers(steps_df, tiering.create_empty_archive(steps_df)), policy, NOW
    )
    live_count = result.live.count()
    archived_count = result.archive.count()
    outcomes_df = forecasts.estimate_retention_outcomes(
        steps_df, policy, NOW, fraction=1.0
    ).select("fate", "estimated_rows")
    assert dict(outcomes_df.collect()) == {
        "live": live_count,
        "archived": archived_count,
        "purged": len(STEPS) - live_count - archived_count,
    }


def test_declining_growth_forecast_is_clamped_at_zero(spark):
    rows = [
        (NOW + timedelta(day),)
        for day, row_count in enumerate([6, 4])
        for _ in range(row_count)
    ]
    forecast_df = forecasts.forecast_growth(
        frame(spark, "seen timestamp_ntz", rows), [], "seen", NOW.date(), 2, 10
    )
    assert to_multiset(forecast_df) == to_multiset([(10, -2.0, 6.0, 2.0)])
