"""Run duration, outage, failure risk and health metrics from policy history and run reports."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    when,
)

from ebbline.functions import clock
from ebbline.model import COMPLETED, FAILED, RUNNING
from ebbline.operators.skew import (
    SlicedWindow,
    lookup_join,
    min_after,
    sum_before,
    sum_of_all,
)
from ebbline.sources.scratch import pin

ATTEMPT_KEY = ("run_id", "policy_id")

# Candidate prior strengths for the failure model, as run pseudo-counts, from negligible to dominant.
PRIOR_STRENGTHS = tuple(2.0**power for power in range(-4, 13))


def _has_failed() -> Column:
    return col("status").startswith(FAILED)


def run_durations(history: DataFrame, slow_factor: int = 5) -> DataFrame:
    """Return each policy's successful run count, exact median and max duration, and slow run count.

    A run is a ``RUNNING`` version followed by a ``COMPLETED`` one. Spark's exact median would load
    all of a policy's durations into one task, so they are ranked with ``SlicedWindow`` and the
    median is selected by rank.
    """
    running_versions = history.filter(
        (col("status") == RUNNING) & expr("valid_from < valid_to")
    ).select(
        "policy_id",
        "valid_to",
        clock.micros_between(col("valid_from"), col("valid_to")).alias("micros"),
    )
    completions = history.filter(col("status") == COMPLETED).selectExpr(
        "policy_id", "valid_from AS valid_to"
    )
    runs = pin(
        lookup_join(
            running_versions, completions.distinct(), completions.columns, "semi"
        ).distinct()
    )
    # Only the two middle runs contribute; with an odd run count, the middle run counts twice.
    median_terms = expr(
        "micros * (int(shorter = (runs - 1) DIV 2) + int(shorter = runs DIV 2))"
    )
    ranked = SlicedWindow.measure(runs, ["policy_id"], ["micros", "valid_to"]).scan(
        runs,
        {"shorter": sum_before(lit(1)), "runs": sum_of_all(lit(1))},
        {"twice_median": sum_of_all(median_terms)},
    )
    return ranked.groupBy("policy_id").agg(
        count("*").alias("runs"),
        (F.max("twice_median") / 2e6).alias("median_seconds"),
        (F.max("micros") / 1e6).alias("max_seconds"),
        expr(f"count_if(2 * micros > {slow_factor} * twice_median) AS slow_runs"),
    )


def find_outages(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the intervals between a failure deactivating a policy and its next reactivation.

    Ongoing outages are measured up to ``as_of``.
    """
    is_active = col("active")
    active_or_failed = history.filter(
        expr("valid_from < valid_to") & (is_active | _has_failed())
    )
    window = SlicedWindow.measure(active_or_failed, ["policy_id"], ["valid_from"])
    events = window.merge_ties(
        active_or_failed,
        bool_or(is_active).alias("resumes"),
        bool_or(~is_active).alias("fails"),
    )
    outage_end = coalesce("resumed_at", clock.timestamp_ntz_lit(as_of))
    outage_hours = greatest(clock.hours_between(col("failed_at"), outage_end), lit(0.0))
    return (
        window.scan(
            events, {"resumed_at": min_after(expr("if(resumes, valid_from, NULL)"))}
        )
        .filter("fails")
        .groupBy("policy_id", "resumed_at")
        .agg(F.min("valid_from").alias("failed_at"))
        .select("policy_id", "failed_at", "resumed_at", outage_hours.alias("hours_off"))
    )


def get_finished_runs(history: DataFrame) -> DataFrame:
    """Return one row per finished run with ``policy_id``, ``ended_at`` and a ``failed`` flag."""
    is_finished = expr("last_run_at = valid_from") & (
        (col("status") == COMPLETED) | _has_failed()
    )
    return (
        history.filter(is_finished)
        .groupBy("policy_id", col("valid_from").alias("ended_at"))
        .agg(bool_or(_has_failed()).alias("failed"))
    )


@dataclass(frozen=True)
class _BetaPrior:
    """A Beta prior on a policy's failure rate, with mean ``rate`` and pseudo-count ``strength``."""

    rate: float
    strength: float


def _fit_prior(run_counts: DataFrame) -> _BetaPrior:
    """Fit the prior that minimizes squared error when predicting held-out runs from early runs.

    For a given strength, the prediction ``own + pull * rate`` is linear in the prior's rate, so the
    squared error is ``a * rate**2 - 2 * b * rate + c``. A single pass aggregates the three
    coefficients per strength. The overall failure rate is added as one held-out pseudo-observation,
    making it the fallback when there are no held-out runs. Ties go to the strongest prior.
    """
    loss_coefficients = (
        run_counts.withColumn("strength", explode(lit(list(PRIOR_STRENGTHS))))
        .selectExpr(
            "*",
            "early_failures / (early_runs + strength) AS own",
            "strength / (early_runs + strength) AS pull",
            "if(early_runs > 0, training_runs - early_runs, 0) AS held_runs",
            "if(early_runs > 0, training_failures - early_failures, 0) AS held_failures",
        )
        .groupBy("strength")
        .agg(
            expr("sum(held_runs * pull * pull) AS a"),
            expr("sum(pull * (held_failures - held_runs * own)) AS b"),
            expr(
                "sum(own * (held_runs * own - 2 * held_failures) + held_failures) AS c"
            ),
            expr("sum(training_failures) / sum(training_runs) AS overall_rate"),
        )
        .collect()
    )
    loss_by_prior = {}
    for row in sorted(loss_coefficients, reverse=True):
        a = row.a + 1
        b = row.b + row.overall_rate
        c = row.c + row.overall_rate**2
        rate = min(max(b / a, 0.0), 1.0)
        loss_by_prior[_BetaPrior(rate, row.strength)] = a * rate**2 - 2 * b * rate + c
    return min(loss_by_prior, key=loss_by_prior.get, default=_BetaPrior(0.0, 1.0))


def estimate_failure_risk(
    history: DataFrame, trained_until: datetime, held_out_days: int = 120
) -> DataFrame:
    """Estimate the probability that each policy's next run fails, from runs before ``trained_until``.

    Each policy's observed failure rate is shrunk towards a prior, more strongly when it has fewer
    runs. The prior is tuned on the last ``held_out_days`` of training data. Using the overall failure
    rate would overestimate the risk, because a policy that fails and stays inactive has no next run.
    """
    is_early = col("ended_at") < clock.timestamp_ntz_lit(
        clock.subtract_days(trained_until, held_out_days)
    )
    run_counts = pin(
        get_finished_runs(history)
        .filter(col("ended_at") < clock.timestamp_ntz_lit(trained_until))
        .groupBy("policy_id")
        .agg(
            count("*").alias("training_runs"),
            count_if("failed").alias("training_failures"),
            count_if(is_early).alias("early_runs"),
            count_if(is_early & col("failed")).alias("early_failures"),
        )
    )
    prior = _fit_prior(run_counts)
    risk = (col("training_failures") + prior.strength * prior.rate) / (
        col("training_runs") + prior.strength
    )
    return run_counts.select(
        "policy_id", "training_runs", "training_failures", risk.alias("risk")
    )


HEALTH_COUNT_COLUMNS = ("started", "completed", "failed", "archives_created")


def compute_hourly_health(reports: DataFrame) -> DataFrame:
    """Compute the ``HEALTH_COUNT_COLUMNS`` per hour. ``reports`` must already be deduplicated."""
    state = col("state")
    return reports.groupBy(
        clock.truncate_to_hour(col("reported_at")).alias("hour_start")
    ).agg(
        count_if(state == RUNNING).alias("started"),
        count_if(state == COMPLETED).alias("completed"),
        count_if(state == FAILED).alias("failed"),
        count_if("archive_created").alias("archives_created"),
    )


def reports_to_attempts(reports: DataFrame) -> DataFrame:
    """Convert each start or end report to an attempt with only ``started_at`` or ``ended_at`` set."""
    is_start = col("state") == RUNNING
    reported_at = col("reported_at")
    return reports.filter(col("state").isin(RUNNING, COMPLETED, FAILED)).select(
        *ATTEMPT_KEY,
        when(is_start, reported_at).alias("started_at"),
        when(~is_start, reported_at).alias("ended_at"),
    )


def merge_attempts(attempts: DataFrame) -> DataFrame:
    """Return each attempt's earliest start and end, regardless of row order or duplicates."""
    return attempts.groupBy(*ATTEMPT_KEY).agg(
        F.min("started_at").alias("started_at"), F.min("ended_at").alias("ended_at")
    )


def stuck_attempts(attempts: DataFrame, max_duration: timedelta) -> DataFrame:
    """Return attempts that lack a start or end or exceed ``max_duration``, with a ``problem`` code."""
    problem = (
        when(col("ended_at").isNull(), "NO_END")
        .when(col("started_at").isNull(), "NO_START")
        .when(col("ended_at") - col("started_at") > max_duration, "OVERRAN")
    )
    return attempts.withColumn("problem", problem).filter("problem IS NOT NULL")
