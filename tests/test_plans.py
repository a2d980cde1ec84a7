"""Physical-plan properties that keep the jobs scalable."""

import pytest

from sanctionlens.plans import event_jobs, model_jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_code_filter_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(event_jobs.sanctions_by_code_job(spark, sf001))
    assert "PushedFilters: [In(EventCode" in plan
    assert "ReadSchema: struct<GLOBALEVENTID:bigint,EventCode:string,DATEADDED:bigint>" in plan


def test_lookup_is_broadcast(spark, sf001):
    for job in (event_jobs.enrich_with_descriptions_job, event_jobs.sanctions_by_location_job):
        plan = _plan(job(spark, sf001))
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_history_window_is_not_keyed_by_target_alone(spark, sf001):
    from sanctionlens.operators import history
    from sanctionlens.operators.multiplicity import collapse_copies
    from sanctionlens.sources.tables import read_events

    rows = collapse_copies(history.sanction_history_rows(read_events(spark, sf001)))
    plan = _plan(history._history_of_distinct_rows(rows, history.ID_BLOCK_BITS))
    assert "hashpartitioning(Actor2CountryCode" in plan
    for line in plan.splitlines():
        if "Window [lag(EventCode" in line and "_marker" in line:
            assert "_block" in line and "Date" in line


@pytest.mark.parametrize(
    "job",
    [
        event_jobs.sanction_report_suite_job,
        event_jobs.repeated_event_report_job,
        event_jobs.country_sanction_profile_job,
        event_jobs.unknown_event_codes_job,
        event_jobs.had_previous_sanction_job,
        model_jobs.holdout_remainder_job,
        model_jobs.mean_predictor_rmse_job,
    ],
)
def test_no_pairwise_joins(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def _moves_events_for_a_join(spark, make):
    """Whether a query's plan joins by sorting both sides when tables are too large to broadcast."""
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        return "SortMergeJoin" in _plan(make())
    finally:
        spark.conf.set(limit, before)


def test_outlets_are_compared_without_moving_all_events(spark, sf001):
    from sanctionlens.operators.outlets import outlet_tone_bias
    from sanctionlens.sources.tables import read_events

    assert not _moves_events_for_a_join(spark, lambda: outlet_tone_bias(read_events(spark, sf001)))
