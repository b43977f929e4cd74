"""Task counts must scale with source size without changing results or leaking session config."""

from __future__ import annotations

import pytest

from curbhouse.catalog import get_all_queries, get_reference_sql
from curbhouse.session import overridden_settings
from curbhouse.sources.sizing import TASK_BYTES_SETTING, compute_task_settings
from tests.support import assert_matches_sql, side_by_side

QUERIES = get_all_queries()
PARTITIONS = "spark.sql.shuffle.partitions"
SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"

# Without automatic task sizing, this config would run each shuffle in a single task.
UNDERSIZED_SESSION_CONF = {
    PARTITIONS: "1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    TASK_BYTES_SETTING: "8k",
}

AUTO_SIZED_QUERIES = [
    "end_to_end_run",
    "revenue_restatement",
    "revenue_subtotals",
    "adhoc_sql",
    "analysis_reports",
    "vw_revenue_by_truck",
    "revenue_ranking",
    "customer_segments",
    "customer_value",
    "truck_scorecard",
    "revenue_by_truck",
    "monthly_revenue_trend",
    "revenue_incremental_refresh",
    "unusual_revenue_weeks",
    "dq_report",
]


@pytest.fixture(scope="module")
def widest_shuffles(request, awkward):
    """Yield a future per query with the maximum task count across its shuffle-read stages."""

    def measure_max_shuffle_tasks(session, query_name):
        sc = session.sparkContext
        job_group = f"task sizes of {query_name}"
        sc.setJobGroup(job_group, job_group)
        with overridden_settings(session, UNDERSIZED_SESSION_CONF):
            conf_before = session.conf.getAll
            result_df = QUERIES[query_name](session, awkward)
            if reference_sql := get_reference_sql(QUERIES[query_name]):
                assert_matches_sql(result_df, awkward, reference_sql)
            else:
                assert result_df.collect()
            assert session.conf.getAll == conf_before
        sc._jsc.sc().listenerBus().waitUntilEmpty(60_000)
        tracker = sc.statusTracker()
        status_store = sc._jsc.sc().statusStore()
        jobs = filter(
            None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        )
        stage_ids = filter(
            tracker.getStageInfo,
            {stage_id for job in jobs for stage_id in job.stageIds},
        )
        stages = map(status_store.lastStageAttempt, stage_ids)
        return max(stage.numTasks() for stage in stages if stage.shuffleReadRecords())

    with side_by_side(request, measure_max_shuffle_tasks) as cases:
        yield cases


@pytest.mark.parametrize("case", AUTO_SIZED_QUERIES)
def test_shuffle_partitions_scale_with_source_size(
    spark, awkward, widest_shuffles, case
):
    with overridden_settings(spark, UNDERSIZED_SESSION_CONF):
        required_partitions = int(compute_task_settings(spark, awkward)[PARTITIONS])
    assert widest_shuffles[case].result() >= required_partitions > 4


def test_task_sizing_skips_small_sources_and_preserves_finer_partitioning(
    spark, awkward
):
    assert compute_task_settings(spark, awkward) == {}
    with overridden_settings(spark, UNDERSIZED_SESSION_CONF):
        assert compute_task_settings(spark, awkward)[SPLIT_BYTES] == "8192"
    fine_grained_conf = {PARTITIONS: "5000", SPLIT_BYTES: "1000"}
    with overridden_settings(spark, UNDERSIZED_SESSION_CONF | fine_grained_conf):
        assert (
            compute_task_settings(spark, awkward).items() >= fine_grained_conf.items()
        )
