"""Compare each job that has a reference SQL query with that query's result on sample, edge-case and empty datasets."""

import pytest

from ringlake.catalog import discover_jobs
from ringlake.plans.end_to_end import source_dumps_to_logs
from tests.support.background import started_ahead
from tests.support.frames import assert_matches_sql, get_physical_plan
from tests.support.statements import EXPECTED_SQL

_UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "CollectLimit",
)


@pytest.fixture(scope="module")
def comparisons(request, spark, as_if_large, sample_dir, awkward_dir, empty_dir):
    def validate_job(job):
        for session, data_dir in (
            (spark, sample_dir),
            (as_if_large, awkward_dir),
            (spark, empty_dir),
        ):
            result_df = job(session, data_dir)
            row_count = assert_matches_sql(result_df, data_dir, EXPECTED_SQL[job])
            assert bool(row_count) == (data_dir != empty_dir), data_dir
            plan = get_physical_plan(result_df)
            assert not [
                operator for operator in _UNSCALABLE_OPERATORS if operator in plan
            ]

    with started_ahead(request, "job", validate_job) as futures:
        yield futures


@pytest.mark.parametrize("job", EXPECTED_SQL)
def test_job_matches_expected_sql_on_sample_edge_case_and_empty_data(comparisons, job):
    comparisons[job].result()


def test_only_sketch_and_model_jobs_lack_expected_sql():
    # Replication assigns its own offsets, so it is excluded. The changelog tests check its other columns against SQL.
    modules_without_sql = {
        job.__module__
        for job in discover_jobs().values()
        if job not in (*EXPECTED_SQL, source_dumps_to_logs)
    }
    assert all(
        module.startswith(("ringlake.models.", "ringlake.analytics.sketches"))
        for module in modules_without_sql
    )
