"""Test every job that has a SQL definition against the result of that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from splitbook.definitions import get_definition_sql, has_definition
from splitbook.jobs import JOBS
from tests.support import LARGE_DATA_SETTINGS, assert_tables_equal, data_folder, run_sql

JOBS_WITH_DEFINITION = [name for name in JOBS if has_definition(name)]
JOBS_WITHOUT_DEFINITION = sorted(
    JOBS.keys() - {*JOBS_WITH_DEFINITION, "load_exports", "publish_staging_views"}
)
LOOK_AHEAD = 4


@pytest.fixture(scope="module", params=["sf0.01", "hostile", "empty"])
def source(request, hostile, empty):
    return {"hostile": hostile, "empty": empty}.get(request.param) or data_folder(
        request.param
    )


@pytest.fixture(scope="module")
def result_of(spark, source, hostile):
    """Yield a job result getter that prefetches upcoming jobs, as one leaves most cores idle."""
    session, futures = spark.newSession(), {}
    for key, value in LARGE_DATA_SETTINGS.items() if source == hostile else ():
        session.conf.set(key, value)

    def run_job(name):
        return JOBS[name](session, source).toArrow()

    def get_result(name):
        for job_name in JOBS_WITH_DEFINITION[JOBS_WITH_DEFINITION.index(name) :][
            :LOOK_AHEAD
        ]:
            if job_name not in futures:
                futures[job_name] = pool.submit(run_job, job_name)
        return futures[name].result()

    with ThreadPoolExecutor(LOOK_AHEAD) as pool:
        yield get_result


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITION)
def test_job_matches_sql_definition(result_of, source, empty, name):
    expected = run_sql(get_definition_sql(name), source)
    assert expected.num_rows > 0 or source == empty
    assert_tables_equal(result_of(name), expected)


@pytest.mark.parametrize("name", JOBS_WITHOUT_DEFINITION)
def test_job_without_sql_definition_handles_empty_input(spark, empty, name):
    rows = JOBS[name](spark, empty).collect()
    assert rows == (
        [("total", None, None, 0, 0, 0)] if name == "approx_distinct_clients" else []
    )
