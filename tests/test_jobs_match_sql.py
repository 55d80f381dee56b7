"""Compare every job that has an exact expected result with its reference SQL on typical, edge-case and empty tables."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from cartcast.jobs.listing import get_all_jobs
from tests.compare import assert_tables_equal, run_sql, settings

# Use a time zone with a midnight DST transition in the feature window, and disable ANSI mode and broadcast joins.
NON_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "America/Havana",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
AQE_DISABLED_CONF = {"spark.sql.adaptive.enabled": "false"}


def get_reference_sql(job):
    module_name = f"{job.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job.__name__.upper(), None
    )


JOBS = [job for job in get_all_jobs().values() if get_reference_sql(job)]
SESSION_CONF_BY_SHOP = {
    "medium_shop": {},
    "odd_shop": NON_DEFAULT_CONF,
    "small_shop": AQE_DISABLED_CONF,
    "empty_shop": {},
}


@pytest.fixture(scope="module", params=SESSION_CONF_BY_SHOP)
def runs(request, spark):
    """Yield a shop dataset and a future for each selected job. The jobs run concurrently and share one store."""
    shop = request.getfixturevalue(request.param)
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    with settings(spark, SESSION_CONF_BY_SHOP[request.param]), ThreadPoolExecutor(
        4
    ) as pool:
        yield shop, {
            job: pool.submit(lambda job: job(spark, shop).toArrow(), job)
            for job in JOBS
            if job in selected_jobs
        }


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(runs, job, medium_shop):
    shop, futures = runs
    expected = run_sql(shop, get_reference_sql(job))
    assert expected.num_rows > 0 or shop != medium_shop
    assert_tables_equal(futures[job].result(), expected)
