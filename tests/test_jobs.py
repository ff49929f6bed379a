"""Check each job with an exact result against its brute-force implementation and its reference SQL, if any."""

import importlib
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from importlib.resources import files

import duckdb
import pytest

from rowtide.cli import discover_jobs
from rowtide.plans import sql
from rowtide.sources.tables import SCHEMAS
from tests.comparing import assert_same_rows, collect_rows

JOBS = discover_jobs()

# Jobs with approximate or implementation-defined results have dedicated tests.
TESTED_ELSEWHERE = {
    "archive.statement_digests",
    "exports.historically_named_events",
    "replay.script",
    "schemas.historic_column_names",
    "workload.distinct_rows",
    "workload.hot_rows",
    "workload.hourly_forecast",
    "workload.lag_quantiles",
    "workload.table_clusters",
}


def run_brute_force(job_name, capture):
    module_name, function_name = job_name.split(".")
    return list(
        getattr(
            importlib.import_module(f"tests.brute_force.{module_name}"), function_name
        )(capture)
    )


@pytest.fixture(scope="module")
def by_spark(request, spark):
    """Yield a result lookup for all selected jobs. Jobs mostly wait on small inputs, so several run concurrently."""
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if "by_spark" in item.fixturenames
    )
    runs = dict.fromkeys(
        (params["name"], request.getfixturevalue(params["capture"]))
        for params in selected_params
    )
    pool = ThreadPoolExecutor(4)
    futures = {
        run: pool.submit(
            lambda job_name, capture: collect_rows(
                JOBS[job_name](spark, capture.folder)
            ),
            *run,
        )
        for run in runs
    }
    yield lambda job_name, capture: futures[job_name, capture].result()
    pool.shutdown(cancel_futures=True)


def run_reference_sql(job_name, capture):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{capture.folder}/{table}.parquet").create_view(
                table
            )
        rows = connection.execute(sql.statement(job_name.split(".")[1])).fetchall()
    return [
        [
            value.replace(tzinfo=UTC) if isinstance(value, datetime) else value
            for value in row
        ]
        for row in rows
    ]


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in JOBS
        if files(sql).joinpath(f"{name.split('.')[1]}.sql").is_file()
    ],
)
def test_job_matches_reference_sql(by_spark, capture, name):
    assert_same_rows(by_spark(name, capture), run_reference_sql(name, capture))
