"""Every job with a fixed result, on the sample tables and on tables full of odd rows."""

from __future__ import annotations

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

from starsieve.plans import (
    catalogs,
    requests,
    serving,
    sql,
    streams,
)
from tests.helpers import rows_of

OBJECT = "mission object_id"
RUN = "study_id model_name"
RECORD = "request_id position"


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir):
    """Futures of each selected job's rows, and of the plans of all that it writes or returns.

    The jobs run side by side.
    """
    plans = defaultdict(list)
    make_writer = DataFrameWriter.__init__

    def record(frame):
        name = spark.sparkContext.getLocalProperty("tested_job")
        plans[name].append(frame._jdf.queryExecution().executedPlan().toString())

    def recording_writer(writer, frame):
        record(frame)
        make_writer(writer, frame)

    def run(job):
        spark.sparkContext.setLocalProperty("tested_job", job.__name__)
        frame = job(spark, data_dir)
        rows = rows_of(frame)
        record(frame)
        return rows, "\n".join(plans[job.__name__])

    tests = [item for item in request.session.items if item.module is request.module]
    selected = dict.fromkeys(item.callspec.params["job"] for item in tests)
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(DataFrameWriter, "__init__", recording_writer)
        return {job: pool.submit(run, job) for job in selected}


@pytest.mark.parametrize(
    "job", [catalogs.unify_catalogs, streams.stream_unify_catalogs]
)
def test_recorded_plans_hold_the_work_behind_a_stored_result(outcomes, job):
    assert "min_by" in outcomes[job].result()[1]


@pytest.mark.parametrize(
    "job", [requests.validate_requests, serving.failed_request_causes]
)
def test_only_bodies_that_spark_refuses_reach_python(outcomes, job):
    steps = [
        line
        for line in outcomes[job].result()[1].splitlines()
        if re.search("Python|Arrow", line)
    ]
    assert steps and all(
        re.search(r"= not_json\)+ body#\d+ else null", step) for step in steps
    )
