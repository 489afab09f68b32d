"""Every job that SQL can state is compared with its DuckDB statement."""

from __future__ import annotations

import pytest

from stratus.plans import collect_jobs, ingest_jobs, quality_jobs, report_jobs
from stratus.plans.sql import oracle_queries
from tests.compare import assert_same_rows
from tests.conftest import data_dir

JOB_MODULES = (quality_jobs, report_jobs, ingest_jobs, collect_jobs)


def job(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_sql(spark, name, folder):
    path = data_dir(folder)
    assert_same_rows(job(name)(spark, path), path, oracle_queries()[name])
