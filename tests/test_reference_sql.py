"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from exposurelab.plans import jobs
from exposurelab.plans.reference_sql import QUERIES
from tests.conftest import assert_same_rows, data_dir, duck_for

FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = data_dir(request.param)
    return path, duck_for(path)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_reference_sql(spark, folder, name):
    path, con = folder
    df = getattr(jobs, name)(spark, path)
    assert_same_rows(df, con, QUERIES[name])
