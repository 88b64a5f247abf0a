"""Every job that SQL can state is compared with its reference SQL, on normal and on odd tables."""

import os

import pytest

from churnlens.plans import jobs, reference_sql
from compare import assert_same, duck

CASES = sorted(reference_sql.ALL)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, folder, con, name):
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, con, reference_sql.ALL[name])
