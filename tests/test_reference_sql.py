"""Every plan that has a SQL definition beside it must return the same rows,
on the regular tables and on the small copy full of NULLs and repeats."""

import os

import pytest

from helpers import assert_same, duck
from opsdeck import jobs
from opsdeck.plans import reference_sql, sql_names

AS_OF = "2025-11-15"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sql_names())
def test_matches_sql(spark, folder, con, name):
    job = getattr(jobs, name)
    sql = reference_sql(name)
    if "CURRENT_DATE" in sql:
        sql = sql.replace("CURRENT_DATE", f"DATE '{AS_OF}'")
        df = job(spark, folder, as_of=AS_OF)
    else:
        df = job(spark, folder)
    assert_same(df, con, sql)
