"""Every job that has reference SQL returns exactly the rows the SQL states,
on the regular tables and on the small tables with nulls and repeats."""

import pytest

from tests.compare import assert_same, duck
from tillpoint.jobs import batch, nightly, reference_sql, stream

JOBS = {}
for module in (batch, stream, nightly):
    for name in dir(module):
        JOBS.setdefault(name, getattr(module, name))

SQL = reference_sql()
FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    c = duck(folder)
    yield c
    c.close()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference(spark, folder, con, name):
    df = JOBS[name](spark, folder)
    assert_same(df, con, SQL[name])
