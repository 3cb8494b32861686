"""Every job that has reference SQL returns exactly the rows DuckDB computes from it."""

import os

import pytest

from newsdesk.plans import sql as SQL
from tests.conftest import DATA
from tests.jobs import job
from tests.oracle import diff, duck, duck_rows, spark_rows

# The smallest scale, and the copy with nulls, repeated rows and repeated keys when present.
FOLDERS = ["sf0.001"] + [f for f in ("odd",) if os.path.isdir(os.path.join(DATA, f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", SQL.available())
def test_job_matches_reference_sql(spark, folder, name):
    d = folder if os.path.isabs(folder) else os.path.join(DATA, folder)
    df = job(name)(spark, d)
    got = spark_rows(df)
    want = duck_rows(duck(d), SQL.load(name), df.columns)
    assert got == want, diff(got, want)
