"""Every job with reference SQL returns exactly what the SQL states."""

import pytest

from litmine.plans import jobs
from litmine.plans.reference_sql import reference_sql
from tests.conftest import data_dir
from tests.frames import diff, duck, duck_rows, spark_rows

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    cols, got = spark_rows(getattr(jobs, name)(spark, path))
    want = duck_rows(duck(path), SQL[name], cols)
    only_spark, only_sql = diff(got, want)
    assert got == want, f"{name}: only in Spark {only_spark}; only in SQL {only_sql}"
