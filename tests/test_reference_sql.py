"""Each job with reference SQL returns exactly the rows DuckDB computes from it
over the same stored tables."""

import pytest

from lethe import sql
from lethe.plans import queries as Q

from helpers import duckdb_rows, spark_rows


@pytest.mark.parametrize("name", sorted(sql.QUERIES))
@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_job_matches_reference_sql(spark, request, name, scale):
    location = request.getfixturevalue(scale)
    job = getattr(Q, f"run_{name}")
    got = spark_rows(job(spark, location))
    want = duckdb_rows(sql.QUERIES[name], location)
    assert len(got) == len(want)
    assert got == want
