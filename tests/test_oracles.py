"""Each job with reference SQL must return the same rows as DuckDB over the same tables."""

import os

import pytest
from compare import diff, duckdb_rows

from tillstar.plans import jobs
from tillstar.plans.oracles import ORACLE_SQL

SAMPLES = ["sf0.001", "odd"]


@pytest.mark.parametrize("sample", SAMPLES)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, data_dir, sample, name):
    source = os.path.join(data_dir, sample)
    columns, expected = duckdb_rows(source, ORACLE_SQL[name])
    df = getattr(jobs, name)(spark, source)
    assert df.columns == columns
    problem = diff([tuple(r) for r in df.collect()], expected)
    assert not problem, problem
