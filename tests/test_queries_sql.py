"""Every query that has reference SQL agrees with it on the smallest tables."""

from __future__ import annotations

import pytest

from comparison import assert_same_rows, duck, rows_of_duck, rows_of_spark
from nightjar.plans import audit, jobs


@pytest.fixture(scope="module")
def con(sf_small):
    return duck(sf_small)


def test_run_stamps_matches_sql(spark, sf_small, con):
    df = jobs.run_stamps(spark, sf_small)
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, audit.RUN_STAMPS_SQL, df.columns))
