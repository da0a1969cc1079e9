"""Every job that has a SQL statement beside it must return the same rows."""

import os

import pytest

import slotwise.plans as plans
from tests.oracle import assert_same, duck, sql_files

SCALES = ["sf0.01", "odd", "sf0.001"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(sql_files()))
def test_matches_sql(spark, name, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    job = getattr(plans, name)
    sql = sql_files()[name].read_text()
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)
