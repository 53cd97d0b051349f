"""Every report against its reference SQL, run by DuckDB over the same tables."""

import os

import pytest

from sensorlake.operators.reports import REPORT_REFERENCE_SQL
from sensorlake.plans import jobs

from helpers import assert_same_rows, duck_rows, rows_of


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORT_REFERENCE_SQL))
def test_report_matches_reference_sql(spark, data_root, scale, name):
    root = os.path.join(data_root, scale)
    df = getattr(jobs, name)(spark, root)
    tables = {n: os.path.join(root, f"{n}.parquet") for n in ("readings", "stored_anomalies")}
    expected = duck_rows(REPORT_REFERENCE_SQL[name], tables, df.columns)
    assert_same_rows(rows_of(df), expected, rel=1e-9)
