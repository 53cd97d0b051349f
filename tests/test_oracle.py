"""Spark plans against reference SQL run by DuckDB over the same tables."""

import os

import pytest
from sensorlake.operators.curate import CURATED_READINGS_SQL, TYPED_READINGS_SQL
from sensorlake.operators.detect import DETECT_ANOMALIES_SQL
from sensorlake.plans import jobs
from sensorlake.schema import ANOMALY_COLUMNS, CURATED_COLUMNS

from helpers import assert_same_rows, duck_rows, rows_of


def _tables(root):
    return {n: os.path.join(root, f"{n}.parquet") for n in ("readings", "stored_anomalies", "landing_objects")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_typed_readings(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    actual = rows_of(jobs.typed_readings(spark, root), list(CURATED_COLUMNS))
    expected = duck_rows(TYPED_READINGS_SQL, _tables(root), list(CURATED_COLUMNS))
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_curated_readings(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    actual = rows_of(jobs.curated(spark, root), list(CURATED_COLUMNS))
    expected = duck_rows(CURATED_READINGS_SQL, _tables(root), list(CURATED_COLUMNS))
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_detect_anomalies(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    actual = rows_of(jobs.anomalies(spark, root), list(ANOMALY_COLUMNS))
    expected = duck_rows(DETECT_ANOMALIES_SQL, _tables(root), list(ANOMALY_COLUMNS))
    assert_same_rows(actual, expected, rel=1e-12)
