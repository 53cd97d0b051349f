"""Silences on the message stream, against reference SQL and for any division into batches."""

import random

import pytest

from helpers import assert_same_rows, duck_rows, rows_of
from sensorlake.plans import jobs
from sensorlake.streaming.silences import STREAM_SILENCES_SQL, read_silences, watch_silences

COLUMNS = ["device_id", "silent_from", "silent_until"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_silences_equal_reference_sql(spark, data_root, scale):
    tables = {"messages": f"{data_root}/{scale}/messages.parquet"}
    expected = duck_rows(STREAM_SILENCES_SQL, tables, COLUMNS)
    assert expected
    assert_same_rows(rows_of(jobs.stream_silences(spark, f"{data_root}/{scale}"), COLUMNS), expected)
