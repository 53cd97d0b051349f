import math
from datetime import datetime

from pyspark.sql import functions as F

from sensorlake.functions.parsing import parse_sensor, parse_timestamp


def test_sensor_text_forms(spark):
    cases = [
        ("21.503", 21.503),
        ("21", 21.0),
        ("2.1503e+01", 21.503),
        ("  21.50 ", 21.5),
        ("\t-3\t", -3.0),
        ("inf", math.inf),
        ("-Infinity", -math.inf),
        ("+INF", math.inf),
        ("", None),
        ("NaN", None),
        ("bad", None),
        ("n/a", None),
        ("true", None),
        ("21.5d", None),
        ("1d", None),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "raw string, expected double")
    got = df.select("raw", "expected", parse_sensor("raw").alias("v")).collect()
    for r in got:
        assert r.v == r.expected, (r.raw, r.v, r.expected)


def test_timestamp_text_forms(spark):
    cases = [
        ("2024-03-06T05:12:09.250000Z", datetime(2024, 3, 6, 5, 12, 9, 250000)),
        ("2024-03-06T05:12:09Z", datetime(2024, 3, 6, 5, 12, 9)),
        ("2024-03-06T06:00:00+01:00", datetime(2024, 3, 6, 5, 0, 0)),
        ("2024-03-06T00:30:00-05:00", datetime(2024, 3, 6, 5, 30, 0)),
        ("2024-03-06 05:12:09.250", datetime(2024, 3, 6, 5, 12, 9, 250000)),
        ("1709512080", None),
        ("not-a-time", None),
        ("2024-13-45T99:00:00Z", None),
        ("0000-00-00T00:00:00Z", None),
        ("2024-02-30T01:00:00Z", None),
        ("2024-03-06T24:00:00Z", None),
        ("2024-03-06T05:12:09.1234567Z", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "raw string, expected timestamp")
    got = df.select("raw", "expected", parse_timestamp("raw").alias("v")).collect()
    for r in got:
        assert r.v == r.expected, (r.raw, r.v, r.expected)


def test_timestamp_independent_of_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-06 05:00:00",)], "raw string")
        assert df.select(F.unix_timestamp(parse_timestamp("raw")).alias("s")).first().s == 1709701200
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
