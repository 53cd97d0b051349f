"""The reading stream: keyed JSON messages, decoded and curated with Structured Streaming.

A message carries one reading as a UTF-8 JSON object (no trailing newline),
keyed by device. Decoding is JVM-side: bytes are made valid UTF-8 (each bad
sequence becomes U+FFFD), the text must be exactly one JSON object, and each
field is read from the parsed variant. Sensors and timestamps go through the
text rules whatever their JSON type (a number's text always parses as that
number, a boolean's never does); device and location must be JSON strings.

All functions here are plain DataFrame transformations and work on a batch
or a streaming DataFrame alike; ``streaming.jobs`` wires them to sources,
sinks and checkpoints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.jsontext import field_string, field_text, keep_where, parse_one_object, quote_bare_numbers
from sensorlake.functions.parsing import parse_sensor, parse_timestamp, utc_day, utc_hour
from sensorlake.schema import METRICS, READING_FIELDS

NOT_JSON_OBJECT = "not_json_object"
MISSING_SENSOR = "missing_sensor"


# Where a landed line keeps the sequence number of its message.
SEQUENCE_FIELD = "_sequence_number"


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``text``, ``decoded`` (exactly one JSON object) and ``payload`` (variant)."""
    text = F.make_valid_utf8(F.col("data").cast("string"))
    ok, payload = parse_one_object(F.col("text"))
    return messages.withColumn("text", text).withColumn("decoded", ok).withColumn("payload", payload)


def _text_field(name: str) -> Column:
    return field_text(F.col("payload"), name)


def _string_field(name: str) -> Column:
    return field_string(F.col("payload"), name)


def typed_messages(decoded: DataFrame) -> DataFrame:
    """Decoded messages with typed reading fields (sensors null when missing).

    The field texts are extracted from the variant once, in their own
    projection, and parsed from there: the text rules look at their input
    several times, and each look must not walk the variant again.
    """
    texts = decoded.select(
        "sequence_number",
        "shard_id",
        "arrival_time",
        "data",
        "decoded",
        _text_field("timestamp").alias("_timestamp"),
        _string_field("device_id").alias("device_id"),
        *[_text_field(m).alias(f"_{m}") for m in METRICS],
        _string_field("location").alias("location"),
    )
    sensors = {m: parse_sensor(f"_{m}") for m in METRICS}
    return texts.select(
        "sequence_number",
        "shard_id",
        "arrival_time",
        "data",
        "decoded",
        parse_timestamp("_timestamp").alias("timestamp"),
        "device_id",
        *[F.when(~F.isnan(c), c).alias(m) for m, c in sensors.items()],
        "location",
    )


def _complete() -> Column:
    cond = F.col("decoded")
    for m in METRICS:
        cond = cond & F.col(m).isNotNull()
    return cond


def stream_readings(messages: DataFrame) -> DataFrame:
    """Curated readings of the decodable messages whose three sensors parse.

    Resent copies of a message each give a row (no deduplication).
    """
    typed = typed_messages(decode_messages(messages))
    cols = ["sequence_number", "shard_id", "arrival_time", "timestamp", "device_id", *METRICS, "location"]
    return keep_where(typed, _complete(), [F.col(c) for c in cols])


def stream_unique_readings(messages: DataFrame) -> DataFrame:
    """Like ``stream_readings``, but copies of a message give one row, however much later they arrive.

    Messages are copies if their data is the same, byte for byte. The stream's
    state keeps a digest of each message, 32 bytes, since a copy may come at any time.
    """
    known = F.sha2("data", 256)
    first = stream_readings(messages.withColumn("sequence_number", known)).withColumnRenamed("sequence_number", "digest")
    return first.dropDuplicates(["digest"]).select("timestamp", "device_id", *METRICS, "location")


def quarantine_bad_messages(messages: DataFrame) -> DataFrame:
    """Messages that do not become readings, with the reason, data unchanged."""
    typed = typed_messages(decode_messages(messages))
    reason = F.when(~F.col("decoded"), F.lit(NOT_JSON_OBJECT)).otherwise(F.lit(MISSING_SENSOR))
    return keep_where(
        typed, ~_complete(), [F.col("sequence_number"), F.col("arrival_time"), reason.alias("reason"), F.col("data")]
    )


def landing_lines(messages: DataFrame) -> DataFrame:
    """Decodable messages as lines of JSON (``value``), with the day and hour of their arrival.

    A line is the message's own object, with its sequence number put first.
    Between the values of an object a line break is white space, and inside
    them JSON allows none.
    """
    decoded = decode_messages(messages)
    number = F.to_json(F.struct(F.col("sequence_number").alias(SEQUENCE_FIELD)), {"ignoreNullFields": "false"})
    rest = F.regexp_replace(F.regexp_replace("text", r"[\r\n]", " "), r"^\s*\{\s*", "")
    line = F.concat(F.left("_number", F.length("_number") - 1), F.when(F.startswith(rest, F.lit("}")), "").otherwise(","), rest)
    return keep_where(decoded.withColumn("_number", number), F.col("decoded"), [line.alias("value"), utc_day("arrival_time").alias("dt"), utc_hour("arrival_time").alias("hour")])


def read_landing_lines(lines: DataFrame) -> DataFrame:
    """Raw reading rows of landed lines: the fields as text, and the object's own keys in order."""
    parsed = lines.withColumn("payload", parse_one_object(F.col("value"))[1])
    return parsed.select(
        field_text(F.col("payload"), SEQUENCE_FIELD).alias("sequence_number"),
        *[_text_field(f).alias(f) for f in READING_FIELDS],
        F.slice(F.json_object_keys(quote_bare_numbers(F.col("value"))), 2, 1 << 30).alias("fields"),
        "dt",
        "hour",
    )


def message_quality(messages: DataFrame) -> DataFrame:
    """Per message: arrival dt/hour, decoded and curated flags, device when curated."""
    typed = typed_messages(decode_messages(messages))
    curated = _complete()
    return typed.select(
        utc_day("arrival_time").alias("dt"),
        utc_hour("arrival_time").alias("hour"),
        F.col("decoded"),
        curated.alias("curated"),
        F.when(curated, F.col("device_id")).alias("device_id"),
    )


def publish_readings(curated: DataFrame) -> DataFrame:
    """Curated readings as stream messages: key = device id, value = JSON bytes.

    The timestamp is ISO-8601 UTC with six fraction digits and "Z"; sensors
    are JSON numbers (infinities as the bare tokens Infinity/-Infinity);
    nulls are written.
    """
    body = F.to_json(
        F.struct(
            F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("timestamp"),
            "device_id",
            *METRICS,
            "location",
        ),
        {"ignoreNullFields": "false"},
    )
    body = F.regexp_replace(body, r'"(sensor_[abc])":"(-?Infinity)"', "\"$1\":$2")
    return curated.select(F.col("device_id").alias("key"), F.encode(body, "UTF-8").alias("value"))
