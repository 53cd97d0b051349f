"""The raw landing zone: objects under ``<prefix>/dt=yyyy-MM-dd/hour=HH/``.

Objects come either from a table of ``(object_key, size_bytes,
last_modified, body)`` rows or straight from storage with Spark's
``binaryFile`` source, which yields the same shape. Parsing runs once per
object inside ``mapInArrow``: each task decodes its objects and returns one
``object`` row per object (format, record count, skipped lines, decoding
figures) and one ``record`` row per reading found. The readers below are
views of that one pass, so the per-object report needs no shuffle.

Objects are whole units of work: an object must fit in a task's memory, and
large landing zones parallelize across objects. The JSON Lines readers
(``ingest_jsonl``, ``read_jsonl_files``) instead split uncompressed text into
lines and parse each line on the JVM; from storage, large files are split
across tasks by Spark's text source.
"""

from __future__ import annotations

import re

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions import records as rec
from sensorlake.functions.jsontext import field_text, keep_where, parse_one_object, quote_bare_numbers
from sensorlake.schema import LANDING_OBJECT_SCHEMA, RAW_COLUMNS, READING_FIELDS

LANDING_PREFIX = "iot/ingest"

# Key suffixes of the format-specific readers.
JSONL_SUFFIXES = (".jsonl", ".jsonl.gz")
JSON_SUFFIXES = (".json", ".json.gz")
CSV_SUFFIXES = (".csv", ".csv.gz")

# Parsing modes: "auto" sniffs the format; the others apply one rule only.
AUTO = rec.AUTO
CONCATENATED_ONLY = rec.CONCATENATED_ONLY
DECODE_ONLY = rec.DECODE_ONLY

# The per-object helpers travel with the task, so executors need only
# PySpark and PyArrow installed, not this package.
cloudpickle.register_pickle_by_value(rec)

PARSED_SCHEMA = (
    "kind string, object_key string, readable boolean, format string, records long, skipped_lines long, "
    "content_bytes long, chars long, replaced long, "
    + ", ".join(f"{f} string" for f in READING_FIELDS)
    + ", fields array<string>"
)

CSV_SCHEMA = "object_key string, " + ", ".join(f"{f} string" for f in READING_FIELDS) + ", fields array<string>"

# Size of the pieces in which large files reach the parser.
PIECE_BYTES = 1 << 18

_KEY_PATTERN = r"dt=(\d{4}-\d{2}-\d{2})/hour=(\d{2})/"


def read_landing_folder(spark: SparkSession, root: str | list[str]) -> DataFrame:
    """Objects stored under one or more folders at any depth, as landing-object rows.

    ``object_key`` is the file's full path; the readers rely only on its
    ``dt=…/hour=…/`` part. Zero-byte files yield no row from Spark's file
    sources.
    """
    paths = [root] if isinstance(root, str) else list(root)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return files.select(
        F.col("path").alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("last_modified"),
        F.col("content").alias("body"),
    )


def hour_folders(root: str, start: str, end: str) -> list[str]:
    """The ``dt=…/hour=…`` folder of every hour from ``start`` to ``end`` (``yyyy-MM-ddTHH``)."""
    from datetime import datetime, timedelta

    t = datetime.strptime(start, "%Y-%m-%dT%H")
    stop = datetime.strptime(end, "%Y-%m-%dT%H")
    folders = []
    while t <= stop:
        folders.append(f"{root.rstrip('/')}/dt={t:%Y-%m-%d}/hour={t:%H}")
        t += timedelta(hours=1)
    return folders


def scan_landing(spark: SparkSession, root: str, start: str, end: str) -> DataFrame:
    """Objects under the landing folders of a range of hours, at any depth.

    Only the range's hour folders are read, so a large landing zone is never
    listed as a whole; folders that do not exist are left out (an hour with
    no objects is not an error). Without any there are no rows.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    existing = []
    for folder in hour_folders(root, start, end):
        path = jvm.org.apache.hadoop.fs.Path(folder)
        if path.getFileSystem(conf).exists(path):
            existing.append(folder)
    if not existing:
        return spark.createDataFrame([], LANDING_OBJECT_SCHEMA)
    return read_landing_folder(spark, existing)


def with_landing_hour(df: DataFrame, key_col: str = "object_key") -> DataFrame:
    """Add ``dt`` and ``hour`` taken from the key's ``dt=…/hour=…/`` folders."""
    return df.withColumn("dt", F.regexp_extract(key_col, _KEY_PATTERN, 1)).withColumn(
        "hour", F.regexp_extract(key_col, _KEY_PATTERN, 2)
    )


def list_landing_objects(
    objects: DataFrame, start: str, end: str, prefix: str = LANDING_PREFIX
) -> DataFrame:
    """Objects under the landing folders of the hours from ``start`` to ``end``.

    ``start``/``end`` are ``yyyy-MM-ddTHH`` (inclusive). Objects at any depth
    below an hour folder are listed; folder markers (keys ending in "/") are not.
    """
    # Keys from a table start with the prefix; paths from storage hold it after a "/".
    under = F.col("object_key").rlike("(^|/)" + re.escape(prefix.rstrip("/") + "/dt="))
    listed = with_landing_hour(objects.where(under & ~F.col("object_key").endswith("/")))
    slot = F.concat("dt", F.lit("T"), "hour")
    return listed.where((F.col("dt") != "") & (slot >= start) & (slot <= end)).select(
        "dt", "hour", "object_key", "size_bytes", "last_modified"
    )


def late_objects_by_hour(objects: DataFrame, runs: DataFrame) -> DataFrame:
    """Per landing hour, its objects and those stored only after its first successful run began.

    ``runs`` logs the attempts to process an hour. These late objects are what a
    run on schedule missed; an hour that never succeeded has none.
    """
    listed = list_landing_objects(objects, "0000-01-01T00", "9999-12-31T23")
    first = runs.where("state = 'success'").groupBy("dt", "hour").agg(F.min("started_at").alias("first_processed"))  # a row per hour
    late = F.count_if(F.col("last_modified") > F.col("first_processed")).alias("late_objects")
    return listed.join(F.broadcast(first), ["dt", "hour"], "left").groupBy("dt", "hour", "first_processed").agg(F.count("*").alias("objects"), late)


def missed_hours(objects: DataFrame, runs: DataFrame) -> DataFrame:
    """Landing hours with objects stored after the start of their last successful run, or without such a run."""
    listed = list_landing_objects(objects, "0000-01-01T00", "9999-12-31T23")
    last = runs.where("state = 'success'").groupBy("dt", "hour").agg(F.max("started_at").alias("last_processed"))  # a row per hour
    missed = F.count_if(F.col("last_processed").isNull() | (F.col("last_modified") > F.col("last_processed"))).alias("missed_objects")
    hours = listed.join(F.broadcast(last), ["dt", "hour"], "left").groupBy("dt", "hour", "last_processed").agg(F.count("*").alias("objects"), missed)
    return hours.where("missed_objects > 0")


def landing_hour_recovery(objects: DataFrame, runs: DataFrame) -> DataFrame:
    """Per landing hour with late objects, how long reruns took to bring them into the tables.

    A run reads the objects stored when it starts, so a late object is recovered
    by the successful runs of its hour that started no earlier, at the end of the
    first of these to finish. Delays are in seconds. ``complete_at`` is null while
    any late object is missing.

    Objects and runs of an hour are put into one order by time, latest first, and
    the earliest finish so far is carried along; so neither side is compared with
    all of the other.
    """
    finished = runs.where("state = 'success'")
    first = finished.groupBy("dt", "hour").agg(F.min("started_at").alias("first_processed"))
    late = list_landing_objects(objects, "0000-01-01T00", "9999-12-31T23").join(F.broadcast(first), ["dt", "hour"]).where("last_modified > first_processed")  # a row per hour
    # At equal times a run comes before the objects in this order, since it reads them.
    events = late.select("dt", "hour", F.col("last_modified").alias("at"), F.lit(0).alias("is_run"), F.lit(None).cast("timestamp").alias("finished_at"))
    events = events.union(finished.where("finished_at IS NOT NULL").select("dt", "hour", "started_at", F.lit(1), "finished_at"))
    later = Window.partitionBy("dt", "hour").orderBy(F.desc("at"), F.desc("is_run")).rowsBetween(Window.unboundedPreceding, 0)
    found = events.withColumn("recovered_at", F.min("finished_at").over(later)).where("is_run = 0")
    delay = (F.unix_micros("recovered_at") - F.unix_micros("at")) / 1e6
    counts = [F.count("*").alias("late_objects"), F.count("recovered_at").alias("recovered_objects")]
    hours = found.groupBy("dt", "hour").agg(*counts, F.avg(delay).alias("mean_delay"), F.max(delay).alias("max_delay"), F.max("recovered_at").alias("complete_at"))
    return hours.withColumn("complete_at", F.when(F.col("late_objects") == F.col("recovered_objects"), F.col("complete_at")))


def parse_objects(objects: DataFrame, mode: str = AUTO) -> DataFrame:
    """Decode and parse each object once; ``kind`` is ``object`` or ``record``.

    Folder markers are skipped. ``mode`` picks the format rule (``auto``
    tries JSON array, JSON Lines, back-to-back JSON, then CSV).
    """
    files = objects.where(~F.col("object_key").endswith("/")).select("object_key", "body")
    return files.mapInArrow(rec.parse_batches(mode), PARSED_SCHEMA)


def raw_rows(parsed: DataFrame) -> DataFrame:
    """The reading rows of a parse, tagged with landing dt/hour and source object."""
    rows = parsed.where(F.col("kind") == "record").withColumn("source_file", F.col("object_key"))
    return with_landing_hour(rows).select(*RAW_COLUMNS)


def ingest_landing_objects(objects: DataFrame) -> DataFrame:
    """Raw reading rows of every landing object, whatever its format."""
    return raw_rows(parse_objects(objects))


def ingest_object_report(objects: DataFrame) -> DataFrame:
    """Per object: recognized format, records, skipped JSON Lines lines, readable."""
    return parse_objects(objects).where(F.col("kind") == "object").select(
        "object_key", "format", "records", "skipped_lines", "readable"
    )


def _with_suffix(objects: DataFrame, suffixes: tuple[str, ...]) -> DataFrame:
    cond = None
    for s in suffixes:
        c = F.col("object_key").endswith(s)
        cond = c if cond is None else cond | c
    return objects.where(cond)


def json_lines(lines: DataFrame) -> DataFrame:
    """JVM-side JSON Lines parsing of ``(object_key, line)`` rows.

    Adds ``blank`` and ``ok`` (the trimmed line is exactly one JSON object)
    and, for good lines, the six reading fields as text and the object's keys.
    """
    trimmed = F.regexp_replace("line", r"^\s+|\s+$", "")
    ok, payload = parse_one_object(F.col("_text"))
    staged = lines.select("object_key", trimmed.alias("_text"))
    return staged.select(
        "object_key",
        (F.col("_text") == "").alias("blank"),
        ok.alias("ok"),
        *[field_text(payload, f).alias(f) for f in READING_FIELDS],
        F.when(ok, F.json_object_keys(quote_bare_numbers(F.col("_text")))).alias("fields"),
    )


def _plain_jsonl_lines(objects: DataFrame) -> DataFrame:
    """Lines of uncompressed JSON Lines objects, split on the JVM (bad bytes become U+FFFD)."""
    plain = objects.where(F.col("object_key").endswith(".jsonl"))
    text = F.make_valid_utf8(F.col("body").cast("string"))
    return plain.select("object_key", F.explode(F.split(text, r"\r\n|\r|\n")).alias("line"))


def _good_lines(parsed: DataFrame) -> DataFrame:
    rows = keep_where(
        parsed,
        F.col("ok"),
        [F.col("object_key"), *[F.col(f) for f in READING_FIELDS], F.col("fields")],
    )
    return with_landing_hour(rows.withColumn("source_file", F.col("object_key"))).select(*RAW_COLUMNS)


def ingest_jsonl(objects: DataFrame) -> DataFrame:
    """JSON Lines objects (``.jsonl``/``.jsonl.gz``): one row per line that is one JSON object.

    Uncompressed objects are split into lines and parsed on the JVM, line by
    line; gzipped ones need the whole-object decode (a truncated stream
    yields nothing) and go through the per-object helper.
    """
    from_plain = _good_lines(json_lines(_plain_jsonl_lines(objects)))
    gz = objects.where(F.col("object_key").endswith(".jsonl.gz"))
    return from_plain.unionByName(raw_rows(parse_objects(gz, rec.JSONL)))


def read_jsonl_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Splittable JSON Lines reader for uncompressed files in storage.

    Spark's text source splits large files across tasks; each line is parsed
    on the JVM. Returns raw reading rows with ``source_file`` the file path.
    """
    lines = spark.read.text(paths).select(F.col("_metadata.file_path").alias("object_key"), F.col("value").alias("line"))
    return _good_lines(json_lines(lines))


def jsonl_skipped_lines(objects: DataFrame) -> DataFrame:
    """Per JSON Lines object: rows read and non-blank lines skipped."""
    plain = json_lines(_plain_jsonl_lines(objects)).groupBy("object_key").agg(
        F.count_if("ok").alias("records"),
        F.count_if(~F.col("blank") & ~F.col("ok")).alias("skipped_lines"),
        F.lit(True).alias("readable"),
    )
    gz = parse_objects(objects.where(F.col("object_key").endswith(".jsonl.gz")), rec.JSONL)
    return plain.unionByName(
        gz.where(F.col("kind") == "object").select("object_key", "records", "skipped_lines", "readable")
    )


def ingest_json_array(objects: DataFrame) -> DataFrame:
    """Objects holding one JSON array whose first element is an object: its object elements."""
    return raw_rows(parse_objects(objects, rec.JSON_ARRAY))


def ingest_concatenated_json(objects: DataFrame) -> DataFrame:
    """``.json``/``.json.gz`` objects with JSON objects back to back (not a JSON array)."""
    return raw_rows(parse_objects(_with_suffix(objects, JSON_SUFFIXES), CONCATENATED_ONLY))


def ingest_csv(objects: DataFrame) -> DataFrame:
    """``.csv``/``.csv.gz`` objects with a header, bound by each file's own header names."""
    return raw_rows(parse_objects(_with_suffix(objects, CSV_SUFFIXES), rec.CSV))


def read_csv_exports(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Raw reading rows of CSV files in storage, whatever their names, to backfill hours from other tools' exports.

    The files lie under ``dt=…/hour=…/`` folders and each has its own header. A
    byte order mark is no part of it, and lines may end in LF, CRLF or CR. Exports
    may be large, so each reaches the parser in pieces.
    """
    files = read_landing_folder(spark, paths).where("size_bytes > 0")
    starts = F.sequence(F.lit(0), F.floor((F.length("body") - 1) / PIECE_BYTES).cast("int"))
    pieces = F.transform(starts, lambda i: F.substring("body", i * PIECE_BYTES + 1, F.lit(PIECE_BYTES)))
    rows = files.select("object_key", F.explode(pieces).alias("piece")).mapInArrow(rec.parse_csv_pieces, CSV_SCHEMA)
    return with_landing_hour(rows.withColumn("source_file", F.col("object_key"))).select(*RAW_COLUMNS)


def ingest_gzip_objects(objects: DataFrame) -> DataFrame:
    """Per ``.gz`` object: whether it is a complete gzip stream, and its decompressed size."""
    parsed = parse_objects(_with_suffix(objects, (".gz",)), DECODE_ONLY)
    return parsed.where(F.col("kind") == "object").select(
        "object_key", F.col("readable").alias("ok"), "content_bytes"
    )


def ingest_lossy_utf8(objects: DataFrame) -> DataFrame:
    """Per readable object: code points of its UTF-8 text and U+FFFD substitutions made."""
    parsed = parse_objects(objects, DECODE_ONLY)
    return parsed.where((F.col("kind") == "object") & F.col("readable")).select("object_key", "chars", "replaced")


# Reference SQL (DuckDB) over a ``landing_objects`` view, for the sample range.
LIST_LANDING_OBJECTS_SQL = """
SELECT regexp_extract(object_key, 'dt=(\\d{4}-\\d{2}-\\d{2})/hour=(\\d{2})/', 1) AS dt,
       regexp_extract(object_key, 'dt=(\\d{4}-\\d{2}-\\d{2})/hour=(\\d{2})/', 2) AS hour,
       object_key, size_bytes, last_modified
FROM landing_objects
WHERE regexp_matches(object_key, '(^|/)iot/ingest/dt=') AND NOT ends_with(object_key, '/')
  AND regexp_extract(object_key, 'dt=(\\d{4}-\\d{2}-\\d{2})/hour=(\\d{2})/', 1) <> ''
  AND regexp_extract(object_key, 'dt=(\\d{4}-\\d{2}-\\d{2})/hour=(\\d{2})/', 1) || 'T'
      || regexp_extract(object_key, 'dt=(\\d{4}-\\d{2}-\\d{2})/hour=(\\d{2})/', 2) BETWEEN '2024-03-04T00' AND '2024-03-06T23'
"""
