"""Per-object helpers run inside Spark tasks: decode a landing object and split it into records.

A landing object's format is known only from its content (and a ``.gz``
suffix), and records may be written back to back with no delimiter, which
no Spark reader splits correctly. These helpers handle one object at a time;
``sources.landing`` runs them over Arrow batches with ``mapInArrow``, so the
objects are spread across tasks and the records flow back into Spark.
"""

from __future__ import annotations

import csv
import gzip
import io
import json
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, groupby

import pyarrow as pa

READING_FIELDS = ("timestamp", "device_id", "sensor_a", "sensor_b", "sensor_c", "location")

# Format names, in the order they are tried.
JSON_ARRAY = "json_array"
JSONL = "jsonl"
CONCATENATED = "concatenated"
CSV = "csv"
NONE = "none"

# Parsing modes besides the single-format names above.
AUTO = "auto"
CONCATENATED_ONLY = "concatenated_only"
DECODE_ONLY = "decode_only"

_LINE_BREAK = re.compile(r"\r\n|\r|\n")
_HALF_PAIR = re.compile("[\ud800-\udfff]")
# A string, or a bracket outside of strings; a string that never ends takes the rest.
_STRUCTURE = re.compile(r'"(?:[^"\\]|\\.)*(?:"|\Z)|[{}\[\]]', re.DOTALL)
_SCALAR = re.compile(r'"(?:[^"\\]|\\.)*"|[^\s"]+|"')
_DAMAGED = object()
_VALID_REPLACEMENT_CHAR = "\ufffd".encode("utf-8")


@dataclass
class DecodedObject:
    readable: bool
    text: str | None = None
    content_bytes: int | None = None
    chars: int | None = None
    replaced: int | None = None


@dataclass
class ParsedObject:
    format: str
    records: list[tuple[list[str | None], list[str]]] = field(default_factory=list)
    skipped_lines: int = 0


def decode(key: str, body: bytes) -> DecodedObject:
    """Gunzip ``*.gz`` bodies (all members) and decode UTF-8, replacing bad bytes.

    A corrupt or truncated gzip stream makes the object unreadable as a whole.
    Each maximal ill-formed byte sequence becomes one U+FFFD.
    """
    if key.endswith(".gz"):
        try:
            body = gzip.decompress(body)
        except (OSError, EOFError, zlib.error):
            return DecodedObject(readable=False)
    text = body.decode("utf-8", errors="replace")
    replaced = text.count("\ufffd") - body.count(_VALID_REPLACEMENT_CHAR)
    return DecodedObject(True, text, len(body), len(text), replaced)


def value_text(v) -> str | None:
    """A JSON value as reading text: strings unchanged, numbers as their shortest text."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float):
        return repr(v)
    if isinstance(v, int):
        return str(v)
    return json.dumps(v, ensure_ascii=False)


def lines(text: str) -> list[str]:
    """Split on CR, LF or CRLF only (a JSON string may hold other separators)."""
    return _LINE_BREAK.split(text)


def _whole(text: str) -> str:
    """The text with U+FFFD for halves of surrogate pairs, which JSON escapes can spell but no text can hold."""
    return text if text.isascii() else _HALF_PAIR.sub("\ufffd", text)


def _record(obj: dict) -> tuple[list[str | None], list[str]]:
    values = [v if isinstance(v := obj.get(f), str) else value_text(v) for f in READING_FIELDS]
    names = list(obj) if "".join(obj).isascii() else [_whole(k) for k in obj]
    return [v if v is None or v.isascii() else _whole(v) for v in values], names


def _load(text: str):
    """The JSON value that ``text`` is, or ``_DAMAGED``; nesting too deep to follow counts as damage."""
    try:
        return json.loads(text)
    except (ValueError, RecursionError):
        return _DAMAGED


def _one_json_object(line: str):
    value = _load(line)
    return value if isinstance(value, dict) else None


def is_json_array(text: str) -> bool:
    """True when the whole text, white space aside, is one JSON array."""
    return isinstance(_load(text), list)


def parse_json_array(text: str) -> list:
    """Records of a text that is one JSON array starting with an object; elements of other kinds are left out."""
    match _load(text):
        case [dict(), *_] as elements:
            return [_record(e) for e in elements if isinstance(e, dict)]
        case _:
            return []


def parse_json_lines(text: str) -> tuple[list, int]:
    """Records of lines that are exactly one JSON object, and the count of other non-blank lines."""
    records, skipped = [], 0
    for line in lines(text):
        if not line.strip():
            continue
        obj = _one_json_object(line.strip())
        if obj is None:
            skipped += 1
        else:
            records.append(_record(obj))
    return records, skipped


def top_level_objects(text: str) -> Iterator[tuple[str, str]]:
    """Each outermost object or array of a text, after what stands between it and the one before.

    Only brackets and strings are looked at, so this takes no more memory than
    one object and does not depend on how deeply it is nested. An object that is
    never closed comes out as it is, up to the end.
    """
    depth = opened = closed = 0
    for token in _STRUCTURE.finditer(text):
        if token[0] in "{[":
            if not depth:
                opened = token.start()
            depth += 1
        elif token[0] in "}]" and depth:
            depth -= 1
            if not depth:
                yield text[closed:opened], text[opened : token.end()]
                closed = token.end()
    if depth:
        yield text[closed:opened], text[opened:]


def parse_concatenated(text: str) -> list:
    """Records of JSON objects written back to back, up to the first damage.

    Other JSON values may stand between them; any other text there is damage.
    """
    records = []
    for between, value in top_level_objects(text):
        if any(_load(word) is _DAMAGED for word in _SCALAR.findall(between)):
            break
        if (value := _load(value)) is _DAMAGED:
            break
        if isinstance(value, dict):
            records.append(_record(value))
    return records


def csv_records(text: Iterable[str]) -> Iterator[tuple[list[str | None], list[str]]]:
    """The records of a CSV text that comes line by line, with the line ends it has; see ``parse_csv``."""
    csv.field_size_limit(2**31 - 1)
    text, opening, filled = iter(text), [], 0
    while filled < 2:
        if (line := next(text, None)) is None:
            return
        filled += bool(line.strip())
        opening.append(line)
    opening[0] = opening[0].removeprefix("\ufeff")
    rows = csv.reader(chain(opening, text))
    header = next(rows)
    place = {name: i for i, name in reversed(list(enumerate(header)))}
    wanted = [place.get(f, len(header)) for f in READING_FIELDS]
    padding = [""] * (len(header) + 1)
    for cells in rows:
        if cells:
            filled_up = cells[: len(header)] + padding
            yield [filled_up[i] or None for i in wanted], header


def parse_csv(text: str) -> list:
    """CSV with a header line: each later line that is not empty is one row, bound by header name.

    A byte order mark is no part of the first name, line ends may be of any
    kind, and values may be of any length. Of repeated names the first counts.
    """
    return list(csv_records(io.StringIO(text, newline="")))


def parse(text: str) -> ParsedObject:
    """Records of one object: the first rule yielding any wins.

    1. the whole text is a JSON array whose first element is an object;
    2. more than one non-blank line: each line that is one JSON object;
    3. JSON values back to back, up to the end or the first error;
    4. CSV with a header line.
    """
    records = parse_json_array(text)
    if records:
        return ParsedObject(JSON_ARRAY, records)
    if sum(1 for line in lines(text) if line.strip()) > 1:
        records, skipped = parse_json_lines(text)
        if records:
            return ParsedObject(JSONL, records, skipped)
    records = parse_concatenated(text)
    if records:
        return ParsedObject(CONCATENATED, records)
    records = parse_csv(text)
    if records:
        return ParsedObject(CSV, records)
    return ParsedObject(NONE)


def parse_mode(text: str, mode: str) -> ParsedObject:
    """Parse with one rule (or ``auto``, all rules in order)."""
    if mode == AUTO:
        return parse(text)
    if mode == DECODE_ONLY:
        return ParsedObject(NONE)
    if mode == JSON_ARRAY:
        records = parse_json_array(text)
        return ParsedObject(JSON_ARRAY if records else NONE, records)
    if mode == JSONL:
        records, skipped = parse_json_lines(text)
        return ParsedObject(JSONL if records else NONE, records, skipped)
    if mode == CONCATENATED_ONLY:
        if is_json_array(text):
            return ParsedObject(NONE)
        records = parse_concatenated(text)
        return ParsedObject(CONCATENATED if records else NONE, records)
    if mode == CSV:
        records = parse_csv(text)
        return ParsedObject(CSV if records else NONE, records)
    raise ValueError(f"unknown parsing mode {mode!r}")


ARROW_SCHEMA = pa.schema(
    [
        ("kind", pa.string()),
        ("object_key", pa.string()),
        ("readable", pa.bool_()),
        ("format", pa.string()),
        ("records", pa.int64()),
        ("skipped_lines", pa.int64()),
        ("content_bytes", pa.int64()),
        ("chars", pa.int64()),
        ("replaced", pa.int64()),
    ]
    + [(f, pa.string()) for f in READING_FIELDS]
    + [("fields", pa.list_(pa.string()))]
)


def parse_batches(mode: str):
    """A ``mapInArrow`` function: (object_key, body) batches to object and record rows.

    Every object yields one ``object`` row (format, record count, skipped
    lines, readable, decoded size, characters and replacements), then one
    ``record`` row per reading with the six fields as text and the record's
    keys in order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {name: [] for name in ARROW_SCHEMA.names}
            for key, body in zip(batch.column("object_key").to_pylist(), batch.column("body").to_pylist()):
                dec = decode(key, body or b"")
                parsed = parse_mode(dec.text, mode) if dec.readable else ParsedObject(NONE)
                n = len(parsed.records)
                alike = {"object_key": key, "readable": dec.readable, "format": parsed.format}
                of_object = {"records": n, "skipped_lines": parsed.skipped_lines, "content_bytes": dec.content_bytes, "chars": dec.chars, "replaced": dec.replaced}
                out["kind"] += ["object"] + ["record"] * n
                for name, value in alike.items():
                    out[name] += [value] * (n + 1)
                for name, value in of_object.items():
                    out[name] += [value] + [None] * n
                for i, name in enumerate(READING_FIELDS):
                    out[name] += [None] + [values[i] for values, _ in parsed.records]
                out["fields"] += [None] + [fields for _, fields in parsed.records]
            yield pa.RecordBatch.from_pydict(out, schema=ARROW_SCHEMA)

    return run


class _Pieces(io.RawIOBase):
    """The pieces of a file, one after another, as a file to read from."""

    def __init__(self, pieces: Iterator[bytes]):
        self.pieces, self.rest = pieces, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self.rest:
            if (piece := next(self.pieces, None)) is None:
                return 0
            self.rest = memoryview(piece)
        n = min(len(buffer), len(self.rest))
        buffer[:n], self.rest = self.rest[:n], self.rest[n:]
        return n


# A batch of parsed rows ends at either.
BATCH_ROWS = 4096
BATCH_CHARS = 4_000_000


def parse_csv_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A ``mapInArrow`` function: CSV files cut into pieces (object_key, piece), in order, to their readings.

    No more than a few pieces and rows are held, whatever the size of a file. Only
    a gzipped one is held whole, since a damaged one gives no rows at all.
    """
    schema = pa.schema([ARROW_SCHEMA.field(name) for name in ("object_key", *READING_FIELDS, "fields")])
    pieces = ((key.as_py(), piece.as_py()) for batch in batches for key, piece in zip(batch["object_key"], batch["piece"]))
    held, chars = [], 0
    for key, own in groupby(pieces, lambda row: row[0]):
        content = (piece for _, piece in own)
        if key.endswith(".gz"):
            text = io.StringIO(decode(key, b"".join(content)).text or "", newline="")
        else:
            text = io.TextIOWrapper(io.BufferedReader(_Pieces(content)), "utf-8", "replace", newline="")
        for values, fields in csv_records(text):
            held.append((key, *values, fields))
            chars += sum(len(v) for v in values if v)
            if len(held) >= BATCH_ROWS or chars >= BATCH_CHARS:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
                held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
