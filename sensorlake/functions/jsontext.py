"""JVM-side JSON checks and field access on text columns.

``parse_one_object`` tells whether a text is exactly one JSON object: put in an
array before a marker, it must come out as the only element before that marker. A
bare parse would accept trailing junk or several objects written back to back. Fields are then read from the parsed variant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OBJECT_START = r"^\s*\{"
_MARKER = "end of the object"
# A sensor value of infinity or NaN, as a bare word. Quotes inside a string are escaped, so no string matches.
_BARE_INFINITY = r'("sensor_[abc]"\s*:\s*)(-?)Infinity(?=\s*[,}])'
_BARE_NAN = r'("sensor_[abc]"\s*:\s*)NaN(?=\s*[,}])'


def quote_bare_numbers(text: Column) -> Column:
    """JSON in which infinite and NaN sensor values, which some writers leave bare, are strings."""
    return F.regexp_replace(F.regexp_replace(text, _BARE_INFINITY, '$1"$2inf"'), _BARE_NAN, '$1"nan"')


def parse_one_object(text: Column) -> tuple[Column, Column]:
    """``(ok, payload)``: whether ``text`` is one JSON object, and its variant."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), quote_bare_numbers(text), F.lit(f',"{_MARKER}"]')))
    first = F.variant_get(wrapped, "$[0]", "variant")
    second = F.try_variant_get(wrapped, "$[1]", "string")
    alone = F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    ok = F.coalesce((second == _MARKER) & alone & text.rlike(_OBJECT_START), F.lit(False))
    return ok, F.when(ok, first)


def field_text(payload: Column, name: str) -> Column:
    """A field as text: strings unchanged, numbers and booleans as their text, null or absent as null."""
    return F.variant_get(payload, f"$.{name}", "string")


def field_string(payload: Column, name: str) -> Column:
    """A field only when it is a JSON string, else null."""
    f = F.variant_get(payload, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(f) == "STRING", F.variant_get(f, "$", "string"))


def keep_where(df, condition: Column, columns: list):
    """Rows meeting ``condition``, as the given columns.

    Written as a generator over a one-element (or null) array instead of a
    filter: a filter on computed columns is pushed below their projection
    with every expression inlined into each condition, and a JSON parse
    would then run once per condition instead of once per row.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))
