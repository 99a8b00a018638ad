"""Text codecs as Spark expressions: delimited payloads and JSON lines.

* ``parse_fields`` cuts a payload at a delimiter with no quoting and reads
  fields by position. Integers accept surrounding ASCII white space and a
  sign; anything else (empty, decimal, non-numeric, out of range) is null.
* ``format_fields`` joins values by position; a null becomes an empty field
  so every payload keeps its field count.
* ``json_object`` writes one JSON object with fields in a fixed order:
  strings escape quote, backslash, ``\\n``, ``\\r`` and ``\\t`` by name and
  other control characters as ``\\u00XX``; everything else, non-ASCII
  included, is written as is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ASCII_SPACE = "[ \\t\\n\\x0B\\f\\r]*"
# Anchored with \A and \z: "$" would also match before a final line terminator.
_INTEGER = f"\\A{_ASCII_SPACE}([+-]?[0-9]+){_ASCII_SPACE}\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_fields(text: Column | str, sep: str, fields: list[tuple[str, str]]) -> list[Column]:
    """Columns for ``fields`` = [(name, 'string' | 'int' | 'bigint'), ...] read by position.

    ``sep`` is taken literally.
    """
    parts = F.split(_col(text), f"\\Q{sep}\\E", -1)
    out = []
    for i, (name, kind) in enumerate(fields):
        raw = F.get(parts, i)
        if kind == "string":
            out.append(raw.alias(name))
        else:
            out.append(F.regexp_extract(raw, _INTEGER, 1).try_cast(kind).alias(name))
    return out


def format_fields(cols: list[Column | str], sep: str) -> Column:
    """Values joined by ``sep``; a null is an empty field, numbers plain decimal."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])


_NAMED_ESCAPES = [("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t"), ("\b", "\\b"), ("\f", "\\f")]


def json_string(c: Column | str) -> Column:
    """A JSON string literal for a text column (null stays null)."""
    s = _col(c)
    for raw, escaped in _NAMED_ESCAPES:
        s = F.replace(s, F.lit(raw), F.lit(escaped))
    for code in range(0x20):
        ch = chr(code)
        if ch in "\n\r\t\b\f":
            continue
        s = F.replace(s, F.lit(ch), F.lit(f"\\u{code:04X}"))
    return F.concat(F.lit('"'), s, F.lit('"'))


def json_value(c: Column | str, kind: str) -> Column:
    """A JSON value: a string literal for ``kind == "string"``, plain decimal text otherwise."""
    if kind == "string":
        return json_string(c)
    return _col(c).cast("string")


def json_object(fields: list[tuple[str, Column | str, object]]) -> Column:
    """``{"a":...,"b":...}`` with fields in order; ``kind`` is 'string', 'number' or a nested field list."""
    parts = []
    for i, (name, c, kind) in enumerate(fields):
        value = json_object(kind) if isinstance(kind, list) else json_value(c, kind)
        parts.append(F.lit(("," if i else "{") + f'"{name}":'))
        parts.append(F.coalesce(value, F.lit("null")))
    parts.append(F.lit("}"))
    return F.concat(*parts)
