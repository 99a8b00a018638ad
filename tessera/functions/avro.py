"""Bare Avro datums (no container header, no schema id) as Spark columns.

Encoding is built from Spark expressions only: a zigzag varint is a fixed
chain of shifts and masks, a string is its varint byte length followed by
its UTF-8 bytes, a record is the concatenation of its fields, and a
``[null, T]`` union is a branch index followed by the branch. The bytes are
assembled as hex text and turned into binary with ``unhex``, so encoding
stays in the JVM and in generated code.

Decoding needs a cursor over the bytes, which no built-in expression has,
so it runs as a pandas function that moves one cursor per datum through a
whole Arrow batch at once. It is limited to what these schemas use: records,
string, int, long and nullable unions.
It validates every value: a truncated datum, bytes left over, an invalid
union branch, an out-of-range int or invalid UTF-8 marks the row as bad
instead of failing the job.

Reading under a different reader schema is a projection after decoding:
fields match by name at every depth, added fields take their default, and
fields the reader does not know are dropped. A field with no default that
the writer lacks is an error raised before any job runs.
"""

from __future__ import annotations

import copy
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# The user record schemas: basic (name, id, age), v1 (adds the address
# record), and v2 (adds a nullable uuid and an address house number, both
# with defaults, in the middle of their records).
USER_BASIC = {
    "type": "record",
    "name": "User",
    "fields": [
        {"name": "name", "type": "string"},
        {"name": "id", "type": "long"},
        {"name": "age", "type": "int"},
    ],
}
USER_V1 = {
    "type": "record",
    "name": "User",
    "fields": [
        {"name": "name", "type": "string"},
        {"name": "id", "type": "long"},
        {"name": "age", "type": "int"},
        {
            "name": "user_address",
            "type": {
                "type": "record",
                "name": "address",
                "fields": [{"name": "city", "type": "string"}, {"name": "pin", "type": "long"}],
            },
        },
    ],
}
USER_V2 = {
    "type": "record",
    "name": "User",
    "fields": [
        {"name": "name", "type": "string"},
        {"name": "uuid", "type": ["null", "string"], "default": None},
        {"name": "id", "type": "long"},
        {"name": "age", "type": "int"},
        {
            "name": "user_address",
            "type": {
                "type": "record",
                "name": "address",
                "fields": [
                    {"name": "city", "type": "string"},
                    {"name": "house_no", "type": "long", "default": 0},
                    {"name": "pin", "type": "long"},
                ],
            },
        },
    ],
}

_PRIMITIVES = {"string": T.StringType(), "int": T.IntegerType(), "long": T.LongType()}


class AvroSchemaError(ValueError):
    """A schema uses something these codecs do not support, or cannot be resolved."""


def _nullable_branch(t) -> tuple[int, int, object] | None:
    """For ``[null, T]`` or ``[T, null]``: (null index, T index, T)."""
    if isinstance(t, list):
        if len(t) != 2 or "null" not in t:
            raise AvroSchemaError(f"only two-branch unions with null are supported: {t}")
        n = t.index("null")
        return n, 1 - n, t[1 - n]
    return None


def spark_type(t) -> T.DataType:
    """The Spark type a schema maps to."""
    nb = _nullable_branch(t)
    if nb:
        return spark_type(nb[2])
    if isinstance(t, dict) and t.get("type") == "record":
        return T.StructType([T.StructField(f["name"], spark_type(f["type"]), is_nullable(f["type"])) for f in t["fields"]])
    if isinstance(t, dict):
        return spark_type(t["type"])
    if t in _PRIMITIVES:
        return _PRIMITIVES[t]
    raise AvroSchemaError(f"unsupported Avro type {t!r}")


def is_nullable(t) -> bool:
    """Whether a schema is a ``[null, T]`` union."""
    return _nullable_branch(t) is not None


def schema_for_struct(struct: T.StructType, name: str = "Record") -> dict:
    """An Avro record schema for a Spark struct; nullable fields become ``[null, T]``."""
    names = {T.StringType(): "string", T.IntegerType(): "int", T.LongType(): "long"}
    fields = []
    for f in struct.fields:
        if isinstance(f.dataType, T.StructType):
            t = schema_for_struct(f.dataType, f.name)
        elif f.dataType in names:
            t = names[f.dataType]
        else:
            raise AvroSchemaError(f"unsupported column type {f.dataType} for {f.name}")
        fields.append({"name": f.name, "type": ["null", t] if f.nullable else t})
    return {"type": "record", "name": name, "fields": fields}


# ---------------------------------------------------------------- encoding


def _zigzag(c: Column) -> Column:
    v = c.cast("long")
    return F.shiftleft(v, 1).bitwiseXOR(F.shiftright(v, 63))


def _varint_hex(z: Column, max_bytes: int) -> Column:
    parts = []
    for i in range(max_bytes):
        rest = F.shiftrightunsigned(z, 7 * i)
        group = rest.bitwiseAND(F.lit(0x7F))
        if i < max_bytes - 1:
            more = F.shiftrightunsigned(z, 7 * (i + 1)) != 0
            group = F.when(more, group.bitwiseOR(F.lit(0x80))).otherwise(group)
        byte_hex = F.lpad(F.hex(group), 2, "0")
        parts.append(byte_hex if i == 0 else F.when(rest != 0, byte_hex).otherwise(F.lit("")))
    return F.concat(*parts)


def _const_hex(n: int) -> str:
    z = (n << 1) ^ (n >> 63)
    out = []
    while True:
        b = z & 0x7F
        z >>= 7
        out.append(b | (0x80 if z else 0))
        if not z:
            return bytes(out).hex().upper()


def _encode_hex(c: Column, t) -> Column:
    nb = _nullable_branch(t)
    if nb:
        null_i, val_i, inner = nb
        return F.when(c.isNull(), F.lit(_const_hex(null_i))).otherwise(
            F.concat(F.lit(_const_hex(val_i)), _encode_hex(c, inner))
        )
    if isinstance(t, dict) and t.get("type") == "record":
        return F.concat(*[_encode_hex(c.getField(f["name"]), f["type"]) for f in t["fields"]])
    if isinstance(t, dict):
        return _encode_hex(c, t["type"])
    if t == "string":
        return F.concat(_varint_hex(_zigzag(F.octet_length(c)), 10), F.hex(c))
    if t == "long":
        return _varint_hex(_zigzag(c), 10)
    if t == "int":
        return _varint_hex(_zigzag(c), 5)
    raise AvroSchemaError(f"unsupported Avro type {t!r}")


def to_avro_binary(record: Column, schema: dict) -> Column:
    """Encode a struct column as one bare Avro datum; a null in a non-null field gives null."""
    return F.unhex(_encode_hex(record, schema))


# ---------------------------------------------------------------- decoding


@dataclass(frozen=True)
class _Leaf:
    path: tuple[str, ...]
    kind: str

    @property
    def column(self) -> str:
        return "__".join(self.path)


def _leaves(t, path=()) -> list[_Leaf]:
    nb = _nullable_branch(t)
    if nb:
        inner = nb[2]
        if isinstance(inner, dict) and inner.get("type") == "record":
            raise AvroSchemaError("nullable records are not supported")
        return _leaves(inner, path)
    if isinstance(t, dict) and t.get("type") == "record":
        out = []
        for f in t["fields"]:
            out.extend(_leaves(f["type"], path + (f["name"],)))
        return out
    if isinstance(t, dict):
        return _leaves(t["type"], path)
    if t in _PRIMITIVES:
        return [_Leaf(path, t)]
    raise AvroSchemaError(f"unsupported Avro type {t!r}")


class _Datums:
    """A batch of datums, the read position in each, and the first fault found in each."""

    def __init__(self, values: pa.Array):
        filled = values.fill_null(b"")
        _, offsets, data = filled.buffers()
        offsets = np.frombuffer(offsets, np.int64)[filled.offset : filled.offset + len(filled) + 1] if len(filled) else np.zeros(1, np.int64)
        self.data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        self.at, self.end = offsets[:-1].copy(), offsets[1:]
        self.faults = np.full(len(filled), None, object)

    def longs(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read one integer from each of ``rows``; returns the rows that hold one, and its value."""
        total = np.zeros(len(rows), np.uint64)
        valid = np.ones(len(rows), bool)
        more = np.arange(len(rows))
        # 64 bits take at most ten bytes of seven bits.
        for shift in range(0, 70, 7):
            short = self.at[rows[more]] >= self.end[rows[more]]
            self.faults[rows[more[short]]] = "truncated"
            valid[more[short]] = False
            more = more[~short]
            byte = self.data[self.at[rows[more]]]
            self.at[rows[more]] += 1
            total[more] |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
            more = more[byte >= 0x80]
            if not len(more):
                break
        self.faults[rows[more]] = "varint too long"
        valid[more] = False
        values = (total >> np.uint64(1)) ^ (np.uint64(0) - (total & np.uint64(1)))
        return rows[valid], values[valid].view(np.int64)

    def strings(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read one string from each of ``rows``; returns the rows that hold one, and its text."""
        rows, sizes = self.longs(rows)
        fits = (sizes >= 0) & (sizes <= self.end[rows] - self.at[rows])
        self.faults[rows[~fits]] = "bad string length"
        rows, sizes = rows[fits], sizes[fits]
        ends = np.cumsum(sizes)
        flat = np.arange(sizes.sum()) + np.repeat(self.at[rows] - (ends - sizes), sizes)
        self.at[rows] += sizes
        buffers = [None, pa.py_buffer(np.concatenate(([0], ends)).astype(np.int64)), pa.py_buffer(self.data[flat])]
        texts = pa.Array.from_buffers(pa.large_binary(), len(rows), buffers)
        valid = np.ones(len(rows), bool)
        valid[_invalid_utf8(texts)] = False
        self.faults[rows[~valid]] = "invalid utf-8"
        texts = texts.filter(pa.array(valid)).cast(pa.large_string())
        return rows[valid], texts.to_numpy(zero_copy_only=False)


def _invalid_utf8(texts: pa.Array, first: int = 0) -> list[int]:
    """Positions of invalid texts, found by halving the ranges that hold one."""
    try:
        texts.cast(pa.large_string())
        return []
    except pa.ArrowInvalid:
        half = len(texts) // 2
        return _invalid_utf8(texts[:half], first) + _invalid_utf8(texts[half:], first + half) if half else [first]


def _read(datums: _Datums, t, rows: np.ndarray, leaves: list) -> np.ndarray:
    """Read type ``t`` from each of ``rows`` and return the rows without a fault.

    Appends the rows and values of every leaf to ``leaves``.
    """
    nb = _nullable_branch(t)
    if nb:
        null_branch, value_branch, inner = nb
        rows, branch = datums.longs(rows)
        datums.faults[rows[(branch != null_branch) & (branch != value_branch)]] = "bad union branch"
        filled = _read(datums, inner, rows[branch == value_branch], leaves)
        return np.union1d(rows[branch == null_branch], filled)
    if isinstance(t, dict) and t.get("type") == "record":
        for f in t["fields"]:
            rows = _read(datums, f["type"], rows, leaves)
        return rows
    if isinstance(t, dict):
        return _read(datums, t["type"], rows, leaves)
    rows, values = datums.strings(rows) if t == "string" else datums.longs(rows)
    if t == "int":
        fits = (values >= -(2**31)) & (values < 2**31)
        datums.faults[rows[~fits]] = "int out of range"
        rows, values = rows[fits], values[fits]
    leaves.append((rows, values))
    return rows


def _column(kind: str, size: int, rows: np.ndarray, values: np.ndarray) -> pd.Series:
    """A column of ``size`` rows that holds ``values`` at ``rows`` and null elsewhere."""
    if kind == "string":
        column = np.full(size, None, object)
        column[rows] = values
        return pd.Series(column, dtype=object)
    column, missing = np.zeros(size, np.int32 if kind == "int" else np.int64), np.ones(size, bool)
    column[rows], missing[rows] = values, False
    return pd.Series(pd.arrays.IntegerArray(column, missing))


def _decoded_struct_type(leaves: list[_Leaf]) -> T.StructType:
    fields = [T.StructField(leaf.column, _PRIMITIVES[leaf.kind]) for leaf in leaves]
    return T.StructType(fields + [T.StructField("_error", T.StringType())])


def _decoder(schema: dict):
    leaves = _leaves(schema)

    @pandas_udf(_decoded_struct_type(leaves))
    def decode(values: pd.Series) -> pd.DataFrame:
        given = pa.array(values, pa.large_binary(), from_pandas=True)
        datums, found = _Datums(given), []
        datums.faults[datums.at == datums.end] = "empty"
        datums.faults[given.is_null().to_numpy(zero_copy_only=False)] = "null"
        rows = _read(datums, schema, np.flatnonzero(datums.at < datums.end), found)
        datums.faults[rows[datums.at[rows] < datums.end[rows]]] = "bytes left over"
        columns = {leaf.column: _column(leaf.kind, len(given), *f) for leaf, f in zip(leaves, found)}
        return pd.DataFrame(columns | {"_error": pd.Series(datums.faults, dtype=object)})

    return decode, leaves


def _nest(decoded: Column, t, path=()) -> Column:
    nb = _nullable_branch(t)
    if nb:
        return _nest(decoded, nb[2], path)
    if isinstance(t, dict) and t.get("type") == "record":
        return F.struct(*[_nest(decoded, f["type"], path + (f["name"],)).alias(f["name"]) for f in t["fields"]])
    if isinstance(t, dict):
        return _nest(decoded, t["type"], path)
    return decoded.getField("__".join(path))


def from_avro_binary(value: Column, schema: dict) -> Column:
    """Decode bare datums written with ``schema``.

    Returns a struct ``{datum: <schema as struct>, error: string}``; ``error``
    is null for a valid datum and names the fault otherwise (``datum`` is
    then null).
    """
    decode, _ = _decoder(schema)
    decoded = decode(value)
    datum = F.when(decoded.getField("_error").isNull(), _nest(decoded, schema))
    return F.struct(datum.alias("datum"), decoded.getField("_error").alias("error"))


def decode_values(messages: DataFrame, schema: dict) -> DataFrame:
    """Add ``datum`` and ``error`` of each message's ``value``, as :func:`from_avro_binary` gives them.

    The decoder runs once per message: Spark may not repeat it for a filter
    on ``error``, as it may with an expression.
    """
    decode, _ = _decoder(schema)
    decoded = messages.withColumn("_decoded", decode.asNondeterministic()(F.col("value")))
    error = F.col("_decoded").getField("_error")
    datum = F.when(error.isNull(), _nest(F.col("_decoded"), schema))
    return decoded.select(*messages.columns, datum.alias("datum"), error.alias("error"))


# -------------------------------------------------------------- resolution


def _record_fields(t) -> dict[str, dict]:
    return {f["name"]: f for f in t["fields"]}


def _resolve(writer_col: Column, writer_t, reader_t, where: str) -> Column:
    wn, rn = _nullable_branch(writer_t), _nullable_branch(reader_t)
    w = wn[2] if wn else writer_t
    r = rn[2] if rn else reader_t
    if isinstance(w, dict) and w.get("type") != "record":
        w = w["type"]
    if isinstance(r, dict) and r.get("type") != "record":
        r = r["type"]
    if isinstance(r, dict):
        if not (isinstance(w, dict) and w.get("type") == "record"):
            raise AvroSchemaError(f"{where}: reader expects a record")
        wf = _record_fields(w)
        parts = []
        for f in r["fields"]:
            name = f["name"]
            if name in wf:
                parts.append(_resolve(writer_col.getField(name), wf[name]["type"], f["type"], f"{where}.{name}").alias(name))
            elif "default" in f:
                parts.append(F.lit(f["default"]).cast(spark_type(f["type"])).alias(name))
            else:
                raise AvroSchemaError(f"{where}.{name} is added by the reader schema and has no default")
        return F.when(writer_col.isNotNull(), F.struct(*parts))
    if w == r or (w == "int" and r == "long"):
        return writer_col.cast(spark_type(r))
    raise AvroSchemaError(f"{where}: cannot read {w!r} as {r!r}")


def resolve(datum: Column, writer: dict, reader: dict) -> Column:
    """Project a decoded ``writer`` struct onto ``reader``, matching fields by name."""
    return _resolve(datum, writer, reader, reader.get("name", "record"))


def check_resolvable(writer: dict, reader: dict) -> None:
    """Raise :class:`AvroSchemaError` now if ``reader`` cannot read ``writer`` data."""
    _check(copy.deepcopy(writer), copy.deepcopy(reader), reader.get("name", "record"))


def _check(w, r, where):
    wn, rn = _nullable_branch(w), _nullable_branch(r)
    w = wn[2] if wn else w
    r = rn[2] if rn else r
    if isinstance(r, dict) and r.get("type") == "record":
        wf = _record_fields(w) if isinstance(w, dict) and w.get("type") == "record" else None
        if wf is None:
            raise AvroSchemaError(f"{where}: reader expects a record")
        for f in r["fields"]:
            if f["name"] in wf:
                _check(wf[f["name"]]["type"], f["type"], f"{where}.{f['name']}")
            elif "default" not in f:
                raise AvroSchemaError(f"{where}.{f['name']} is added by the reader schema and has no default")
