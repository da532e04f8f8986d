"""Bare Avro binary datums of the reading and rule records, as native column expressions.

A datum is the record's fields in schema order with no header: a string is a
zig-zag varint byte length followed by UTF-8 bytes, and ints and enum
ordinals are zig-zag varints. Only these three types occur in the two fixed
schemas. Encoding is a native expression (varint bytes from bit operations,
concatenated as hex and unhexed once). Decoding walks each payload field by
field, each position depending on the previous one, which is vectorized over
Arrow batches with NumPy on the executors.

Spark's Avro module, where installed, decodes slightly differently: it
accepts a fifth int byte above 0x0F by dropping the overflow bits and keeps
invalid UTF-8 bytes, so the jobs use this decoder in every environment.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwire.schemas import DEVICE_TYPES, OPERATORS


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # "string", "int" or "enum"
    symbols: tuple[str, ...] = ()


READING_RECORD = (
    Field("id", "string"),
    Field("name", "string"),
    Field("value", "string"),
    Field("timestamp", "int"),
    Field("device", "enum", DEVICE_TYPES),
)

RULE_RECORD = (
    Field("id", "string"),
    Field("name", "string"),
    Field("state", "int"),
    Field("timestamp", "int"),
    Field("value", "int"),
    Field("operator", "enum", OPERATORS),
    Field("device", "enum", DEVICE_TYPES),
)

_TWO_POW_32 = 1 << 32


def _ship_with_tasks() -> None:
    """Send this module's code along with the decoding tasks.

    Executors then need no installed copy of the package: the batch decoder
    and the record layouts are serialized by value instead of by import path.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()


def _decode_batch(payloads, record: tuple[Field, ...]):
    """Decode one Arrow array of payloads; returns (columns by field name, ok mask).

    Every step is a NumPy operation over the whole batch: the five bytes at
    each row's position are gathered at once, the varint length is the first
    byte without its high bit, and string bytes are gathered into one buffer.
    Strings come back as binary, enums as ordinals.
    """
    import numpy as np
    import pyarrow as pa

    n = len(payloads)
    if n == 0:
        return {f.name: pa.nulls(0, pa.binary() if f.kind == "string" else pa.int64()) for f in record}, np.zeros(
            0, dtype=bool
        )
    payloads = payloads.cast(pa.binary())  # Spark may send 64-bit offsets
    bufs = payloads.buffers()
    offsets = np.frombuffer(bufs[1], dtype=np.int32)[payloads.offset : payloads.offset + n + 1].astype(np.int64)
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, dtype=np.uint8)
    data = np.concatenate([data, np.zeros(5, dtype=np.uint8)])
    ok = ~np.asarray(payloads.is_null().to_numpy(zero_copy_only=False), dtype=bool)
    pos = np.where(ok, offsets[:-1], 0)
    end = offsets[1:]
    five = np.arange(5)
    shifts = 7 * five
    columns = {}
    for field in record:
        idx = pos[:, None] + five[None, :]
        b = data[np.minimum(idx, len(data) - 1)].astype(np.int64)
        last = b < 128
        has_end = last.any(axis=1)
        nbytes = np.argmax(last, axis=1) + 1
        raw = (((b & 0x7F) << shifts[None, :]) * (five[None, :] < nbytes[:, None])).sum(axis=1)
        ok &= has_end & (pos + nbytes <= end) & (raw < _TWO_POW_32)
        value = (raw >> 1) ^ -(raw & 1)
        if field.kind == "string":
            start = pos + nbytes
            ok &= (value >= 0) & (start + value <= end)
            lengths = np.where(ok, value, 0)
            new_offsets = np.concatenate([[0], np.cumsum(lengths)])
            total = int(new_offsets[-1])
            gather = np.repeat(np.where(ok, start, 0) - new_offsets[:-1], lengths) + np.arange(total)
            columns[field.name] = pa.Array.from_buffers(
                pa.binary(),
                n,
                [None, pa.py_buffer(new_offsets.astype(np.int32)), pa.py_buffer(data[gather].tobytes())],
            )
            pos = np.where(ok, start + lengths, 0)
        else:
            if field.kind == "enum":
                ok &= (value >= 0) & (value < len(field.symbols))
            columns[field.name] = pa.array(np.where(ok, value, 0), type=pa.int64())
            pos = np.where(ok, pos + nbytes, 0)
    return columns, ok


def decode(df: DataFrame, payload: str, record: tuple[Field, ...], prefix: str = "_d") -> DataFrame:
    """Add one column per record field and `<prefix>_ok`, true when the payload decodes.

    Decoding fails when the payload is null or ends before the last field, a
    string length is negative, an int is longer than five bytes or outside
    int32, or an enum ordinal is out of range. Invalid UTF-8 becomes U+FFFD.
    Trailing bytes are ignored. Fields are null when the payload fails.

    The varint walk runs on Arrow batches in the Python workers (`mapInArrow`);
    UTF-8 repair and enum symbols are applied in the JVM afterwards. Only the
    columns of `df` travel to Python, so callers select what they need first.
    """
    import pyarrow as pa
    from pyspark.sql.types import BinaryType, BooleanType, LongType, StructField, StructType

    ok_col = f"{prefix}_ok"
    raw_names = {f.name: f"{prefix}_raw_{f.name}" for f in record}
    out_schema = StructType(
        list(df.schema.fields)
        + [
            StructField(raw_names[f.name], BinaryType() if f.kind == "string" else LongType())
            for f in record
        ]
        + [StructField(ok_col, BooleanType())]
    )

    def run(batches):
        for batch in batches:
            columns, ok = _decode_batch(batch.column(payload), record)
            mask = pa.array(ok)
            arrays = list(batch.columns) + [
                pa.compute.if_else(mask, columns[f.name], pa.scalar(None, columns[f.name].type)) for f in record
            ]
            yield pa.RecordBatch.from_arrays(arrays + [mask], schema=out_schema_arrow)

    out_schema_arrow = pa.schema(
        [pa.field(f.name, _arrow_type(f.dataType), nullable=True) for f in out_schema.fields]
    )
    walked = df.mapInArrow(run, out_schema)
    fields = []
    for f in record:
        raw = F.col(raw_names[f.name])
        if f.kind == "string":
            fields.append(F.make_valid_utf8(raw.cast("string")).alias(f.name))
        elif f.kind == "int":
            fields.append(raw.cast("int").alias(f.name))
        else:
            symbols = F.array(*[F.lit(s) for s in f.symbols])
            fields.append(F.get(symbols, raw.cast("int")).alias(f.name))
    keep = [F.col(c) for c in df.columns if c not in {f.name for f in record}]
    return walked.select(*keep, *fields, F.col(ok_col))


def _arrow_type(spark_type):
    import pyarrow as pa
    from pyspark.sql.types import BinaryType, BooleanType, IntegerType, LongType, StringType, TimestampType

    mapping = {
        BinaryType: pa.binary(),
        BooleanType: pa.bool_(),
        IntegerType: pa.int32(),
        LongType: pa.int64(),
        StringType: pa.string(),
        TimestampType: pa.timestamp("us", tz="UTC"),
    }
    return mapping[type(spark_type)]


def _varint_bytes(zigzag: Column) -> Column:
    """The varint bytes of a zig-zag encoded value in [0, 2**32), as binary.

    All five candidate bytes (low 7-bit group first, continuation bit set when
    higher groups remain) form one 40-bit big-endian number, which is unhexed
    once and cut to the bytes the value needs.
    """
    number = F.lit(0).cast("long")
    count = F.lit(1)
    for k in range(5):
        more = zigzag >= F.lit(1 << (7 * (k + 1)))
        byte = F.shiftright(zigzag, 7 * k).bitwiseAND(F.lit(0x7F)).bitwiseOR(F.when(more, F.lit(0x80)).otherwise(F.lit(0)))
        number = number.bitwiseOR(F.shiftleft(byte, 8 * (4 - k)))
        if k < 4:
            count = count + more.cast("int")
    return F.unhex(F.lpad(F.hex(number), 10, "0")).substr(F.lit(1), count)


def with_encoded(df: DataFrame, record: tuple[Field, ...], out: str = "payload") -> DataFrame:
    """Add `out`, the bare Avro datum of a record whose fields are columns of the same names.

    Strings are written as their UTF-8 bytes; enums as the ordinal of their
    symbol. Each zig-zag value is computed once in its own projection. Callers
    encode only validated records: a null or unknown value gives a null datum.
    """
    staged = df
    pieces = []
    for i, field in enumerate(record):
        col = F.col(field.name)
        if field.kind == "string":
            number = F.octet_length(col).cast("long")
        elif field.kind == "int":
            number = col.cast("long")
        else:
            ordinal = F.array_position(F.array(*[F.lit(s) for s in field.symbols]), col) - 1
            number = F.when(ordinal >= 0, ordinal).cast("long")
        zz = f"_zz{i}"
        staged = staged.withColumn(zz, F.shiftleft(number, 1).bitwiseXOR(F.shiftright(number, 63)))
        pieces.append(_varint_bytes(F.col(zz)))
        if field.kind == "string":
            pieces.append(col.cast("binary"))
    return staged.withColumn(out, F.concat(*pieces)).drop(*[f"_zz{i}" for i in range(len(record))])
