"""Scalar column functions: strict value parsing, record checks and JSON rendering."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripwire.schemas import DEVICE_TYPES, OPERATORS, READING_FIELDS

# An optional sign then ASCII digits, anchored at the absolute end of input
# (`$` would also match before a trailing newline).
_INT_TEXT = r"^[+-]?[0-9]+\z"


def parse_int32(value: Column | str = "value") -> Column:
    """Strict text to int32: optional sign and ASCII digits, in range, else null.

    The regex rejects white space, decimals, exponents and non-ASCII digits that
    a bare cast would accept or mis-read; `try_cast` turns out-of-range digit
    strings into null instead of failing.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.when(v.rlike(_INT_TEXT), v.try_cast("int"))


def known_device(device: Column | str = "device") -> Column:
    """True when the device type is exactly one of the enum symbols."""
    d = F.col(device) if isinstance(device, str) else device
    return d.isin(*DEVICE_TYPES)


def known_operator(operator: Column | str = "operator") -> Column:
    """True when the operator is exactly one of the enum symbols."""
    o = F.col(operator) if isinstance(operator, str) else operator
    return o.isin(*OPERATORS)


def is_valid_reading() -> Column:
    """Every reading field present and the device type a known symbol."""
    present = F.col("id").isNotNull()
    for name in READING_FIELDS[1:]:
        present = present & F.col(name).isNotNull()
    return present & known_device("device")


def reading_json(prefix: str = "") -> Column:
    """Compact JSON of a reading in schema order: value as text, timestamp as a number.

    `to_json` drops null fields, so callers render only validated readings.
    """
    return F.to_json(F.struct(*[F.col(f"{prefix}{name}").alias(name) for name in READING_FIELDS]))
