"""Column expressions shared by the jobs; all run JVM-side inside codegen."""

from tripwire.functions.values import (
    is_valid_reading,
    known_device,
    known_operator,
    parse_int32,
    reading_json,
)

__all__ = ["is_valid_reading", "known_device", "known_operator", "parse_int32", "reading_json"]
