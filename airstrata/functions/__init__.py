"""Column expressions: parsing, JSON payloads, path lineage and averages.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from airstrata.functions.parsing import (
    lenient_decimal,
    lenient_time,
    strict_decimal,
    strict_time,
    trimmed,
)
from airstrata.functions.paths import collected_at_from_name, file_name_of, region_of
from airstrata.functions.payload import pack_payload, payload_fields
from airstrata.functions.stats import exact_avg

__all__ = [
    "collected_at_from_name",
    "exact_avg",
    "file_name_of",
    "lenient_decimal",
    "lenient_time",
    "pack_payload",
    "payload_fields",
    "region_of",
    "strict_decimal",
    "strict_time",
    "trimmed",
]
