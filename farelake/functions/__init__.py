"""Column expressions: casts, timestamps, keys and code decoding."""

from farelake.functions.casts import (
    cast_numeric,
    parse_timestamp,
    round_numeric,
    safe_cast_integer,
    strict_whole_long,
)
from farelake.functions.codes import (
    ACCEPTED_PAYMENT_TYPES,
    payment_type_description,
    string_replace,
)
from farelake.functions.keys import surrogate_key
from farelake.functions.temporal import (
    duration_minutes,
    epoch_nanos_to_timestamp,
    extract_year,
    to_date,
    trunc_month,
)

__all__ = [
    "ACCEPTED_PAYMENT_TYPES", "cast_numeric", "duration_minutes",
    "epoch_nanos_to_timestamp", "extract_year", "parse_timestamp",
    "payment_type_description", "round_numeric", "safe_cast_integer",
    "strict_whole_long", "string_replace", "surrogate_key", "to_date",
    "trunc_month",
]
