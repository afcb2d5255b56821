"""Column expressions built only from Spark's own functions (no Python UDFs)."""

from soilscreen.functions.numbers import (
    NUMBER_PATTERN,
    nan_to_null,
    parse_limit,
    parse_number,
    ratio,
    round2,
    single_limit,
)
from soilscreen.functions.text import (
    WHITESPACE,
    is_blank,
    norm_key,
    norm_sample_type,
    stored_length,
    strip,
)

__all__ = [
    "NUMBER_PATTERN",
    "WHITESPACE",
    "is_blank",
    "nan_to_null",
    "norm_key",
    "norm_sample_type",
    "parse_limit",
    "parse_number",
    "ratio",
    "round2",
    "single_limit",
    "stored_length",
    "strip",
]
