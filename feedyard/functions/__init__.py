"""Column expressions shared by batch and streaming jobs."""
from feedyard.functions.parse import (
    date_any,
    decimal_text,
    empty_to_null,
    integer_text,
    number_text,
    signed_number,
    utc_date,
    utc_timestamp,
)
from feedyard.functions.text import (
    field_count,
    first_field,
    is_blank,
    legacy_field_count,
    scrub_text,
    split_fields,
    split_legacy,
    strip_chars,
    tokens,
)

__all__ = [
    
    "date_any", "decimal_text", "empty_to_null", "integer_text", "number_text", "signed_number",
    "utc_date", "utc_timestamp",
    "field_count", "first_field", "is_blank", "legacy_field_count", "scrub_text", "split_fields",
    "split_legacy", "strip_chars", "tokens",
]
