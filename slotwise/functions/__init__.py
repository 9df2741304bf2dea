"""Column expressions shared by the operators.  All are built-in Spark
functions, so they stay inside whole-stage code generation."""

from slotwise.functions.text import (
    digits_only,
    title_case,
    trim_white,
    utf16_units,
    blank_to_null,
)
from slotwise.functions.clock import (
    local_date,
    local_minute,
    local_instant,
    hhmm,
    hhmmss,
    ddmmyyyy,
    italian_long_date,
    iso_weekday,
    lit_ts,
    millis_key,
)
from slotwise.functions.ids import stable_uuid, placeholder_phone

__all__ = [
    "digits_only", "title_case", "trim_white", "utf16_units", "blank_to_null",
    "local_date", "local_minute", "local_instant", "hhmm", "hhmmss", "ddmmyyyy",
    "italian_long_date", "iso_weekday", "lit_ts",
    "millis_key", "stable_uuid", "placeholder_phone",
]
