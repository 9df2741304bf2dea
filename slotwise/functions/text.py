"""Text expressions: phone digits, title case and length rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A maximal run of Unicode letters and digits, or a run of anything else.
_RUNS = r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"
_WORD = r"^[\p{L}\p{N}]"
# White space and line terminators removed by JavaScript's String.trim.
_JS_SPACE = r"[\t\n\x{0B}\f\r\x{00A0}\x{FEFF}\x{2028}\x{2029}\p{Zs}]"


def digits_only(phone: Column) -> Column:
    """ASCII digits of a phone in order; '' for null."""
    return F.regexp_replace(F.coalesce(phone, F.lit("")), "[^0-9]", "")


def trim_white(c: Column) -> Column:
    """Trim all leading and trailing white space, as JavaScript trim does."""
    return F.regexp_replace(c, rf"^{_JS_SPACE}+|{_JS_SPACE}+\z", "")


def title_case(c: Column) -> Column:
    """Upper-case the first character of every run of letters and digits and
    lower-case the rest; other characters are unchanged (D'Angelo, Anna-Maria)."""
    runs = F.regexp_extract_all(c, F.lit(_RUNS), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(_WORD),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(c.isNull(), F.lit(None)).otherwise(F.array_join(cased, ""))


def utf16_units(c: Column) -> Column:
    """Length in UTF-16 code units, as a browser counts it (an emoji is 2)."""
    return (F.length(F.encode(c, "UTF-16BE")) / 2).cast("int")


def blank_to_null(c: Column) -> Column:
    """Trim spaces; an empty result becomes null."""
    return F.nullif(F.trim(c), F.lit(""))
