"""Field rules of incoming requests.  Each returns a Column; an intake's
outcome is the first failing rule of an ordered list (``first_failure``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions.clock import iso_weekday
from slotwise.functions.text import digits_only, title_case, trim_white, utf16_units
from slotwise.policy import DEFAULT_POLICY, Policy


def first_failure(rules: list[tuple[str, Column]], otherwise: str | Column) -> Column:
    """The name of the first rule whose condition holds, else ``otherwise``.
    A null condition counts as not failing."""
    out = None
    for name, cond in rules:
        cond = F.coalesce(cond, F.lit(False))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    fallback = otherwise if isinstance(otherwise, Column) else F.lit(otherwise)
    return fallback if out is None else out.otherwise(fallback)


def malformed() -> Column:
    return F.col("parse_status") == "malformed"


def short_name(name: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Under the minimum length after trimming spaces; null counts empty."""
    return F.length(F.trim(F.coalesce(name, F.lit("")))) < policy.name_min_len


def bad_phone(phone: Column, policy: Policy = DEFAULT_POLICY, allow_empty: bool = False) -> Column:
    digits = digits_only(phone)
    wrong = ~F.length(digits).between(policy.phone_min_digits, policy.phone_max_digits)
    return (F.length(digits) > 0) & wrong if allow_empty else wrong


def bad_pin(pin: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    return ~F.coalesce(pin.rlike(policy.pin_pattern), F.lit(False))


def field_was_bad(key: str) -> Column:
    return F.array_contains(F.col("bad_fields"), F.lit(key))


def absent(value: str, key: str) -> Column:
    """The body has no usable value and did not carry a malformed one."""
    return F.col(value).isNull() & ~field_was_bad(key)


def closed_weekday(day: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    return iso_weekday(day).isin(*policy.closed_iso_weekdays)


def bad_time(minute: Column, key: str, policy: Policy = DEFAULT_POLICY) -> Column:
    """Unparseable or with seconds, before opening, at or after closing, or
    off the half hour."""
    return (
        minute.isNull() | field_was_bad(key)
        | (minute < policy.open_from_min) | (minute >= policy.open_until_min)
        | ~((minute % 60).isin(0, 30))
    )


def with_prices(df: DataFrame, services: DataFrame, service_col: str = "service") -> DataFrame:
    """Attach ``list_price`` by exact, case-sensitive service name."""
    prices = services.select(F.col("service").alias("__svc"), F.col("price").alias("list_price"))
    return df.join(prices, F.col(service_col) == F.col("__svc"), "left").drop("__svc")


def check_opening_hours(parsed: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Date and time of booking requests against open weekdays and the grid."""
    rows = parsed.where(F.col("kind").isin("staff_booking", "customer_booking") & ~malformed())
    verdict = first_failure(
        [
            ("missing_field", F.col("booking_date").isNull() | absent("booking_time_min", "p_booking_time")),
            ("closed_weekday", closed_weekday(F.col("booking_date"), policy)),
            ("bad_time", bad_time(F.col("booking_time_min"), "p_booking_time", policy)),
        ],
        "ok",
    )
    return rows.select("request_id", "booking_date", "booking_time_min", verdict.alias("verdict"))


def price_requests(parsed: DataFrame, services: DataFrame) -> DataFrame:
    """Price booking requests from the price list, or mark bad_service."""
    rows = parsed.where(F.col("kind").isin("staff_booking", "customer_booking") & ~malformed())
    priced = with_prices(rows.select("request_id", "service"), services)
    return priced.select(
        "request_id", "service", F.col("list_price").alias("price"),
        F.when(F.col("list_price").isNull(), "bad_service").otherwise("ok").alias("verdict"),
    )


def with_pin_problem(parsed: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Replaces the PIN and its confirmation by what is wrong with them
    (``bad_pin``, ``pin_mismatch`` or null), so that nothing written later
    holds a PIN."""
    problem = (F.when(bad_pin(F.col("pin"), policy), "bad_pin")
               .when(~F.col("pin_confirm").eqNullSafe(F.col("pin")), "pin_mismatch"))
    return parsed.withColumn("pin_problem", problem).drop("pin", "pin_confirm")


def validate_registrations(parsed: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """First broken rule of each registration; the PIN never leaves."""
    if "pin_problem" not in parsed.columns:
        parsed = with_pin_problem(parsed, policy)
    rows = parsed.where(F.col("kind") == "registration")
    verdict = first_failure(
        [
            ("malformed", malformed()),
            ("bad_phone", bad_phone(F.col("phone"), policy)),
            ("bad_first_name", short_name(F.col("first_name"), policy)),
            ("bad_last_name", short_name(F.col("last_name"), policy)),
            ("bad_pin", F.col("pin_problem").eqNullSafe("bad_pin")),
            ("pin_mismatch", F.col("pin_problem").eqNullSafe("pin_mismatch")),
        ],
        "ok",
    )
    return rows.select(
        "request_id", "site_id", verdict.alias("verdict"),
        digits_only(F.col("phone")).alias("phone_digits"),
        title_case(F.trim("first_name")).alias("first_clean"),
        title_case(F.trim("last_name")).alias("last_clean"),
        "requested_at",
    )


def broadcast_fields(parsed: DataFrame) -> DataFrame:
    """Broadcast requests with token, title and message trimmed of all
    white space and their lengths in UTF-16 code units."""
    rows = parsed.where(F.col("kind") == "broadcast")
    return rows.select(
        "*",
        trim_white(F.coalesce("access_token", F.lit(""))).alias("b_token"),
        trim_white(F.coalesce("title", F.lit(""))).alias("b_title"),
        trim_white(F.coalesce("message", F.lit(""))).alias("b_message"),
    ).withColumn("title_units", utf16_units(F.col("b_title"))) \
     .withColumn("message_units", utf16_units(F.col("b_message")))


def broadcast_verdict(policy: Policy = DEFAULT_POLICY) -> list[tuple[str, Column]]:
    return [
        ("malformed", malformed()),
        ("missing_field", (F.length("b_token") == 0) | (F.col("title_units") < policy.title_min_units)
         | (F.col("message_units") < policy.message_min_units)),
        ("too_long", (F.col("title_units") > policy.title_max_units)
         | (F.col("message_units") > policy.message_max_units)),
    ]


def validate_broadcasts(parsed: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Missing or over-long broadcast title and message, as a browser counts."""
    rows = broadcast_fields(parsed)
    bad = malformed()
    return rows.select(
        "request_id",
        F.when(~bad, F.col("title_units")).alias("title_units"),
        F.when(~bad, F.col("message_units")).alias("message_units"),
        first_failure(broadcast_verdict(policy), "ok").alias("verdict"),
    )
