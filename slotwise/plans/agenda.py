"""Jobs for the staff agenda, receipts, customer lists and the calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from slotwise.operators import agenda as ag
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.session import pin_utc, shuffle_partitions
from slotwise.sources.tables import read_table


def _b(spark, root):
    return read_table(spark, root, "bookings")


def _c(spark, root):
    return read_table(spark, root, "customers", ["customer_id", "site_id", "first_name", "last_name", "phone"])


def day_agenda(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every confirmed booking with its customer's name and phone, ranked per day."""
    pin_utc(spark)
    return ag.day_agenda(_b(spark, root), _c(spark, root), policy).select(*ag.AGENDA_COLUMNS)


def daily_summary(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Booking count and expected revenue for every site and day."""
    pin_utc(spark)
    return ag.daily_summary(_b(spark, root), _c(spark, root), policy, shuffle_partitions(spark))


def agenda_grid(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Seat grid of each day: 22 slots by 2 seats."""
    pin_utc(spark)
    return ag.agenda_grid(_b(spark, root), _c(spark, root), policy, shuffle_partitions(spark))


def next_client(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY,
                as_of: dt.datetime | None = None) -> DataFrame:
    """Per site and day, the next customer expected."""
    pin_utc(spark)
    return ag.next_client(_b(spark, root), _c(spark, root), policy, as_of)


def booking_receipts(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Confirmation record per confirmed booking."""
    pin_utc(spark)
    return ag.booking_receipts(_b(spark, root), _c(spark, root), policy)


def customer_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's confirmed bookings in date and time order."""
    pin_utc(spark)
    return ag.customer_bookings(_b(spark, root), _c(spark, root))


def appointment_times(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each booking's local date and slot as a UTC instant, with labels."""
    pin_utc(spark)
    return ag.appointment_times(read_table(spark, root, "bookings", ["booking_id", "booking_date", "slot_min"]), policy)


def unavailability_list(spark: SparkSession, root: str) -> DataFrame:
    """Closures and time blocks of each site in one ordered list."""
    pin_utc(spark)
    return ag.unavailability_list(read_table(spark, root, "closures"), read_table(spark, root, "time_blocks"))


def booking_calendar(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY,
                     as_of: dt.datetime | None = None, disable_past: bool = True) -> DataFrame:
    """Month-grid calendar rows for the booking date picker."""
    pin_utc(spark)
    return ag.booking_calendar(read_table(spark, root, "bookings", ["booking_date"]), policy, as_of, disable_past)


def next_open_day(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Default booking date offered for each request."""
    pin_utc(spark)
    return ag.next_open_day(read_table(spark, root, "requests", ["request_id", "requested_at"]), policy)
