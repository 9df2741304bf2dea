"""Jobs over the booking grid: availability, conflicts and slot statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from slotwise.operators import availability as av
from slotwise.operators.grid import blocked_slots as _blocked_slots
from slotwise.operators.grid import booking_sites, site_days, slot_grid as _slot_grid
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.session import pin_utc, shuffle_partitions
from slotwise.sources.tables import read_table


def _bookings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bookings", ["booking_id", "site_id", "customer_id", "booking_date",
                                                "slot_min", "status", "price", "created_at"])


def slot_grid(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The 22 slot starts of every site (of bookings) and every day of the range."""
    pin_utc(spark)
    sites = booking_sites(read_table(spark, root, "bookings", ["site_id"]))
    days = site_days(sites, policy.range_start, policy.range_end, shuffle_partitions(spark))
    return _slot_grid(days, policy)


def slot_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed bookings per site, date and slot minute."""
    pin_utc(spark)
    return av.slot_occupancy(read_table(spark, root, "bookings", ["site_id", "booking_date", "slot_min", "status"]))


def blocked_slots(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Slot starts each time block hides from the booking view."""
    pin_utc(spark)
    return _blocked_slots(read_table(spark, root, "time_blocks"), policy)


def day_rules(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per site and day: covered by a closure, and the blocked slot starts."""
    pin_utc(spark)
    return av.day_rules(read_table(spark, root, "bookings", ["site_id"]), read_table(spark, root, "closures"),
                        read_table(spark, root, "time_blocks"), policy, partitions=shuffle_partitions(spark))


def slot_availability(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Which slots can still be booked, at every site, on every day."""
    pin_utc(spark)
    bookings = read_table(spark, root, "bookings", ["site_id", "booking_date", "slot_min", "status"])
    return av.slot_availability(bookings, read_table(spark, root, "closures"),
                                read_table(spark, root, "time_blocks"), policy,
                                partitions=shuffle_partitions(spark))


def closure_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed bookings on a day their site has closed."""
    pin_utc(spark)
    return av.closure_conflicts(_bookings(spark, root), read_table(spark, root, "closures"))


def block_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed bookings inside a same-day time block of their site."""
    pin_utc(spark)
    return av.block_conflicts(_bookings(spark, root), read_table(spark, root, "time_blocks"))


def booking_rule_check(spark: SparkSession, root: str) -> DataFrame:
    """A verdict for every stored booking against closures and blocks."""
    pin_utc(spark)
    return av.booking_rule_check(_bookings(spark, root), read_table(spark, root, "closures"),
                                 read_table(spark, root, "time_blocks")).drop("booking_date")


def reschedule_options(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY,
                       as_of: dt.datetime | None = None) -> DataFrame:
    """Slots each upcoming confirmed booking could move to."""
    pin_utc(spark)
    return av.reschedule_options(_bookings(spark, root), policy, as_of)


def overbooked_slots(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Slots holding more than two confirmed bookings, with the bookings."""
    pin_utc(spark)
    return av.overbooked_slots(_bookings(spark, root), policy)


def slot_utilization(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Share of offered seats booked, per site, weekday and slot."""
    pin_utc(spark)
    return av.slot_utilization(_bookings(spark, root), read_table(spark, root, "closures"),
                               read_table(spark, root, "time_blocks"), policy,
                               partitions=shuffle_partitions(spark))


def stranded_upcoming(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY,
                      as_of: dt.datetime | None = None) -> DataFrame:
    """Upcoming confirmed bookings that clash with a closure or a block."""
    pin_utc(spark)
    return av.stranded_upcoming(_bookings(spark, root), read_table(spark, root, "closures"),
                                read_table(spark, root, "time_blocks"), policy, as_of)


def busiest_slots_top_k(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Per site, the k weekday-and-slot pairs with most confirmed bookings."""
    pin_utc(spark)
    return av.busiest_slots(_bookings(spark, root), k)
