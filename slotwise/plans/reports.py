"""Report jobs over bookings, the change log and the outbox."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from slotwise.operators import reports as rp
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.session import materialize, pin_utc
from slotwise.sources.tables import read_table


def site_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly confirmed bookings, revenue and cancellations per site."""
    pin_utc(spark)
    return rp.site_revenue_by_month(read_table(spark, root, "bookings", ["site_id", "booking_date", "status", "price"]))


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: totals, cancellations, first and last dates, spend."""
    pin_utc(spark)
    return rp.customer_history(read_table(spark, root, "customers"), read_table(spark, root, "bookings"))


def notification_delivery_health(spark: SparkSession, root: str) -> DataFrame:
    """Outbox state per site, notice kind and status."""
    pin_utc(spark)
    return rp.notification_delivery_health(read_table(spark, root, "notification_jobs"))


def late_change_audit(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """How late booking changes reached the log, per site and day."""
    pin_utc(spark)
    return rp.late_change_audit(read_table(spark, root, "booking_changes"), policy)


def change_log_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """The change log with one row per change and its copy count."""
    pin_utc(spark)
    return rp.change_log_dedupe(read_table(spark, root, "booking_changes"))


def booking_state_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Bookings whose snapshot and logged final state disagree."""
    pin_utc(spark)
    return rp.booking_state_reconcile(read_table(spark, root, "bookings"), read_table(spark, root, "booking_changes"))


def queue_health(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY,
                 as_of: dt.datetime | None = None) -> DataFrame:
    """Per site: due, retrying, stale and exhausted jobs."""
    pin_utc(spark)
    return rp.queue_health(read_table(spark, root, "notification_jobs"), policy, as_of)


def no_admin_sites(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Sites whose admin notices cannot be delivered."""
    pin_utc(spark)
    return rp.no_admin_sites(read_table(spark, root, "customers"), read_table(spark, root, "notification_jobs"), policy)


def monthly_active_customers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers with a booking per site and month."""
    pin_utc(spark)
    return rp.monthly_active_customers_approx(read_table(spark, root, "bookings", ["site_id", "booking_date", "customer_id"]))


def booking_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Staff-entered versus self-service confirmed bookings per site and month."""
    pin_utc(spark)
    return rp.booking_source_mix(read_table(spark, root, "bookings", ["site_id", "booking_date", "status",
                                                                      "booking_source"]))


def cancellation_lead_time(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """How long before their appointment bookings are cancelled, per site."""
    pin_utc(spark)
    return rp.cancellation_lead_time(read_table(spark, root, "booking_changes"), policy)


def booking_slot_history(spark: SparkSession, root: str) -> DataFrame:
    """The periods in which each booking held a date, slot and status, as a written table."""
    pin_utc(spark)
    return materialize(rp.booking_slot_history(read_table(spark, root, "booking_changes")), "slot-history")


def overdue_regulars(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY, as_of: dt.datetime | None = None) -> DataFrame:
    """Regular customers who stay away longer than ever and have nothing booked."""
    pin_utc(spark)
    return rp.overdue_regulars(read_table(spark, root, "customers"), read_table(spark, root, "bookings"), policy, as_of)
