"""Jobs that run a stream over the whole available input and return its
final table.  Each run gets a fresh folder under the checkpoint root for its
output and stream checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.session import fresh_folder, pin_utc
from slotwise.sources.tables import read_table, table_path
from slotwise.streaming.admission import admission_outcomes, start_admission_stream
from slotwise.streaming.common import run_available
from slotwise.streaming.outbox import current_outbox, start_outbox_stream
from slotwise.streaming.reminders import emitted_reminders, start_due_reminder_stream
from slotwise.streaming.summary import current_summary, start_summary_stream


def notification_stream(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The outbox kept current from the booking change stream."""
    pin_utc(spark)
    out = fresh_folder(spark, "outbox-stream")
    run_available(start_outbox_stream(spark, table_path(root, "booking_changes"),
                                      read_table(spark, root, "customers"), out, policy))
    return current_outbox(spark, out).select(
        "dedupe_key", "site_id", "kind", "booking_id", "recipient_type", "recipient_external_id", "scheduled_for",
        "status", "last_error", "created_seq")


def live_daily_summary_stream(spark: SparkSession, root: str) -> DataFrame:
    """Live per-slot and per-day confirmed counts and revenue."""
    pin_utc(spark)
    out = fresh_folder(spark, "summary-stream")
    run_available(start_summary_stream(spark, table_path(root, "booking_changes"), out))
    return current_summary(spark, out)


def due_reminder_stream(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Reminders emitted as their send time arrived in the change stream."""
    pin_utc(spark)
    out = fresh_folder(spark, "reminder-stream")
    run_available(start_due_reminder_stream(spark, table_path(root, "booking_changes"),
                                            read_table(spark, root, "customers"), out, policy))
    return emitted_reminders(spark, out)


def admission_stream(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Staff booking requests decided as they arrive."""
    pin_utc(spark)
    out = fresh_folder(spark, "admission-stream")
    run_available(start_admission_stream(
        spark, table_path(root, "requests"), read_table(spark, root, "customers"),
        read_table(spark, root, "bookings"), read_table(spark, root, "closures"),
        read_table(spark, root, "time_blocks"), read_table(spark, root, "services"), out, policy))
    return admission_outcomes(spark, out).select(
        "request_id", "site_id", "outcome", "booking_id", "customer_id", "booking_date", "slot_min", "service",
        F.col("price").cast("decimal(10,2)").alias("price"))
