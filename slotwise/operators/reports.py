"""Reports over bookings, the change log and the outbox."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.clock import local_date
from slotwise.functions.text import digits_only
from slotwise.operators.contacts import external_id
from slotwise.policy import DEFAULT_POLICY, Policy


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per (booking_id, change_seq); copies are identical.  The
    dedupe aggregates map-side, so a change delivered many times never
    piles up in one task."""
    return changes.dropDuplicates(["booking_id", "change_seq"])


def site_revenue_by_month(bookings: DataFrame) -> DataFrame:
    """Monthly confirmed and cancelled counts and exact revenue per site."""
    is_conf = F.col("status") == "confirmed"
    is_canc = F.col("status") == "cancelled"
    agg = bookings.groupBy("site_id", F.trunc("booking_date", "month").alias("month")).agg(
        F.count_if(is_conf).alias("confirmed"),
        F.count_if(is_canc).alias("cancelled"),
        F.coalesce(F.sum(F.when(is_conf, F.col("price"))), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
    )
    total = F.col("confirmed") + F.col("cancelled")
    return agg.withColumn("cancel_rate", F.when(total > 0, F.col("cancelled") / total))


def customer_history(customers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per customer, booking totals, spend and first and last dates.
    Bookings are aggregated per customer before the join."""
    per = bookings.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("status") == "confirmed").alias("confirmed"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled"),
        F.sum(F.when(F.col("status") == "confirmed", F.col("price"))).alias("spend"),
        F.min("booking_date").alias("first_date"),
        F.max("booking_date").alias("last_date"),
    )
    zero = F.lit(0).cast("bigint")
    return customers.select("customer_id", "site_id").join(per, "customer_id", "left").select(
        "customer_id", "site_id",
        F.coalesce("bookings", zero).alias("bookings"),
        F.coalesce("confirmed", zero).alias("confirmed"),
        F.coalesce("cancelled", zero).alias("cancelled"),
        F.coalesce(F.col("spend"), F.lit(0)).cast("decimal(20,2)").alias("spend"),
        "first_date", "last_date",
    )


def notification_delivery_health(jobs: DataFrame) -> DataFrame:
    """Jobs per site, kind and status with their attempts and errors."""
    return jobs.groupBy("site_id", "kind", "status").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.sum("attempts").cast("bigint").alias("attempts_total"),
        F.max("attempts").alias("max_attempts"),
        F.count("last_error").alias("with_error"),
    )


def late_change_audit(changes: DataFrame, policy: Policy = DEFAULT_POLICY, late_after_s: int = 3600) -> DataFrame:
    """How late distinct changes reached the log, per site and local day."""
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("changed_at")) / F.lit(1_000_000)).cast("bigint")
    return (
        distinct_changes(changes.select("booking_id", "change_seq", "site_id", "changed_at", "received_at"))
        .withColumn("delay", delay)
        .groupBy("site_id", local_date(F.col("changed_at"), policy.zone).alias("change_date"))
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.count_if(F.col("delay") > late_after_s).alias("late"),
            F.max("delay").alias("max_delay_s"),
        )
    )


def change_log_dedupe(changes: DataFrame) -> DataFrame:
    """One row per change with its copy count, and whether the booking's
    change numbers are exactly 0 through their maximum.  Copies are folded
    by a partial aggregate before any shuffle."""
    cols = ["site_id", "changed_at", "received_at", "op", "new_date", "new_slot_min", "new_status"]
    per = changes.groupBy("booking_id", "change_seq").agg(
        *[F.first(c).alias(c) for c in cols], F.count(F.lit(1)).alias("copies")
    )
    span = per.groupBy("booking_id").agg(
        ((F.count(F.lit(1)) != F.max("change_seq") + 1) | (F.min("change_seq") != 0)).alias("missing_seq"))
    return per.join(span, "booking_id", "inner").select("booking_id", "change_seq", *cols, "copies", "missing_seq")


def booking_state_reconcile(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """Disagreements between the bookings snapshot and the last logged state."""
    last = changes.groupBy("booking_id").agg(
        F.max_by(F.struct("new_date", "new_slot_min", "new_status"), "change_seq").alias("s")
    ).select("booking_id", F.col("s.new_date").alias("log_date"), F.col("s.new_slot_min").alias("log_slot_min"),
             F.col("s.new_status").alias("log_status"), F.lit(True).alias("in_log"))
    snap = bookings.select("booking_id", F.col("booking_date").alias("snapshot_date"),
                           F.col("slot_min").alias("snapshot_slot_min"), F.col("status").alias("snapshot_status"),
                           F.lit(True).alias("in_snap"))
    j = snap.join(last, "booking_id", "full_outer")
    same = (F.col("snapshot_date").eqNullSafe(F.col("log_date"))
            & F.col("snapshot_slot_min").eqNullSafe(F.col("log_slot_min"))
            & F.col("snapshot_status").eqNullSafe(F.col("log_status")))
    issue = (F.when(F.col("in_log").isNull(), "missing_in_log")
             .when(F.col("in_snap").isNull(), "missing_in_snapshot")
             .when(~same, "state_mismatch"))
    return j.select("booking_id", issue.alias("issue"), "snapshot_date", "snapshot_slot_min", "snapshot_status",
                    "log_date", "log_slot_min", "log_status").where(F.col("issue").isNotNull())


def queue_health(jobs: DataFrame, policy: Policy = DEFAULT_POLICY, as_of: dt.datetime | None = None) -> DataFrame:
    """Per site: jobs due now, waiting for a retry, stuck in stale claims or
    exhausted, and the oldest due time."""
    as_of = as_of or policy.as_of
    now = F.lit(as_of)
    pending = F.col("status") == "pending"
    due = pending & (F.col("scheduled_for") <= now) & (F.col("attempts") < policy.max_attempts)
    stale_before = now - F.expr(f"INTERVAL {policy.stale_claim_min} MINUTES")
    return jobs.groupBy("site_id").agg(
        F.count_if(due).alias("due"),
        F.count_if(pending & F.col("attempts").between(1, policy.max_attempts - 1)).alias("retrying"),
        F.count_if((F.col("status") == "processing") & (F.col("claimed_at") < stale_before)).alias("stale"),
        F.count_if(F.col("status").isin("pending", "processing") & (F.col("attempts") >= policy.max_attempts)).alias("exhausted"),
        F.min(F.when(due, F.col("scheduled_for"))).alias("oldest_due"),
    )


def no_admin_sites(customers: DataFrame, jobs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Sites whose admin notices cannot be delivered: no admin has a phone
    with enough digits."""
    reachable = F.col("is_admin") & (F.length(digits_only(F.col("phone"))) >= policy.phone_min_digits)
    sites = customers.groupBy("site_id").agg(
        F.count_if(F.col("is_admin")).alias("admins"), F.count_if(reachable).alias("reachable")
    )
    waiting = jobs.where((F.col("recipient_type") == "admin") & F.col("status").isin("pending", "processing")) \
        .groupBy("site_id").agg(F.count(F.lit(1)).alias("admin_jobs_waiting"))
    return sites.where(F.col("reachable") == 0).join(waiting, "site_id", "left").select(
        "site_id", "admins", F.coalesce("admin_jobs_waiting", F.lit(0).cast("bigint")).alias("admin_jobs_waiting")
    )


def monthly_active_customers_approx(bookings: DataFrame, lg_registers: int = 14) -> DataFrame:
    """Estimated distinct customers per site and month (a
    HyperLogLog sketch, which counts small groups exactly and stays well
    inside 5% on large ones)."""
    return bookings.groupBy("site_id", F.trunc("booking_date", "month").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_registers)).cast("double").alias("active_customers")
    )


def booking_source_mix(bookings: DataFrame) -> DataFrame:
    """Confirmed bookings per site and month by how they were made: entered
    by staff (salon) or by the customer, with the staff share."""
    conf = bookings.where(F.col("status") == "confirmed")
    agg = conf.groupBy("site_id", F.trunc("booking_date", "month").alias("month")).agg(
        F.count_if(F.col("booking_source") == "salon").alias("salon"),
        F.count_if(F.col("booking_source") == "customer").alias("customer"),
        F.count(F.lit(1)).alias("confirmed"),
    )
    return agg.withColumn("salon_share", F.col("salon") / F.col("confirmed"))


def cancellation_lead_time(changes: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """How long before the appointment bookings were cancelled, per site:
    cancellations (distinct changes that turn a booking to cancelled), how
    many came under 24 hours before the appointment or after it, and the
    average lead in hours."""
    from slotwise.functions.clock import local_instant

    cancels = distinct_changes(changes).where(
        (F.col("op") == "UPDATE") & (F.col("new_status") == "cancelled")
        & ~F.col("old_status").eqNullSafe(F.col("new_status"))
    )
    lead = (F.unix_micros(local_instant(F.col("new_date"), F.col("new_slot_min"), policy.zone))
            - F.unix_micros("changed_at")) / F.lit(3_600_000_000)
    return cancels.withColumn("lead_h", lead).groupBy("site_id").agg(
        F.count(F.lit(1)).alias("cancellations"),
        F.count_if(F.col("lead_h") < 24).alias("under_24h"),
        F.count_if(F.col("lead_h") < 0).alias("after_start"),
        F.avg("lead_h").alias("avg_lead_hours"),
    )


def booking_slot_history(changes: DataFrame) -> DataFrame:
    """The periods in which each booking held a date, slot and status.  Changes
    that alter none of them continue the running period."""
    order = Window.partitionBy("booking_id").orderBy("change_seq")
    held = F.struct("new_date", "new_slot_min", "new_status")
    starts = distinct_changes(changes).withColumn("before", F.lag(held).over(order)).where(~held.eqNullSafe(F.col("before")))
    return starts.select(
        "booking_id", F.row_number().over(order).alias("period"), "site_id", F.col("new_date").alias("booking_date"),
        F.col("new_slot_min").alias("slot_min"), F.col("new_status").alias("status"), F.col("changed_at").alias("valid_from"),
        F.lead("changed_at").over(order).alias("valid_to"))


def overdue_regulars(customers: DataFrame, bookings: DataFrame, policy: Policy = DEFAULT_POLICY, as_of: dt.datetime | None = None) -> DataFrame:
    """Customers with three visits or more who can receive pushes, have nothing
    booked, and have stayed away longer than between any two visits."""
    today = local_date(F.lit(as_of or policy.as_of), policy.zone)
    days = bookings.where("status = 'confirmed'").select("customer_id", "booking_date").distinct()
    gap = F.date_diff("booking_date", F.lag("booking_date").over(Window.partitionBy("customer_id").orderBy("booking_date")))
    seen = days.withColumn("gap", gap).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("visits"), F.max("booking_date").alias("last_visit"), F.max("gap").alias("longest_gap")) \
        .where((F.col("visits") >= 3) & (F.col("last_visit") < today)).withColumn("days_away", F.date_diff(today, "last_visit")) \
        .where("days_away > longest_gap")
    people = customers.select("customer_id", "site_id", external_id(F.col("phone"), policy).alias("external_id")).where("external_id IS NOT NULL")
    return people.join(seen, "customer_id").select("customer_id", "site_id", "external_id", "visits", "last_visit", "longest_gap", "days_away")
