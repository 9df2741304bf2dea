"""Jobs over the booking change log and the notification outbox."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.operators import dispatch as dp
from slotwise.operators import notifications as nt
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.session import pin_utc
from slotwise.sources.tables import read_table

DEFAULT_APP_ID = "slotwise-push"
DEFAULT_SITE_URL = "https://booking.example/"


def _classified(spark, root, policy):
    return nt.classify_changes(read_table(spark, root, "booking_changes"), read_table(spark, root, "customers"), policy)


def classify_changes(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each distinct change labelled created, moved or cancelled."""
    pin_utc(spark)
    return _classified(spark, root, policy).select("booking_id", "change_seq", "site_id", "changed_at", "change_type")


def change_notices(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Immediate admin and customer notices of every classified change."""
    pin_utc(spark)
    return nt.change_notices(_classified(spark, root, policy), policy).drop("changed_at")


def schedule_reminders(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Reminders queued by creations and moves whose send time is ahead."""
    pin_utc(spark)
    return nt.schedule_reminders(_classified(spark, root, policy), policy).select(*nt.CANDIDATE_COLUMNS)


def supersede_reminders(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Waiting reminders cancelled by a later move or cancellation."""
    pin_utc(spark)
    return nt.superseding(read_table(spark, root, "notification_jobs"), _classified(spark, root, policy),
                          policy).drop("superseded_at")


def enqueue_jobs(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Candidate notices and reminders whose dedupe key is not in the outbox."""
    pin_utc(spark)
    classified = _classified(spark, root, policy)
    candidates = nt.change_notices(classified, policy).select(*nt.CANDIDATE_COLUMNS).unionByName(
        nt.schedule_reminders(classified, policy).select(*nt.CANDIDATE_COLUMNS))
    return nt.enqueue_jobs(read_table(spark, root, "notification_jobs"), candidates)


def notification_replay(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The outbox rebuilt from the whole booking change log."""
    pin_utc(spark)
    return nt.replay_notifications(read_table(spark, root, "booking_changes"), read_table(spark, root, "customers"),
                                   policy).select("dedupe_key", "site_id", "kind", "booking_id", "recipient_type",
                                                  "recipient_external_id", "scheduled_for", "status", "last_error",
                                                  "created_seq")


def outbox_backfill(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY,
                    as_of: dt.datetime | None = None) -> DataFrame:
    """Both reminders of every future reachable confirmed booking not yet queued."""
    pin_utc(spark)
    return nt.backfill_reminders(read_table(spark, root, "bookings"), read_table(spark, root, "customers"),
                                 read_table(spark, root, "notification_jobs", ["dedupe_key"]), policy, as_of) \
        .select("dedupe_key", "site_id", "kind", "booking_id", "recipient_external_id", "scheduled_for")


def recover_stale_jobs(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY,
                       as_of: dt.datetime | None = None) -> DataFrame:
    """Jobs stuck in processing past the timeout, returned to the queue."""
    pin_utc(spark)
    return dp.recover_stale_jobs(read_table(spark, root, "notification_jobs"), policy, as_of) \
        .where(F.col("recovered")).select("job_id", "status", "claimed_at", "attempts", "last_error")


def due_jobs(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY, as_of: dt.datetime | None = None,
             limit: int | None = None, unbounded: bool = False) -> DataFrame:
    """Pending jobs due at ``as_of``, earliest first, up to a per-site limit."""
    pin_utc(spark)
    return dp.due_jobs(read_table(spark, root, "notification_jobs"), policy, as_of, limit, unbounded)


def recent_jobs(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """The n newest jobs of each site's outbox (a top-n per site)."""
    pin_utc(spark)
    jobs = read_table(spark, root, "notification_jobs")
    w = Window.partitionBy("site_id").orderBy(F.desc("job_id"))
    return jobs.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n).select(
        "site_id", "position", "job_id", "kind", "recipient_type", "title", "scheduled_for", "status", "attempts",
        "last_error")


def resolve_recipients(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Push target of every claimed (processing) job."""
    pin_utc(spark)
    jobs = read_table(spark, root, "notification_jobs").where(F.col("status") == "processing")
    return dp.resolve_recipients(jobs, read_table(spark, root, "customers"), policy) \
        .select("job_id", "site_id", "resolution", "external_ids")


def purge_orphan_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Outbox jobs whose booking no longer exists."""
    pin_utc(spark)
    return dp.purge_orphan_jobs(read_table(spark, root, "notification_jobs"),
                                read_table(spark, root, "bookings", ["booking_id"])) \
        .select("job_id", "site_id", "booking_id", "kind")


def apply_claim_run(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY,
                    as_of: dt.datetime | None = None, limit: int | None = None) -> dict[str, DataFrame]:
    """One dispatcher run: the claimed jobs resolved, the new job table and
    the payloads to send."""
    pin_utc(spark)
    as_of = as_of or policy.as_of
    recovered = dp.recover_stale_jobs(read_table(spark, root, "notification_jobs"), policy, as_of)
    claimed = dp.claim_due_jobs(recovered, policy, as_of, limit)
    resolved = dp.resolve_recipients(claimed, read_table(spark, root, "customers"), policy)
    table = dp.mark_claimed(recovered.drop("recovered"), claimed, as_of)
    return {"claimed": resolved, "jobs": table,
            "payloads": dp.push_payloads(resolved, DEFAULT_APP_ID, DEFAULT_SITE_URL, policy)}


def dispatch_claim_run(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY,
                       as_of: dt.datetime | None = None, limit: int | None = None) -> DataFrame:
    """Jobs claimed by one dispatcher run with their push targets."""
    return apply_claim_run(spark, root, policy, as_of, limit)["claimed"].select(
        "job_id", "site_id", "kind", "scheduled_for", "attempts", "resolution", "external_ids")


def outbox_payloads(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY,
                    app_id: str = DEFAULT_APP_ID, site_url: str = DEFAULT_SITE_URL) -> DataFrame:
    """One push-provider payload per deliverable claimed job."""
    pin_utc(spark)
    jobs = read_table(spark, root, "notification_jobs").where(F.col("status") == "processing")
    resolved = dp.resolve_recipients(jobs, read_table(spark, root, "customers"), policy)
    return dp.push_payloads(resolved, app_id, site_url, policy)


def delivery_results_apply(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY,
                           as_of: dt.datetime | None = None) -> DataFrame:
    """Reported push outcomes applied to claimed jobs."""
    pin_utc(spark)
    return dp.apply_delivery_results(read_table(spark, root, "notification_jobs"),
                                     read_table(spark, root, "delivery_results"), policy, as_of).drop("run_id")


def dispatch_summary(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Jobs claimed, sent, failed and skipped per dispatcher run."""
    pin_utc(spark)
    applied = dp.apply_delivery_results(read_table(spark, root, "notification_jobs"),
                                        read_table(spark, root, "delivery_results"), policy)
    return dp.dispatch_summary(applied)
