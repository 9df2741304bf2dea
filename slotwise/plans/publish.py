"""Batch jobs that write what they change.

Each ``publish_*`` runs one batch and writes every table it changes under
``out/v=<version>/<table>`` (plus the outcomes), committing the version last
with ``slotwise.sources.sinks.publish_version``.  Rejected requests change
no table; new ids are derived from request ids, so a rerun of the same
batch writes the same rows.  New outbox jobs get ids above the current
maximum, in order of change time, booking, change number and key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators import contacts as ct
from slotwise.operators import dispatch as dp
from slotwise.operators import notifications as nt
from slotwise.operators.reports import distinct_changes
from slotwise.operators.sequence import assign_ids, max_id
from slotwise.plans import intake as ip
from slotwise.plans import outbox as op
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.session import fresh_folder, materialize, pin_utc
from slotwise.sources.sinks import publish_version, published_path, read_version
from slotwise.sources.tables import DECISIONS, SCHEMAS, read_table

JOB_COLUMNS = [c.split()[0] for c in SCHEMAS["notification_jobs"].split(", ")]
CHANGE_COLUMNS = [c.split()[0] for c in SCHEMAS["booking_changes"].split(", ")]


def _as_jobs(candidates: DataFrame, jobs: DataFrame, created_seq: str | None = "change_seq", after: int | None = None) -> DataFrame:
    """New pending outbox rows for candidates whose key is absent, numbered from
    ``after``, or from the largest id in ``jobs``."""
    fresh = nt.enqueue_jobs(jobs, candidates)
    numbered = assign_ids(fresh, ["changed_at", "booking_id", "dedupe_key"], max_id(jobs) if after is None else after)
    return numbered.select(
        "job_id", "site_id", "kind", "booking_id", "recipient_type", "recipient_external_id", "title", "message",
        "scheduled_for", F.lit("pending").alias("status"), F.lit(0).alias("attempts"),
        F.lit(None).cast("timestamp").alias("claimed_at"), F.lit(None).cast("timestamp").alias("sent_at"),
        F.lit(None).cast("string").alias("provider_message_id"), F.lit(None).cast("string").alias("last_error"),
        "dedupe_key", F.col("changed_at").alias("created_at"),
        (F.col(created_seq) if created_seq else F.lit(-1)).cast("bigint").alias("created_seq"),
    )


def queue_for_changes(jobs: DataFrame, new_changes: DataFrame, customers: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The job table after the notices and reminders of ``new_changes`` are
    queued and the reminders they supersede are cancelled."""
    classified = nt.classify_changes(new_changes, customers, policy)
    candidates = nt.job_candidates(classified, policy)
    added = materialize(_as_jobs(candidates, jobs).select(*JOB_COLUMNS), "queued-jobs")
    queued = jobs.unionByName(added)  # a later change of the same batch supersedes reminders of an earlier one
    return dp.replace_rows(queued, nt.superseding(queued, classified, policy).drop("superseded_at"))


def decisions(outcomes: DataFrame) -> DataFrame:
    """What a batch records of its requests, so that no later one applies them again."""
    return outcomes.select("request_id", "site_id", "outcome")


def publish_staff_bookings(spark: SparkSession, root: str, out: str, version: int,
                           policy: Policy = DEFAULT_POLICY) -> None:
    r = ip.apply_staff_bookings(spark, root, policy)
    changes = read_table(spark, root, "booking_changes")
    publish_version(spark, out, version, {
        "outcomes": r["outcomes"], DECISIONS: decisions(r["outcomes"]), "customers": r["customers"], "bookings": r["bookings"],
        "booking_changes": changes.unionByName(r["changes"]),
        "notification_jobs": queue_for_changes(read_table(spark, root, "notification_jobs"), r["changes"], r["customers"], policy),
    })


def publish_customer_bookings(spark: SparkSession, root: str, out: str, version: int,
                              policy: Policy = DEFAULT_POLICY) -> None:
    r = ip.apply_customer_bookings(spark, root, policy)
    customers = read_table(spark, root, "customers")
    publish_version(spark, out, version, {
        "outcomes": r["outcomes"], DECISIONS: decisions(r["outcomes"]), "bookings": r["bookings"],
        "booking_changes": read_table(spark, root, "booking_changes").unionByName(r["changes"]),
        "notification_jobs": queue_for_changes(read_table(spark, root, "notification_jobs"), r["changes"], customers, policy),
    })


def publish_cancellations(spark: SparkSession, root: str, out: str, version: int,
                          policy: Policy = DEFAULT_POLICY) -> None:
    r = ip.apply_cancellations(spark, root, policy)
    customers = read_table(spark, root, "customers")
    changes = r["changes"].select(*CHANGE_COLUMNS)
    publish_version(spark, out, version, {
        "outcomes": r["outcomes"], DECISIONS: decisions(r["outcomes"]), "bookings": r["bookings"],
        "booking_changes": read_table(spark, root, "booking_changes").unionByName(changes),
        "notification_jobs": queue_for_changes(read_table(spark, root, "notification_jobs"), changes, customers, policy),
    })


def publish_reschedules(spark: SparkSession, root: str, out: str, version: int,
                        policy: Policy = DEFAULT_POLICY) -> None:
    """Moves, their change-log rows (with the reminders each one cancelled, as
    ``moves``), and the outbox without a live reminder for a slot that was left."""
    r = ip.apply_reschedules(spark, root, policy)
    customers, jobs = read_table(spark, root, "customers"), read_table(spark, root, "notification_jobs")
    moves = materialize(r["changes"], "moves")
    cancelled = materialize(nt.moved_reminders(moves, customers, jobs, policy), "superseded")
    changes = moves.select(*CHANGE_COLUMNS)
    queued = jobs.unionByName(_as_jobs(nt.job_candidates(nt.classify_changes(changes, customers, policy), policy), jobs).select(*JOB_COLUMNS))
    ended = cancelled.select(F.explode("superseded").alias("dedupe_key")).distinct().withColumns({
        "status": F.lit("cancelled"), "last_error": F.lit(policy.superseded_by_move)})
    publish_version(spark, out, version, {
        "outcomes": r["outcomes"], DECISIONS: decisions(r["outcomes"]), "bookings": r["bookings"],
        "booking_changes": read_table(spark, root, "booking_changes").unionByName(changes),
        "notification_jobs": dp.replace_rows(queued, ended, "dedupe_key"),
        "moves": moves.join(cancelled, ["booking_id", "change_seq"], "left").withColumn(
            "superseded", F.coalesce("superseded", F.array().cast("array<string>"))),
    })


def publish_registrations(spark: SparkSession, root: str, out: str, version: int,
                          policy: Policy = DEFAULT_POLICY) -> None:
    r = ip.apply_registrations(spark, root, policy)
    publish_version(spark, out, version, {"outcomes": r["outcomes"], DECISIONS: decisions(r["outcomes"]), "customers": r["customers"]})


def publish_unavailability(spark: SparkSession, root: str, out: str, version: int) -> None:
    r = ip.apply_unavailability(spark, root)
    publish_version(spark, out, version, {"outcomes": r["outcomes"], DECISIONS: decisions(r["outcomes"]), "closures": r["closures"],
                                          "time_blocks": r["time_blocks"]})


def with_broadcasts(jobs: DataFrame, broadcasts: DataFrame) -> DataFrame:
    """The job table with one row for each broadcast that was sent."""
    sent = broadcasts.join(jobs.select("dedupe_key"), "dedupe_key", "left_anti")
    numbered = assign_ids(sent.withColumn("changed_at", F.col("sent_at")), ["changed_at", "dedupe_key"], max_id(jobs))
    rows = numbered.select(
        "job_id", "site_id", "kind", "booking_id", "recipient_type", F.lit(None).cast("string").alias("recipient_external_id"),
        "title", "message", "scheduled_for", "status", F.lit(0).alias("attempts"),
        F.lit(None).cast("timestamp").alias("claimed_at"), "sent_at", "provider_message_id",
        F.lit(None).cast("string").alias("last_error"), "dedupe_key", F.col("sent_at").alias("created_at"),
        F.lit(-1).cast("bigint").alias("created_seq"))
    return jobs.unionByName(rows)


def publish_broadcasts(spark: SparkSession, root: str, out: str, version: int,
                       policy: Policy = DEFAULT_POLICY) -> None:
    r = ip.apply_broadcasts(spark, root, policy)
    publish_version(spark, out, version, {
        "outcomes": r["outcomes"], DECISIONS: decisions(r["outcomes"]),
        "notification_jobs": with_broadcasts(read_table(spark, root, "notification_jobs"), r["jobs"])})


def publish_backfill(spark: SparkSession, root: str, out: str, version: int, policy: Policy = DEFAULT_POLICY,
                     as_of: dt.datetime | None = None) -> None:
    jobs = read_table(spark, root, "notification_jobs")
    cand = nt.backfill_reminders(read_table(spark, root, "bookings"), read_table(spark, root, "customers"),
                                 jobs, policy, as_of)
    added = _as_jobs(cand.withColumn("changed_at", F.lit(as_of or policy.as_of)), jobs, created_seq=None)
    publish_version(spark, out, version, {"notification_jobs": jobs.unionByName(added.select(*JOB_COLUMNS))})


def refresh_outbox(spark: SparkSession, root: str, out: str, version: int, policy: Policy = DEFAULT_POLICY,
                   as_of: dt.datetime | None = None) -> None:
    """Brings the outbox in line with bookings and change log, in this order: jobs of
    deleted bookings go, reminders of moved and cancelled bookings are cancelled,
    stale claims return to the queue, and missing reminders are added."""
    jobs, bookings, customers = (read_table(spark, root, n) for n in ("notification_jobs", "bookings", "customers"))
    classified = nt.classify_changes(read_table(spark, root, "booking_changes"), customers, policy)
    kept = jobs.join(dp.purge_orphan_jobs(jobs, bookings).select("job_id"), "job_id", "left_anti").select(jobs.columns)
    kept = dp.replace_rows(kept, nt.superseding(kept, classified, policy).drop("superseded_at"))
    kept = materialize(dp.recover_stale_jobs(kept, policy, as_of).select(jobs.columns), "outbox")
    missing = nt.backfill_reminders(bookings, customers, kept, policy, as_of).withColumn("changed_at", F.lit(as_of or policy.as_of))
    added = _as_jobs(missing, kept, created_seq=None, after=max_id(jobs)).select(*JOB_COLUMNS)
    publish_version(spark, out, version, {"notification_jobs": kept.unionByName(added)})


def publish_logged_jobs(spark: SparkSession, root: str, out: str, version: int, policy: Policy = DEFAULT_POLICY) -> None:
    """The outbox with the notices and reminders of the whole change log that it lacks."""
    jobs = read_table(spark, root, "notification_jobs")
    classified = nt.classify_changes(read_table(spark, root, "booking_changes"), read_table(spark, root, "customers"), policy)
    added = _as_jobs(nt.job_candidates(classified, policy), jobs).select(*JOB_COLUMNS)
    publish_version(spark, out, version, {"notification_jobs": jobs.unionByName(added)})


def publish_rebuilt_outbox(spark: SparkSession, root: str, out: str, version: int, policy: Policy = DEFAULT_POLICY) -> None:
    """An outbox made from the change log alone; broadcasts aren't in the log and stay as stored."""
    jobs, customers = read_table(spark, root, "notification_jobs"), read_table(spark, root, "customers")
    broadcasts = jobs.where("booking_id IS NULL")
    replayed = materialize(nt.replay_notifications(read_table(spark, root, "booking_changes"), customers, policy), "replayed-jobs")
    rows = _as_jobs(replayed, broadcasts, "created_seq").select(*JOB_COLUMNS)
    ended = replayed.where("status = 'cancelled'").select("dedupe_key", "status", "last_error")
    publish_version(spark, out, version, {"notification_jobs": broadcasts.unionByName(dp.replace_rows(rows, ended, "dedupe_key"))})


def publish_admin_grants(spark: SparkSession, root: str, out: str, version: int) -> None:
    customers = read_table(spark, root, "customers")
    granted = ct.grant_admins(customers, read_table(spark, root, "admin_grants"))
    publish_version(spark, out, version, {"customers": granted.select(customers.columns)})


def publish_distinct_changes(spark: SparkSession, root: str, out: str, version: int) -> None:
    """The change log with one row for each change."""
    publish_version(spark, out, version, {"booking_changes": distinct_changes(read_table(spark, root, "booking_changes"))})


def publish_claim_run(spark: SparkSession, root: str, out: str, version: int, policy: Policy = DEFAULT_POLICY,
                      as_of: dt.datetime | None = None, limit: int | None = None) -> None:
    """One dispatcher run: the new job table and the payload folder for the sender."""
    r = op.apply_claim_run(spark, root, policy, as_of, limit)
    publish_version(spark, out, version, {"notification_jobs": r["jobs"], "claimed": r["claimed"]}, payloads=r["payloads"])


def publish_delivery_results(spark: SparkSession, root: str, out: str, version: int,
                             policy: Policy = DEFAULT_POLICY, as_of: dt.datetime | None = None) -> None:
    jobs = read_table(spark, root, "notification_jobs")
    applied = dp.apply_delivery_results(jobs, read_table(spark, root, "delivery_results"), policy, as_of)
    publish_version(spark, out, version, {"notification_jobs": dp.replace_rows(jobs, applied.drop("run_id", "outcome")),
                                          "outcomes": applied})


# ------------------------------------------------- results read back from runs

def outbox_refresh(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY, as_of: dt.datetime | None = None) -> DataFrame:
    """The outbox after ``refresh_outbox``."""
    pin_utc(spark)
    out = fresh_folder(spark, "outbox")
    refresh_outbox(spark, root, out, 1, policy, as_of)
    return read_version(spark, out, "notification_jobs").select(
        "job_id", "dedupe_key", "site_id", "kind", "booking_id", "recipient_type", "recipient_external_id", "title", "message", "scheduled_for",
        "status", "attempts", "claimed_at", "last_error", "created_seq")


def reschedule_changes(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The change-log rows of a batch of moves, with the reminders each cancelled."""
    out = fresh_folder(spark, "moves")
    publish_reschedules(spark, root, out, 1, policy)
    return read_version(spark, out, "moves").select("request_id", *[c for c in CHANGE_COLUMNS if c != "received_at"], "superseded") \
        .select("request_id", "booking_id", "site_id", "change_seq", "changed_at", "op", "customer_id", "price", "old_date", "old_slot_min", "old_status",
                "new_date", "new_slot_min", "new_status", "superseded")


def walk_in_customer_snapshot(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The customers after a batch of staff bookings; ``origin`` tells stored ones
    from those that a request inserted."""
    out = fresh_folder(spark, "walk-ins")
    r = ip.apply_staff_bookings(spark, root, policy)
    publish_version(spark, out, 1, {"customers": r["customers"], "walk_ins": r["merged_customers"]})
    new = read_version(spark, out, "walk_ins").where("action <> 'updated'").select("customer_id", "request_id")
    people = read_version(spark, out, "customers")
    return people.join(new, "customer_id", "left").select(
        F.coalesce(F.concat(F.lit("request-"), F.col("request_id")), F.concat(F.lit("customer-"), F.col("customer_id"))).alias("origin"), *people.columns)


PAYLOAD = ("app_id STRING, url STRING, target_channel STRING, headings STRUCT<it: STRING, en: STRING>, contents STRUCT<it: STRING, en: STRING>, "
           "data STRUCT<booking_id: STRING, kind: STRING>, included_segments ARRAY<STRING>, include_aliases STRUCT<external_id: ARRAY<STRING>>")


def read_payloads(spark: SparkSession, out: str) -> DataFrame:
    """The payloads of the newest dispatcher run under ``out``, as its sender parses them."""
    lines = spark.read.option("lineSep", "\n").text(published_path(spark, out, "payloads"))
    rows = lines.select(F.from_json("value", "job_id BIGINT, idempotency_key STRING, payload STRING").alias("r")).select("r.*")
    p = rows.withColumn("p", F.from_json("payload", PAYLOAD))
    return p.select(
        "job_id", "idempotency_key", "p.app_id", "p.url", "p.target_channel", F.col("p.headings.it").alias("heading_it"), F.col("p.headings.en").alias("heading_en"),
        F.col("p.contents.it").alias("content_it"), F.col("p.contents.en").alias("content_en"), "p.data.booking_id", "p.data.kind",
        F.col("p.included_segments").alias("segments"), F.col("p.include_aliases.external_id").alias("external_ids"),
        F.sort_array(F.json_object_keys("payload")).alias("payload_keys"))


def payload_folder(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY, as_of: dt.datetime | None = None, limit: int | None = None) -> DataFrame:
    """The payloads that one dispatcher run writes for the sender."""
    out = fresh_folder(spark, "payloads")
    publish_claim_run(spark, root, out, 1, policy, as_of, limit)
    return read_payloads(spark, out)
