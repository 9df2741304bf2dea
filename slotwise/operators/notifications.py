"""From booking changes to a deduplicated outbox of notices and reminders.

Notices are defined per change, as a database trigger would queue them row
by row.  Here the whole change log is replayed as a set: classify every change, derive its
candidate jobs, keep the first candidate of each dedupe key (by change
time, then change number), then cancel reminders that a later move or
cancellation superseded.  Keeping the first writer per key gives the row-by-row
result, including a booking moved away and back getting no new reminder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions.clock import ddmmyyyy, hhmm, hhmmss, local_instant, millis_key
from slotwise.operators.contacts import external_id
from slotwise.operators.reports import distinct_changes
from slotwise.policy import DEFAULT_POLICY, Policy

REMINDER_KINDS = ("reminder_24h", "reminder_1h")
WAITING = ("pending", "processing")
CANDIDATE_COLUMNS = ["dedupe_key", "site_id", "kind", "booking_id", "recipient_type", "recipient_external_id",
                     "scheduled_for", "change_seq"]


def classify_changes(changes: DataFrame, customers: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """created, moved or cancelled per distinct change of a known customer;
    other changes yield nothing.  Carries the customer's name and push id
    (from the current customer table) and the new date and slot."""
    people = customers.select(
        "customer_id",
        F.trim(F.concat_ws(" ", "first_name", "last_name")).alias("customer_name"),
        external_id(F.col("phone"), policy).alias("ext"),
    )
    rows = distinct_changes(changes).join(people, "customer_id", "inner")
    same_place = (F.col("old_date").eqNullSafe(F.col("new_date"))
                  & F.col("old_slot_min").eqNullSafe(F.col("new_slot_min")))
    kind = (
        F.when((F.col("op") == "INSERT") & (F.col("new_status") == "confirmed"), "created")
        .when((F.col("op") == "UPDATE") & (F.col("new_status") == "cancelled")
              & ~F.col("old_status").eqNullSafe(F.col("new_status")), "cancelled")
        .when((F.col("op") == "UPDATE") & (F.col("new_status") == "confirmed") & ~same_place, "moved")
    )
    return rows.withColumn("change_type", kind).where(F.col("change_type").isNotNull())


def _message(kind: str, policy: Policy) -> tuple[Column, Column]:
    title, text, args = policy.templates[kind]
    values = {
        "name": F.col("customer_name"),
        "date": ddmmyyyy(F.col("new_date")),
        "time": hhmm(F.col("new_slot_min")),
        "site": F.col("site_id").cast("string"),
    }
    return F.lit(title), F.format_string(text, *[values[a] for a in args])


def _first_per_key(candidates: DataFrame) -> DataFrame:
    """One row per dedupe key: the candidate of the earliest change (by
    change time, then change number).  A min-by aggregate, so repeated keys
    fold map-side."""
    cols = [c for c in candidates.columns if c != "dedupe_key"]
    return candidates.groupBy("dedupe_key").agg(
        F.min_by(F.struct(*cols), F.struct("changed_at", "change_seq")).alias("r")
    ).select("dedupe_key", "r.*")


def notice_candidates(classified: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every immediate notice of every classified change, before dedupe."""
    ck = millis_key(F.col("changed_at"))
    bid = F.col("booking_id")
    specs = [
        ("created", "new_booking", "admin", F.concat(F.lit("admin-new-"), bid), False),
        ("moved", "booking_moved", "admin", F.concat(F.lit("admin-moved-"), bid, F.lit("-"), ck), False),
        ("moved", "customer_moved", "customer", F.concat(F.lit("customer-moved-"), bid, F.lit("-"), ck), True),
        ("cancelled", "booking_cancelled", "admin", F.concat(F.lit("admin-cancelled-"), bid, F.lit("-"), ck), False),
        ("cancelled", "customer_cancelled", "customer", F.concat(F.lit("customer-cancelled-"), bid, F.lit("-"), ck), True),
    ]
    entries = []
    for change_type, kind, recipient, key, needs_ext in specs:
        title, message = _message(kind, policy)
        keep = (F.col("change_type") == change_type) & (F.col("ext").isNotNull() if needs_ext else F.lit(True))
        entries.append(F.when(keep, F.struct(
            key.alias("dedupe_key"), F.lit(kind).alias("kind"), F.lit(recipient).alias("recipient_type"),
            (F.col("ext") if needs_ext else F.lit(None).cast("string")).alias("recipient_external_id"),
            title.alias("title"), message.alias("message"),
        )))
    exploded = classified.select(
        "site_id", "booking_id", "changed_at", "change_seq",
        F.explode(F.array_compact(F.array(*entries))).alias("n"),
    )
    return exploded.select(
        "n.dedupe_key", "site_id", "n.kind", "booking_id", "n.recipient_type", "n.recipient_external_id",
        F.col("changed_at").alias("scheduled_for"), "change_seq", "n.title", "n.message", "changed_at",
    )


def change_notices(classified: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The immediate admin and customer notices, one per dedupe key."""
    return _first_per_key(notice_candidates(classified, policy)).select(
        *CANDIDATE_COLUMNS, "title", "message", "changed_at")


def reminder_wording(policy: Policy = DEFAULT_POLICY) -> list[Column]:
    """The title and the message of each kind of reminder, as maps."""
    return [F.create_map(*[x for k, _, _ in policy.reminder_leads for x in (F.lit(k), _message(k, policy)[i])]) for i in (0, 1)]


def reminder_candidates(classified: DataFrame, policy: Policy = DEFAULT_POLICY, revive: bool = False) -> DataFrame:
    """Reminders of creations and moves whose send time is still ahead.
    ``revive`` adds the change number to the key, so a booking moved away
    and back gets live reminders again instead of none."""
    rows = classified.where(F.col("change_type").isin("created", "moved") & F.col("ext").isNotNull())
    appointment = local_instant(F.col("new_date"), F.col("new_slot_min"), policy.zone)
    leads = F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.lit(prefix).alias("prefix"), F.lit(minutes).alias("minutes"))
        for kind, prefix, minutes in policy.reminder_leads
    ])
    exploded = rows.select("*", appointment.alias("appointment_at"), F.explode(leads).alias("lead"))
    send = F.col("appointment_at") - F.make_dt_interval(mins=F.col("lead.minutes"))
    out = exploded.withColumn("send_at", send).where(F.col("send_at") > F.col("changed_at"))
    titles, texts = reminder_wording(policy)
    parts = [F.col("lead.prefix"), F.col("booking_id"), F.date_format("new_date", "yyyy-MM-dd"),
             hhmmss(F.col("new_slot_min"))] + ([F.col("change_seq").cast("string")] if revive else [])
    return out.select(
        F.concat_ws("-", *parts).alias("dedupe_key"),
        "site_id", F.col("lead.kind").alias("kind"), "booking_id", F.lit("customer").alias("recipient_type"),
        F.col("ext").alias("recipient_external_id"), F.col("send_at").alias("scheduled_for"), "change_seq",
        titles[F.col("lead.kind")].alias("title"), texts[F.col("lead.kind")].alias("message"), "changed_at",
    )


def schedule_reminders(classified: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The 24-hour and 1-hour reminders, one per dedupe key."""
    return _first_per_key(reminder_candidates(classified, policy)).select(
        *CANDIDATE_COLUMNS, "title", "message", "changed_at")


def job_candidates(classified: DataFrame, policy: Policy = DEFAULT_POLICY, revive: bool = False) -> DataFrame:
    """Notices and reminders of all changes, first writer per dedupe key."""
    return _first_per_key(notice_candidates(classified, policy).unionByName(
        reminder_candidates(classified, policy, revive)))


def enqueue_jobs(jobs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidates whose dedupe key the outbox does not hold, whatever the
    stored job's status: insert-if-absent, so a second run adds nothing."""
    return candidates.join(jobs.select("dedupe_key"), "dedupe_key", "left_anti")


def superseding(jobs: DataFrame, classified: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """(job_id, last_error) of waiting reminders that a later move or
    cancellation of their booking superseded; the earliest such change, by
    change number, names the reason."""
    waiting = jobs.where(F.col("kind").isin(*REMINDER_KINDS) & F.col("status").isin(*WAITING)) \
        .select("job_id", "booking_id", "created_seq", F.col("created_at").alias("job_created_at"))
    later = classified.where(F.col("change_type").isin("moved", "cancelled")).select(
        F.col("booking_id").alias("c_booking"), F.col("change_seq").alias("c_seq"),
        F.col("changed_at").alias("c_at"), "change_type")
    hits = waiting.join(later, (F.col("booking_id") == F.col("c_booking")) & (F.col("c_seq") > F.col("created_seq"))
                        & (F.col("c_at") > F.col("job_created_at")), "inner")
    first = hits.groupBy("job_id", "booking_id").agg(F.min_by("change_type", "c_seq").alias("by"),
                                                     F.min("c_at").alias("superseded_at"))
    return first.select(
        "job_id", "booking_id", F.lit("cancelled").alias("status"),
        F.when(F.col("by") == "moved", F.lit(policy.superseded_by_move))
        .otherwise(F.lit(policy.superseded_by_cancel)).alias("last_error"), "superseded_at",
    )


def replay_notifications(changes: DataFrame, customers: DataFrame, policy: Policy = DEFAULT_POLICY,
                         revive: bool = False) -> DataFrame:
    """The outbox after the whole change log, as if each change had queued
    its notices and reminders when it happened."""
    classified = classify_changes(changes, customers, policy)
    kept = job_candidates(classified, policy, revive)
    as_jobs = kept.select(
        F.col("dedupe_key").alias("job_id"), "booking_id", "kind", F.lit("pending").alias("status"),
        F.col("change_seq").alias("created_seq"), F.col("changed_at").alias("created_at"))
    cancelled = superseding(as_jobs, classified, policy).select(
        F.col("job_id").alias("dedupe_key"), F.col("status").alias("__status"), F.col("last_error").alias("__err"),
        "superseded_at")
    return kept.join(cancelled, "dedupe_key", "left").select(
        "dedupe_key", "site_id", "kind", "booking_id", "recipient_type", "recipient_external_id", "scheduled_for",
        F.coalesce("__status", F.lit("pending")).alias("status"), F.col("__err").alias("last_error"),
        F.col("change_seq").alias("created_seq"), "title", "message", "changed_at", "superseded_at",
    )


def backfill_reminders(bookings: DataFrame, customers: DataFrame, jobs: DataFrame, policy: Policy = DEFAULT_POLICY,
                       as_of: dt.datetime | None = None) -> DataFrame:
    """Both reminders of every confirmed booking whose customer can receive
    pushes, when the send time is after ``as_of`` and the key is new.  One
    explode over the leads instead of one scan per lead."""
    as_of = as_of or policy.as_of
    people = customers.select("customer_id", external_id(F.col("phone"), policy).alias("ext"),
                              F.trim(F.concat_ws(" ", "first_name", "last_name")).alias("customer_name"))
    rows = bookings.where(F.col("status") == "confirmed").join(people, "customer_id", "inner") \
        .where(F.col("ext").isNotNull())
    leads = F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.lit(prefix).alias("prefix"), F.lit(minutes).alias("minutes"))
        for kind, prefix, minutes in policy.reminder_leads
    ])
    appointment = local_instant(F.col("booking_date"), F.col("slot_min"), policy.zone)
    out = rows.select("*", appointment.alias("appointment_at"), F.explode(leads).alias("lead")) \
        .withColumn("send_at", F.col("appointment_at") - F.make_dt_interval(mins=F.col("lead.minutes"))) \
        .where(F.col("send_at") > F.lit(as_of))
    cand = out.select(
        F.concat_ws("-", F.col("lead.prefix"), F.col("booking_id"), F.date_format("booking_date", "yyyy-MM-dd"),
                    hhmmss(F.col("slot_min"))).alias("dedupe_key"),
        "site_id", F.col("lead.kind").alias("kind"), "booking_id", F.lit("customer").alias("recipient_type"),
        F.col("ext").alias("recipient_external_id"), F.col("send_at").alias("scheduled_for"),
        "customer_name", F.col("booking_date").alias("new_date"), F.col("slot_min").alias("new_slot_min"),
    )
    titles, texts = reminder_wording(policy)
    cand = cand.withColumns({"title": titles[F.col("kind")], "message": texts[F.col("kind")]})
    return enqueue_jobs(jobs, cand.drop("customer_name", "new_date", "new_slot_min"))


def moved_reminders(moves: DataFrame, customers: DataFrame, jobs: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``(booking_id, change_seq, superseded)``: the keys of the reminders that each
    move of a batch cancels, whatever their send time.  The first move of a booking
    cancels what the outbox holds, each later one what the move before it queued.
    ``moves`` are numbered change-log rows without gaps within a booking."""
    first = moves.groupBy("booking_id").agg(F.min("change_seq").alias("change_seq"))
    waiting = jobs.where(F.col("kind").isin(*REMINDER_KINDS) & F.col("status").isin(*WAITING)).select("booking_id", "dedupe_key").join(first, "booking_id")
    queued = enqueue_jobs(jobs, _first_per_key(reminder_candidates(classify_changes(moves, customers, policy), policy))) \
        .select("booking_id", (F.col("change_seq") + 1).alias("change_seq"), "dedupe_key")
    return waiting.select("booking_id", "change_seq", "dedupe_key").unionByName(queued).join(
        moves.select("booking_id", "change_seq"), ["booking_id", "change_seq"], "left_semi").groupBy("booking_id", "change_seq").agg(
        F.sort_array(F.collect_list("dedupe_key")).alias("superseded"))
