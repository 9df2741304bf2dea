"""The dispatcher's table work: recover stale claims, claim due jobs per
site, resolve push targets, build provider payloads and apply delivery
results with the retry ladder.  Sending itself is left to whoever reads the
payload folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.operators.contacts import admin_recipients
from slotwise.policy import DEFAULT_POLICY, Policy


def recover_stale_jobs(jobs: DataFrame, policy: Policy = DEFAULT_POLICY, as_of: dt.datetime | None = None) -> DataFrame:
    """The job table with stale claims (processing, claimed strictly more
    than the timeout ago, attempts left) back to pending, claim cleared and a
    note appended to the error; plus ``recovered`` marking those rows."""
    as_of = as_of or policy.as_of
    stale = (
        (F.col("status") == "processing")
        & (F.col("claimed_at") < F.lit(as_of) - F.expr(f"INTERVAL {policy.stale_claim_min} MINUTES"))
        & (F.col("attempts") < policy.max_attempts)
    )
    return jobs.withColumn("recovered", F.coalesce(stale, F.lit(False))).select(
        *[c for c in jobs.columns if c not in ("status", "claimed_at", "last_error")],
        F.when(F.col("recovered"), F.lit("pending")).otherwise(F.col("status")).alias("status"),
        F.when(F.col("recovered"), F.lit(None).cast("timestamp")).otherwise(F.col("claimed_at")).alias("claimed_at"),
        F.when(F.col("recovered"), F.concat_ws("\n", F.col("last_error"), F.lit(policy.recovery_note)))
        .otherwise(F.col("last_error")).alias("last_error"),
        "recovered",
    )


def claim_due_jobs(jobs: DataFrame, policy: Policy = DEFAULT_POLICY, as_of: dt.datetime | None = None,
                   limit: int | None = None, unbounded: bool = False) -> DataFrame:
    """The job table with ``position`` set on the claimed rows: pending, due
    at ``as_of``, attempts left, earliest first then smallest id, at most
    ``limit`` per site.  The per-site ranking is a literal top-k, which Spark
    limits before the shuffle."""
    as_of = as_of or policy.as_of
    k = policy.clamp_limit(limit)
    due = (F.col("status") == "pending") & (F.col("scheduled_for") <= F.lit(as_of)) & (F.col("attempts") < policy.max_attempts)
    eligible = jobs.where(due)
    w = Window.partitionBy("site_id").orderBy("scheduled_for", "job_id")
    ranked = eligible.withColumn("position", F.row_number().over(w))
    return ranked if unbounded else ranked.where(F.col("position") <= k)


def due_jobs(jobs: DataFrame, policy: Policy = DEFAULT_POLICY, as_of: dt.datetime | None = None,
             limit: int | None = None, unbounded: bool = False) -> DataFrame:
    as_of = as_of or policy.as_of
    return claim_due_jobs(jobs, policy, as_of, limit, unbounded).select(
        "job_id", "site_id", "position", "scheduled_for", F.lit("processing").alias("status"),
        F.lit(as_of).alias("claimed_at"))


def mark_claimed(jobs: DataFrame, claimed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The job table with the claimed rows set to processing at ``as_of``."""
    ids = claimed.select("job_id", F.lit(True).alias("__claimed"))
    j = jobs.join(ids, "job_id", "left")
    return j.withColumn("status", F.when(F.col("__claimed"), F.lit("processing")).otherwise(F.col("status"))) \
        .withColumn("claimed_at", F.when(F.col("__claimed"), F.lit(as_of)).otherwise(F.col("claimed_at"))) \
        .drop("__claimed")


def resolve_recipients(jobs: DataFrame, customers: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Push target of each given job: the subscriber segment, the site's
    admin push ids (or no_admin), or the customer's own id (or
    missing_recipient).  The admin lists are one small row per site."""
    lists = admin_recipients(customers, policy).select("site_id", F.col("external_ids").alias("__admins"))
    j = jobs.join(lists, "site_id", "left")
    rt = F.col("recipient_type")
    ext = F.col("recipient_external_id")
    has_admins = F.coalesce(F.size("__admins") > 0, F.lit(False))
    has_ext = ext.isNotNull() & (ext != "")
    resolution = (
        F.when(rt == "all", "segment")
        .when(rt == "admin", F.when(has_admins, "aliases").otherwise("no_admin"))
        .when(rt == "customer", F.when(has_ext, "aliases").otherwise("missing_recipient"))
    )
    empty = F.array().cast("array<string>")
    ids = (F.when((rt == "admin") & has_admins, F.col("__admins"))
           .when((rt == "customer") & has_ext, F.array(ext)).otherwise(empty))
    return j.withColumn("resolution", resolution).withColumn("external_ids", ids).drop("__admins")


def push_payloads(resolved: DataFrame, app_id: str, site_url: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One provider payload per job resolved to a segment or to aliases,
    with the dedupe key as idempotency key."""
    rows = resolved.where(F.col("resolution").isin("segment", "aliases"))
    common = [
        F.lit(app_id).alias("app_id"),
        F.lit("push").alias("target_channel"),
        F.lit(site_url).alias("url"),
        F.struct(F.col("title").alias("it"), F.col("title").alias("en")).alias("headings"),
        F.struct(F.col("message").alias("it"), F.col("message").alias("en")).alias("contents"),
        F.struct(F.col("booking_id").alias("booking_id"), F.col("kind").alias("kind")).alias("data"),
    ]
    opts = {"ignoreNullFields": "false"}
    segment = F.to_json(F.struct(*common, F.array(F.lit(policy.broadcast_segment)).alias("included_segments")), opts)
    aliases = F.to_json(F.struct(*common, F.struct(F.col("external_ids").alias("external_id")).alias("include_aliases")), opts)
    return rows.select(
        "job_id", F.col("dedupe_key").alias("idempotency_key"),
        F.when(F.col("resolution") == "segment", segment).otherwise(aliases).alias("payload"),
    )


def winning_results(jobs: DataFrame, results: DataFrame) -> DataFrame:
    """One result per processing job: repeated rows count once; among
    distinct results the greatest run_id wins, then ok true, then the
    greatest provider id and error text."""
    best = results.groupBy("job_id").agg(
        F.max(F.struct("run_id", "ok", "provider_message_id", "error")).alias("r")
    ).select("job_id", "r.*")
    processing = jobs.where(F.col("status") == "processing").select("job_id")
    return best.join(processing, "job_id", "left_semi")


def apply_delivery_results(jobs: DataFrame, results: DataFrame, policy: Policy = DEFAULT_POLICY,
                           as_of: dt.datetime | None = None) -> DataFrame:
    """Changed rows of processing jobs with a result: sent, skipped (missing
    recipient), failed at the last attempt, or retried after a delay growing
    with the attempts.  The claim is always cleared."""
    as_of = as_of or policy.as_of
    now = F.lit(as_of)
    won = winning_results(jobs, results).select(
        "job_id", "run_id", F.col("ok").alias("r_ok"), F.col("provider_message_id").alias("r_pid"),
        F.col("error").alias("r_error"))
    j = jobs.where(F.col("status") == "processing").join(won, "job_id", "inner")
    ok = F.col("r_ok")
    missing = ~ok & F.coalesce(F.col("r_error") == "missing_recipient", F.lit(False))
    tries = F.col("attempts") + 1
    exhausted = tries >= policy.max_attempts
    outcome = F.when(ok, "sent").when(missing, "skipped").when(exhausted, "failed").otherwise("retry")
    err = F.substring(F.col("r_error"), 1, policy.error_max_len)
    delay = F.make_dt_interval(mins=F.least(tries, F.lit(policy.max_attempts)))
    return j.withColumn("outcome", outcome).select(
        "job_id", "run_id", "outcome",
        F.when(F.col("outcome").isin("sent", "retry"), F.when(ok, "sent").otherwise("pending"))
        .otherwise("failed").alias("status"),
        F.when(ok, F.col("attempts")).otherwise(tries).alias("attempts"),
        F.when(F.col("outcome") == "retry", now + delay).otherwise(F.col("scheduled_for")).alias("scheduled_for"),
        F.lit(None).cast("timestamp").alias("claimed_at"),
        F.when(ok, now).otherwise(F.col("sent_at")).alias("sent_at"),
        F.when(ok, F.col("r_pid")).otherwise(F.col("provider_message_id")).alias("provider_message_id"),
        F.when(ok, F.lit(None).cast("string")).otherwise(err).alias("last_error"),
    )


def dispatch_summary(applied: DataFrame) -> DataFrame:
    """claimed, sent, failed (including retries) and skipped per run."""
    return applied.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("claimed"),
        F.count_if(F.col("outcome") == "sent").alias("sent"),
        F.count_if(F.col("outcome").isin("failed", "retry")).alias("failed"),
        F.count_if(F.col("outcome") == "skipped").alias("skipped"),
    )


def replace_rows(table: DataFrame, changed: DataFrame, key: str = "job_id") -> DataFrame:
    """The table with the changed columns of matching rows replaced."""
    cols = [c for c in changed.columns if c in table.columns and c != key]
    renamed = changed.select(key, *[F.col(c).alias(f"__new_{c}") for c in cols], F.lit(True).alias("__hit"))
    j = table.join(renamed, key, "left")
    return j.select(*[
        F.when(F.col("__hit"), F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c)
        for c in table.columns
    ])


def purge_orphan_jobs(jobs: DataFrame, bookings: DataFrame) -> DataFrame:
    """Jobs whose booking no longer exists; jobs without a booking stay."""
    return jobs.where(F.col("booking_id").isNotNull()).join(
        bookings.select("booking_id"), "booking_id", "left_anti")
