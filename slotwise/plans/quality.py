"""Data-quality jobs over the snapshot tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.clock import hhmmss, local_instant
from slotwise.operators import quality as qa
from slotwise.operators.contacts import external_id
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.session import materialize, pin_utc
from slotwise.sources.sinks import publish_version, read_version, write_table
from slotwise.sources.tables import read_table

CHECKED = ("customers", "bookings", "closures", "time_blocks", "notification_jobs")


def snapshot_constraint_check(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot row that breaks a declared constraint, by rule."""
    pin_utc(spark)
    return qa.constraint_violations({t: read_table(spark, root, t) for t in CHECKED})


def quarantine_snapshots(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write each checked table's clean rows to ``out/clean/<table>`` and its
    broken rows to ``out/quarantine/<table>``; returns the violations."""
    pin_utc(spark)
    tables = {t: read_table(spark, root, t) for t in CHECKED}
    violations = materialize(qa.constraint_violations(tables))
    for t, df in tables.items():
        clean, bad = qa.split_clean(df, t, violations)
        write_table(clean, f"{out}/clean/{t}")
        write_table(bad, f"{out}/quarantine/{t}")
    return violations


def reminder_coverage(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY,
                      as_of: dt.datetime | None = None) -> DataFrame:
    """Per site and lead: upcoming reachable bookings and how many have a
    live reminder queued for their current date and time."""
    pin_utc(spark)
    as_of = as_of or policy.as_of
    people = read_table(spark, root, "customers").select("customer_id", external_id(F.col("phone"), policy).alias("ext"))
    bookings = read_table(spark, root, "bookings").where(F.col("status") == "confirmed") \
        .join(people, "customer_id", "inner").where(F.col("ext").isNotNull())
    leads = F.array(*[F.struct(F.lit(p).alias("lead"), F.lit(m).alias("minutes")) for _, p, m in policy.reminder_leads])
    rows = bookings.select("site_id", "booking_id", "booking_date", "slot_min", F.explode(leads).alias("l")) \
        .withColumn("send_at", local_instant(F.col("booking_date"), F.col("slot_min"), policy.zone)
                    - F.make_dt_interval(mins=F.col("l.minutes"))) \
        .where(F.col("send_at") > F.lit(as_of)) \
        .withColumn("dedupe_key", F.concat_ws("-", F.col("l.lead"), F.col("booking_id"),
                                              F.date_format("booking_date", "yyyy-MM-dd"), hhmmss(F.col("slot_min"))))
    live = read_table(spark, root, "notification_jobs", ["dedupe_key", "status"]) \
        .where(F.col("status").isin("pending", "processing")).select("dedupe_key").distinct() \
        .withColumn("covered", F.lit(True))
    return rows.join(live, "dedupe_key", "left").groupBy("site_id", F.col("l.lead").alias("lead")).agg(
        F.count(F.lit(1)).alias("eligible"), F.count_if(F.coalesce("covered", F.lit(False))).alias("covered"))


def upgrade_bookings(spark: SparkSession, snapshots: list[str], out: str, version: int = 1) -> DataFrame:
    """Reads bookings snapshots of any age as one table in the current form, and
    publishes it under ``out`` divided by month, so that one month can be read
    alone.  Returns the written table."""
    pin_utc(spark)
    rows = None
    for path in snapshots:
        part = qa.with_defaults(spark.read.parquet(path), "bookings")
        rows = part if rows is None else rows.unionByName(part)
    months = rows.withColumn("month", F.trunc("booking_date", "month")).repartitionByRange("month", "booking_id")
    publish_version(spark, out, version, {"bookings": months}, {"bookings": ["month"]})
    return read_version(spark, out, "bookings")
