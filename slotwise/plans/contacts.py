"""Jobs over customer contact data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators import contacts as ct
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.session import fresh_folder, pin_utc
from slotwise.sources.sinks import publish_version, read_version
from slotwise.sources.tables import load_tables, read_table


def clean_contacts(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Phone to bare digits and title-cased names, with validity flags."""
    pin_utc(spark)
    return ct.clean_contacts(read_table(spark, root, "customers"), policy)


def match_customers(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Configured staff phones resolved to at most one customer each."""
    pin_utc(spark)
    return ct.match_customers(read_table(spark, root, "admin_grants"), read_table(spark, root, "customers"), policy)


def push_audience(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each customer's push external id and role tag."""
    pin_utc(spark)
    return ct.push_audience(read_table(spark, root, "customers"), policy)


def admin_recipients(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per site, the push ids of staff who can receive admin notices."""
    pin_utc(spark)
    return ct.admin_recipients(read_table(spark, root, "customers"), policy)


def grant_admins(spark: SparkSession, root: str) -> DataFrame:
    """Customers with the admin flag after applying the configured grants."""
    pin_utc(spark)
    return ct.grant_admins(read_table(spark, root, "customers"), read_table(spark, root, "admin_grants")) \
        .select("customer_id", "is_admin", "granted")


def phone_duplicates(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Customer records of one site that share a cleaned phone."""
    pin_utc(spark)
    return ct.phone_duplicates(read_table(spark, root, "customers"), policy)


def merge_duplicate_customers(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY, out: str | None = None, version: int = 1) -> DataFrame:
    """Merges customers of a site that share a phone and publishes them with their
    bookings and changes, under ``out`` if given.  Returns the written customers,
    who was merged into them, and how many bookings they have."""
    pin_utc(spark)
    out = out or fresh_folder(spark, "merged-customers")
    publish_version(spark, out, version, ct.merge_duplicates(*load_tables(spark, root, "customers", "bookings", "booking_changes").values(), policy))
    people, merged = read_version(spark, out, "customers"), read_version(spark, out, "merged")
    lists = merged.groupBy(F.col("stays").alias("customer_id")).agg(F.sort_array(F.collect_list("customer_id")).alias("merged_ids"))
    counts = read_version(spark, out, "bookings").groupBy("customer_id").agg(F.count(F.lit(1)).alias("bookings"))
    return people.join(lists, "customer_id", "left").join(counts, "customer_id", "left").select(
        *people.columns, F.coalesce("merged_ids", F.array().cast("array<string>")).alias("merged_ids"),
        F.coalesce("bookings", F.lit(0).cast("bigint")).alias("bookings"))


def forget_inactive_customers(spark: SparkSession, root: str, cutoff: dt.date = dt.date(2025, 1, 1), out: str | None = None, version: int = 1) -> DataFrame:
    """Clears personal data of customers long gone from customers, bookings and
    notices, and publishes all three, under ``out`` if given.  Returns what was cleared."""
    pin_utc(spark)
    out = out or fresh_folder(spark, "forgotten-customers")
    publish_version(spark, out, version, ct.forget_customers(*load_tables(spark, root, "customers", "bookings", "notification_jobs").values(), cutoff))
    return read_version(spark, out, "cleared")
