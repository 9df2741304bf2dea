"""Jobs that ingest and admit request batches.

Each ``*_intake`` job returns one outcome row per distinct request.  The
matching ``apply_*`` function returns every table the batch changes, for
``slotwise.sources.sinks.publish_version`` to write as one new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators import intake as it
from slotwise.operators import validation as va
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.session import materialize, pin_utc
from slotwise.sources.requests import INGESTED_COLUMNS, ingest_requests
from slotwise.sources.tables import read_table, undecided


def typed_requests(spark: SparkSession, root: str, *kinds: str, shared: bool = True) -> DataFrame:
    """Typed requests of the given kinds that no published batch has applied yet.  ``shared`` parses them once into a
    written stage, for intakes that read them from several branches; PINs are
    checked and dropped before."""
    requests = read_table(spark, root, "requests")
    parsed = ingest_requests(undecided(spark, root, requests) if shared else requests, kinds or None)
    return materialize(va.with_pin_problem(parsed), "requests") if shared else parsed


BOOKING_KINDS = ("staff_booking", "customer_booking")


def _t(spark, root, *names):
    return [read_table(spark, root, n) for n in names]


def request_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Raw request bodies to one typed row per request."""
    pin_utc(spark)
    return ingest_requests(read_table(spark, root, "requests")).select(*INGESTED_COLUMNS)


def request_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Requests whose body is not a JSON object, with their request_id."""
    pin_utc(spark)
    bad = ingest_requests(read_table(spark, root, "requests")).where(F.col("parse_status") == "malformed") \
        .select("request_id")
    return read_table(spark, root, "requests").dropDuplicates(["request_id"]).join(bad, "request_id", "left_semi")


# ------------------------------------------------------------- field checks

def validate_registrations(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """First broken rule of each registration request; no PIN in the output."""
    pin_utc(spark)
    return va.validate_registrations(typed_requests(spark, root, "registration", shared=False), policy).drop("requested_at")


def price_requests(spark: SparkSession, root: str) -> DataFrame:
    """Price each booking request by exact service name, or bad_service."""
    pin_utc(spark)
    return va.price_requests(typed_requests(spark, root, *BOOKING_KINDS, shared=False), read_table(spark, root, "services"))


def check_opening_hours(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Booking requests against open weekdays and the half-hour grid."""
    pin_utc(spark)
    return va.check_opening_hours(typed_requests(spark, root, *BOOKING_KINDS, shared=False), policy)


def validate_broadcasts(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Missing or over-long broadcast title and message."""
    pin_utc(spark)
    return va.validate_broadcasts(typed_requests(spark, root, "broadcast", shared=False), policy)


def authorize_requests(spark: SparkSession, root: str) -> DataFrame:
    """Staff requests split by whether their token is an admin's."""
    pin_utc(spark)
    return it.authorize_requests(typed_requests(spark, root, *it.STAFF_KINDS, shared=False), read_table(spark, root, "customers"))


# ---------------------------------------------------------------- bookings

def apply_staff_bookings(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> dict[str, DataFrame]:
    pin_utc(spark)
    customers, bookings, closures, blocks, services = _t(spark, root, "customers", "bookings", "closures",
                                                         "time_blocks", "services")
    return it.staff_booking_intake(typed_requests(spark, root, "staff_booking"), customers, bookings, closures, blocks, services, policy)


def staff_booking_intake(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Outcome of each staff booking request under hours, closures, blocks
    and two seats per slot."""
    return apply_staff_bookings(spark, root, policy)["outcomes"]


def upsert_walk_ins(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """How the people of accepted staff bookings merge into the customers."""
    return apply_staff_bookings(spark, root, policy)["merged_customers"].select(
        "request_id", "customer_id", "action", "phone", "first_name", "last_name")


def admit_by_capacity(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Capacity ranks of staff requests that passed every other rule."""
    pin_utc(spark)
    customers, bookings, closures, blocks, services = _t(spark, root, "customers", "bookings", "closures",
                                                         "time_blocks", "services")
    parsed = typed_requests(spark, root, "staff_booking")
    facts = it.slot_facts(bookings, closures, blocks, policy, parsed)
    return it.capacity_candidates(parsed, customers, facts, services, policy)


def apply_customer_bookings(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> dict[str, DataFrame]:
    pin_utc(spark)
    customers, bookings, closures, blocks, services = _t(spark, root, "customers", "bookings", "closures",
                                                         "time_blocks", "services")
    return it.customer_booking_intake(typed_requests(spark, root, "customer_booking"), customers, bookings, closures, blocks, services, policy)


def customer_booking_intake(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Outcome of each self-service booking request."""
    return apply_customer_bookings(spark, root, policy)["outcomes"]


def apply_reschedules(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> dict[str, DataFrame]:
    pin_utc(spark)
    customers, bookings, closures, blocks = _t(spark, root, "customers", "bookings", "closures", "time_blocks")
    out = it.reschedule_intake(typed_requests(spark, root, "reschedule"), customers, bookings, closures, blocks, policy)
    out["changes"] = it.number_updates(out.pop("updates"), read_table(spark, root, "booking_changes"))
    return out


def reschedule_intake(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Outcome of each move request, applied in arrival order per site."""
    return apply_reschedules(spark, root, policy)["outcomes"]


def apply_cancellations(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> dict[str, DataFrame]:
    pin_utc(spark)
    customers, bookings = _t(spark, root, "customers", "bookings")
    out = it.cancellation_intake(typed_requests(spark, root, "cancel"), customers, bookings, policy)
    out["changes"] = it.number_updates(out.pop("updates"), read_table(spark, root, "booking_changes"))
    return out


def cancellation_intake(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Outcome of each staff cancellation request."""
    return apply_cancellations(spark, root, policy)["outcomes"]


# ----------------------------------------------------------- registrations

def apply_registrations(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> dict[str, DataFrame]:
    pin_utc(spark)
    customers, grants = _t(spark, root, "customers", "admin_grants")
    return it.registration_intake(typed_requests(spark, root, "registration"), customers, grants, policy)


def registration_intake(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Outcome of each registration request by phone per site."""
    return apply_registrations(spark, root, policy)["outcomes"]


# ----------------------------------------------------- closures and blocks

def apply_unavailability(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    pin_utc(spark)
    customers, closures, blocks = _t(spark, root, "customers", "closures", "time_blocks")
    return it.unavailability_intake(typed_requests(spark, root, "closure", "time_block", "removal"), customers, closures, blocks)


def unavailability_intake(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of each closure, time-block and removal request."""
    return apply_unavailability(spark, root)["outcomes"]


def add_closures(spark: SparkSession, root: str) -> DataFrame:
    """New closure rows from admin closure requests."""
    d = apply_unavailability(spark, root)["decisions"].where(F.col("kind") == "closure")
    added = F.col("outcome") == "added"
    return d.select("request_id", "site_id", "outcome",
                    F.when(added, F.col("start_date")).alias("start_date"),
                    F.when(added, F.col("end_or_start")).alias("end_date"),
                    F.when(added, F.nullif(F.trim("reason"), F.lit(""))).alias("reason"))


def add_time_blocks(spark: SparkSession, root: str) -> DataFrame:
    """New block rows from admin time-block requests."""
    d = apply_unavailability(spark, root)["decisions"].where(F.col("kind") == "time_block")
    added = F.col("outcome") == "added"
    return d.select("request_id", "site_id", "outcome",
                    F.when(added, F.col("block_date")).alias("block_date"),
                    F.when(added, F.col("start_time_min")).alias("start_min"),
                    F.when(added, F.col("end_time_min")).alias("end_min"),
                    F.when(added, F.nullif(F.trim("reason"), F.lit(""))).alias("reason"))


def remove_unavailability(spark: SparkSession, root: str) -> DataFrame:
    """Which admin removal requests deleted a closure or a block."""
    d = apply_unavailability(spark, root)["decisions"].where(F.col("kind") == "removal")
    return d.select("request_id", "site_id", "item_type", "item_id", "outcome",
                    (F.col("outcome") == "removed").alias("changed"))


# --------------------------------------------------------------- broadcasts

def apply_broadcasts(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> dict[str, DataFrame]:
    pin_utc(spark)
    customers, results = _t(spark, root, "customers", "broadcast_results")
    return it.broadcast_intake(typed_requests(spark, root, "broadcast"), customers, results, policy)


def broadcast_intake(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Outcome of each staff broadcast request."""
    return apply_broadcasts(spark, root, policy)["outcomes"]


def log_broadcasts(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One already-sent outbox job per broadcast the provider accepted."""
    return apply_broadcasts(spark, root, policy)["jobs"]


# ----------------------------------------------------------------- summary

def request_reject_breakdown(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Requests per site, kind and outcome across every intake job."""
    pin_utc(spark)
    parsed = typed_requests(spark, root)
    customers, bookings, closures, blocks, services, grants, results = _t(
        spark, root, "customers", "bookings", "closures", "time_blocks", "services", "admin_grants",
        "broadcast_results")
    facts = materialize(it.slot_facts(bookings, closures, blocks, policy, parsed), "facts")
    parts = [
        ("staff_booking", it.staff_booking_intake(parsed, customers, bookings, closures, blocks, services, policy,
                                                  facts)["outcomes"]),
        ("customer_booking", it.customer_booking_intake(parsed, customers, bookings, closures, blocks, services,
                                                        policy, facts)["outcomes"]),
        ("reschedule", it.reschedule_intake(parsed, customers, bookings, closures, blocks, policy)["outcomes"]),
        ("cancel", it.cancellation_intake(parsed, customers, bookings, policy)["outcomes"]),
        ("registration", it.registration_intake(parsed, customers, grants, policy)["outcomes"]),
        (None, it.unavailability_intake(parsed, customers, closures, blocks)["outcomes"]),
        ("broadcast", it.broadcast_intake(parsed, customers, results, policy)["outcomes"]),
    ]
    rows = None
    for kind, p in parts:
        p = p.select("site_id", F.lit(kind).alias("kind") if kind else F.col("kind"), "outcome")
        rows = p if rows is None else rows.unionByName(p)
    return rows.groupBy("site_id", "kind", "outcome").agg(F.count(F.lit(1)).alias("requests"))
