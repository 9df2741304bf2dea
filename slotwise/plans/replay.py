"""Jobs that apply the request log, all kinds together, and publish the result.

``apply_requests`` is one run: it takes the requests that no earlier run
decided, applies them to the tables that the run before published, and commits
the changed tables together with the decisions.  So runs can read a growing log
again and again, and one that stopped midway just starts anew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.ids import stable_uuid
from slotwise.operators import validation as va
from slotwise.operators.agenda import shown_phone
from slotwise.operators.replay import replay_requests
from slotwise.plans.publish import queue_for_changes, with_broadcasts
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.session import fresh_folder, materialize, pin_utc
from slotwise.sources.requests import ingest_requests
from slotwise.sources.sinks import publish_version, published_path, read_all_versions
from slotwise.sources.tables import DECISIONS, read_table, undecided

CHANGED = ("customers", "bookings", "booking_changes", "closures", "time_blocks", "notification_jobs")


def current(spark: SparkSession, root: str, state: str, name: str) -> DataFrame:
    """A table as the last run published it under ``state``, or as it is under ``root``."""
    return read_table(spark, state if published_path(spark, state, name) else root, name)


def apply_requests(spark: SparkSession, root: str, state: str, version: int, policy: Policy = DEFAULT_POLICY,
                   received_before: dt.datetime | None = None) -> None:
    """Applies the undecided requests under ``root`` (those received before an
    instant, if given) and publishes the tables under ``state`` as ``version``.
    Without new requests nothing is published."""
    pin_utc(spark)
    requests = read_table(spark, root, "requests")
    if received_before is not None:
        requests = requests.where(F.col("received_at") < F.lit(received_before))
    parsed = materialize(va.with_pin_problem(ingest_requests(undecided(spark, state, requests))), "requests")
    if parsed.isEmpty():
        return
    tables = {name: current(spark, root, state, name) for name in CHANGED}
    jobs = tables.pop("notification_jobs")
    done = replay_requests(parsed, **tables, **{name: read_table(spark, root, name) for name in ("services", "admin_grants", "broadcast_results")},
                           policy=policy)
    changes, people = materialize(done["changes"], "changes"), materialize(done["customers"], "customers")
    publish_version(spark, state, version, {
        DECISIONS: done["outcomes"].withColumn("run", F.lit(version)), "customers": people, "bookings": done["bookings"],
        "closures": done["closures"], "time_blocks": done["time_blocks"], "booking_changes": tables["booking_changes"].unionByName(changes),
        "notification_jobs": with_broadcasts(queue_for_changes(jobs, changes, people, policy), done["broadcasts"])})


def request_log_replay(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """What became of every request when all are applied in time order."""
    state = fresh_folder(spark, "replay")
    apply_requests(spark, root, state, 1, policy)
    return decided(spark, state).select("request_id", "site_id", "kind", "outcome")


def decided(spark: SparkSession, state: str) -> DataFrame:
    """The decisions of all runs; none before the first."""
    empty = spark.createDataFrame([], "request_id BIGINT, site_id BIGINT, kind STRING, outcome STRING, run INT")
    found = read_all_versions(spark, state, DECISIONS)
    return empty if found is None else found


def agenda_after_requests(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The staff agenda once all requests are applied, from the published tables."""
    state = fresh_folder(spark, "replay")
    apply_requests(spark, root, state, 1, policy)
    people = current(spark, root, state, "customers").select("customer_id", "first_name", "last_name", "phone")
    return current(spark, root, state, "bookings").where("status = 'confirmed'").join(people, "customer_id").select(
        "site_id", "booking_date", "slot_min", "booking_id", "first_name", "last_name", shown_phone(F.col("phone"), policy).alias("phone"),
        "service", "price", "booking_source", F.coalesce("notes", F.lit("")).alias("notes"))


def incremental_request_runs(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY,
                             cut: dt.datetime = dt.datetime(2025, 7, 8, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Three runs over a log that grows after the first: which run decided each
    request, and how many rows of the tables published last come from it."""
    state = fresh_folder(spark, "runs")
    for version, before in ((1, cut), (2, None), (3, None)):
        apply_requests(spark, root, state, version, policy, before)
    found = decided(spark, state)
    created = None
    for table, kind, key in (("customers", "customer", "customer_id"), ("bookings", "booking", "booking_id"),
                             ("closures", "closure", "closure_id"), ("time_blocks", "block", "block_id")):
        ids = current(spark, root, state, table).select(F.col(key).alias("id"))
        rows = found.select("request_id", stable_uuid(kind, F.col("request_id")).alias("id")).join(ids, "id").select("request_id")
        created = rows if created is None else created.unionByName(rows)
    counts = created.groupBy("request_id").agg(F.count(F.lit(1)).alias("new_rows"))
    return found.join(counts, "request_id", "left").select("request_id", "site_id", "kind", "run", "outcome",
                                                           F.coalesce("new_rows", F.lit(0).cast("bigint")).alias("new_rows"))
