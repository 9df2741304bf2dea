"""Decide arriving staff booking requests at once against the seats still
free, never revoking a seat once given.

Rules that need only the request and the snapshot are stream-static joins,
exactly as in the batch intake.  Capacity is ``applyInPandasWithState``
keyed by site and date (moves and seats never cross days): the state holds,
per slot, the seats this stream has given away on top of the confirmed
bookings of the snapshot; requests of a micro-batch are taken in arrival
order (received_at, request_id).

Late requests are never dropped: there is no watermark, the dedupe keeps
every request id seen, and slot state is kept without a timeout.  Slot state
grows with the slots that received requests (22 per site and day), the
dedupe state with the request ids.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from slotwise.functions.ids import stable_uuid
from slotwise.operators import intake as it
from slotwise.operators.grid import closed_periods
from slotwise.operators.validation import first_failure, with_prices
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.session import materialize
from slotwise.sources.requests import parse_bodies
from slotwise.sources.sinks import latest_version, publish_version, read_version, write_table
from slotwise.streaming.common import request_stream

DECIDED = ("request_id BIGINT, site_id BIGINT, outcome STRING, booking_date DATE, slot_min INT, service STRING, "
           "price DECIMAL(10,2), requested_at TIMESTAMP, received_at TIMESTAMP, first_name STRING, last_name STRING, "
           "phone STRING, notes STRING")
SEAT_STATE = "given STRING"


def make_seat_step(seats: int):
    def step(key, batches, state):
        given = {int(k): v for k, v in json.loads(state.get[0]).items()} if state.exists else {}
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        pdf = pd.concat(frames).sort_values(["received_at", "request_id"], kind="mergesort")
        outcomes = []
        for slot, existing in zip(pdf["slot_min"], pdf["existing"]):
            slot = int(slot)
            if int(existing) + given.get(slot, 0) + 1 <= seats:
                given[slot] = given.get(slot, 0) + 1
                outcomes.append("accepted")
            else:
                outcomes.append("slot_full")
        pdf = pdf.assign(outcome=outcomes)
        state.update((json.dumps(given),))
        yield pdf[["request_id", "site_id", "outcome", "booking_date", "slot_min", "service", "list_price",
                   "requested_at", "received_at", "first_name", "last_name", "phone", "notes"]].rename(
            columns={"list_price": "price"})

    return step


def decide_stream(requests: DataFrame, customers: DataFrame, bookings: DataFrame, closures: DataFrame,
                  time_blocks: DataFrame, services: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """A stream of outcomes, one per distinct staff booking request.  The seats
    taken at the start are counted once, and closures are looked up as periods, so
    a micro-batch costs no more for a long history or an endless closure."""
    req = requests.where(F.col("kind") == "staff_booking").dropDuplicates(["request_id"])
    parsed = parse_bodies(req, ("staff_booking",))
    facts = materialize(it.slot_facts(bookings, closures.where("false"), time_blocks, policy), "slot-facts")
    periods = materialize(closed_periods(closures).withColumnRenamed("site_id", "closed_site"), "closed-periods")
    rows = it.with_slot_facts(with_prices(it.with_admin_flag(parsed, customers, F.col("access_token")), services),
                              facts, "booking_date", "booking_time_min").drop("closed")
    covers = (F.col("site_id") == F.col("closed_site")) & F.col("booking_date").between(F.col("closed_from"), F.col("closed_to"))
    rows = rows.join(periods, covers, "left").withColumn("closed", F.col("closed_site").isNotNull())
    rules = it.booking_rules(policy, it.staff_rules(policy), customer=False)
    rows = rows.withColumn("pre", first_failure(rules, F.lit(None).cast("string"))) \
        .withColumn("slot_min", F.col("booking_time_min"))
    cols = ["request_id", "site_id", "booking_date", "slot_min", "service", "list_price", "requested_at",
            "received_at", "first_name", "last_name", "phone", "notes"]
    rejected = rows.where(F.col("pre").isNotNull()).select(
        "request_id", "site_id", F.col("pre").alias("outcome"), "booking_date", "slot_min", "service",
        F.lit(None).cast("decimal(10,2)").alias("price"), "requested_at", "received_at", "first_name", "last_name",
        "phone", "notes")
    passing = rows.where(F.col("pre").isNull()).select(*cols, "existing")
    seated = passing.groupBy("site_id", "booking_date").applyInPandasWithState(
        make_seat_step(policy.seats_per_slot), DECIDED, SEAT_STATE, "append", GroupStateTimeout.NoTimeout)
    seated = seated.withColumn("price", F.when(F.col("outcome") == "accepted", F.col("price")))
    return rejected.unionByName(seated)


class AdmissionSink:
    """Writes each micro-batch's outcomes and merges its accepted walk-ins
    into a versioned customer table, so ids match the batch intake."""

    def __init__(self, customers: DataFrame, root: str, policy: Policy = DEFAULT_POLICY):
        self.customers = customers
        self.root = root
        self.policy = policy

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self._apply(batch, batch_id)
        finally:
            batch.unpersist()

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        base = latest_version(spark, self.root, before=batch_id)
        customers = self.customers if base is None else read_version(spark, self.root, "customers", base)
        accepted = batch.where(F.col("outcome") == "accepted")
        merged, new_customers = it.upsert_walk_ins(customers, accepted, self.policy)
        ids = merged.select("request_id", F.col("customer_id").alias("__cust"))
        out = batch.join(ids, "request_id", "left").select(
            "request_id", "site_id", "outcome",
            F.when(F.col("outcome") == "accepted", stable_uuid("booking", F.col("request_id"))).alias("booking_id"),
            F.when(F.col("outcome") == "accepted", F.col("__cust")).alias("customer_id"),
            "booking_date", "slot_min", "service", "price", "requested_at", "notes")
        write_table(out.drop("requested_at", "notes"), f"{self.root}/outcomes/batch={batch_id}")
        new_bookings = out.where(F.col("outcome") == "accepted").select(
            "booking_id", "site_id", "customer_id", "service", "price", "booking_date", "slot_min",
            F.lit("confirmed").alias("status"), F.lit("salon").alias("booking_source"),
            F.nullif(F.trim("notes"), F.lit("")).alias("notes"), F.col("requested_at").alias("created_at"))
        write_table(new_bookings, f"{self.root}/bookings/batch={batch_id}")
        publish_version(spark, self.root, batch_id, {"customers": new_customers})


def start_admission_stream(spark: SparkSession, requests_path: str, customers: DataFrame, bookings: DataFrame,
                           closures: DataFrame, time_blocks: DataFrame, services: DataFrame, root: str,
                           policy: Policy = DEFAULT_POLICY, files_per_trigger: int | None = None,
                           available_now: bool = True):
    decided = decide_stream(request_stream(spark, requests_path, files_per_trigger), customers, bookings, closures,
                            time_blocks, services, policy)
    writer = decided.writeStream.foreachBatch(AdmissionSink(customers, root, policy)) \
        .option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def admission_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/outcomes").drop("batch")
