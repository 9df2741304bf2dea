"""What-if questions over whole days: where stranded bookings could go, and how
long customers would wait."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.clock import local_date, local_instant
from slotwise.operators.availability import booking_rule_check, confirmed
from slotwise.operators.grid import site_days, slot_grid
from slotwise.operators.intake import slot_facts
from slotwise.operators.validation import closed_weekday
from slotwise.policy import DEFAULT_POLICY, Policy


def rebooking_plan(bookings: DataFrame, closures: DataFrame, time_blocks: DataFrame, policy: Policy = DEFAULT_POLICY,
                   as_of: dt.datetime | None = None) -> DataFrame:
    """A free seat for every upcoming booking that a closure or a block left
    stranded: in order of their slots, each takes the earliest seat behind its own
    slot that none before took; null if none is left.

    Taken in that order, no seat is ever left free behind one that was taken.  So
    if a site's seats and stranded bookings are numbered in time, a booking's seat is
    the next one after the seat of the booking before or after its own slot,
    whichever is later: a running maximum.  A window holds one site's slots from
    ``as_of`` to the end of the booking range."""
    as_of = as_of or policy.as_of
    upcoming = bookings.where(F.col("booking_date") >= local_date(F.lit(as_of), policy.zone))
    stranded = upcoming.join(booking_rule_check(upcoming, closures, time_blocks).where("verdict IN ('closure', 'blocked')").select("booking_id"),
                             "booking_id", "left_semi").select("booking_id", "site_id", "booking_date", "slot_min")
    days = site_days(stranded.select("site_id").distinct(), as_of.date(), policy.range_end)
    facts = slot_facts(upcoming, closures, time_blocks, policy, days)
    open_ = (~closed_weekday(F.col("booking_date"), policy) & ~F.coalesce("closed", F.lit(False)) & ~F.coalesce("blocked", F.lit(False))
             & (local_instant(F.col("booking_date"), F.col("slot_min"), policy.zone) > F.lit(as_of)))
    slots = slot_grid(days, policy).join(facts, ["site_id", "booking_date", "slot_min"], "left").where(open_).select(
        "site_id", "booking_date", "slot_min", (F.lit(policy.seats_per_slot) - F.coalesce("existing", F.lit(0))).alias("free")).where("free > 0")
    time = Window.partitionBy("site_id").orderBy("booking_date", "slot_min", F.col("booking_id").asc_nulls_first())
    placed = slots.unionByName(stranded, allowMissingColumns=True).withColumns({  # seats of the same slot come before its bookings
        "seats": F.coalesce(F.sum("free").over(time), F.lit(0)), "number": F.count("booking_id").over(time)})
    wanted = placed.where("booking_id IS NOT NULL").withColumn("seat", F.col("number") + F.max(F.col("seats") - F.col("number") + 1).over(time))
    seats = placed.where("booking_id IS NULL").select("site_id", F.col("booking_date").alias("new_date"), F.col("slot_min").alias("new_slot_min"),
                                                      F.explode(F.sequence(F.col("seats") - F.col("free") + 1, F.col("seats"))).alias("seat"))
    return wanted.join(seats, ["site_id", "seat"], "left").select("booking_id", "site_id", "booking_date", "slot_min", "new_date", "new_slot_min")


def expected_waits(bookings: DataFrame, services: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """When each confirmed booking would start if services took their advertised
    time: in order of slot, creation and id, each takes the place that is free
    first.  Every day of a site is worked through in order; a task remembers when
    its places get free, nothing else."""
    day, seats = ["site_id", "booking_date"], policy.seats_per_slot
    lengths = services.groupBy("service").agg(F.max("advertised_min").alias("length"))
    rows = confirmed(bookings).join(lengths, "service", "left").select(
        "booking_id", *day, "slot_min", F.coalesce("length", F.lit(policy.slot_step_min)).alias("length"), "created_at")

    def serve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        today, free = None, []
        for batch in batches:
            starts = []
            for site, date, slot, length in zip(*(batch[c].to_pylist() for c in ("site_id", "booking_date", "slot_min", "length"))):
                if (site, date) != today:
                    today, free = (site, date), [0] * seats
                place = free.index(min(free))
                starts.append(max(slot, free[place]))
                free[place] = starts[-1] + length
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("booking_id", *day, "slot_min")), pa.array(starts, pa.int64())],
                                             ["booking_id", *day, "slot_min", "start_min"])

    return rows.repartition(*day).sortWithinPartitions(*day, "slot_min", "created_at", "booking_id").mapInArrow(
        serve, "booking_id string, site_id bigint, booking_date date, slot_min int, start_min bigint").withColumn(
        "wait_min", F.col("start_min") - F.col("slot_min"))


def lost_demand(outcomes: DataFrame, services: DataFrame) -> DataFrame:
    """Searches for a seat: unbroken runs of a customer's refused requests, the
    accepted one that ended them, and the price of what wasn't booked."""
    refusals = ("closed_weekday", "closure", "blocked", "slot_full")
    order = Window.partitionBy("site_id", "customer_id").orderBy("requested_at", "request_id").rowsBetween(Window.unboundedPreceding, -1)
    accepted, at = F.col("outcome") == "accepted", F.struct("requested_at", "request_id")
    rows = outcomes.where(F.col("outcome").isin("accepted", *refusals)).withColumn(
        "search", F.coalesce(F.sum(accepted.cast("long")).over(order), F.lit(0)))
    last = F.max(F.when(~accepted, F.struct(at.alias("at"), "outcome", "service")))
    found = rows.groupBy("site_id", "customer_id", "search").agg(
        F.min(F.when(~accepted, at)).alias("first"), F.count_if(~accepted).alias("attempts"), last.alias("last"),
        F.max(F.when(accepted, F.col("request_id"))).alias("booked_request_id")).where("attempts > 0")
    prices = services.select(F.col("service").alias("wanted"), "price")
    return found.join(prices, F.col("last.service") == F.col("wanted"), "left").select(
        F.col("first.request_id").alias("first_request_id"), "site_id", "customer_id", "attempts", F.col("last.outcome").alias("reason"),
        "booked_request_id", F.when(F.col("booked_request_id").isNull(), F.col("price")).otherwise(0).cast("decimal(10,2)").alias("lost"))
