"""Seats handed out in the order of requests, day by day.

What one request gets depends on those before it, so each site's day is worked
through in order: Spark sorts the rows, and a task remembers the seats of one
day while they pass.  Moves never leave their day, so days are independent.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.operators.availability import confirmed
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.session import materialize


def when() -> Column:
    """A request's place in the order of all requests."""
    return F.struct("requested_at", "request_id")


def seat_fold(seats: int):
    """Hands out the seats of each day in the order of its rows: first the seats
    taken at the start (no request), then cancellations (no slot), bookings (no
    booking yet) and moves.  Holds the counts of one day at a time."""
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        day, taken, moved = None, {}, {}
        for batch in batches:
            found = []
            for site, date, request, booking, own, slot, refusal, n in zip(*(c.to_pylist() for c in batch.columns)):
                if (site, date) != day:
                    day, taken, moved = (site, date), {}, {}
                if request is None:
                    taken[slot] = n
                    continue
                now = moved.get(booking, own)
                if slot is None:
                    outcome = "cancelled"
                elif slot == now:
                    outcome = "unchanged"
                elif refusal or taken.get(slot, 0) >= seats:
                    outcome = refusal or "slot_full"
                else:
                    outcome = "accepted" if booking is None else "moved"
                    taken[slot] = taken.get(slot, 0) + 1
                if outcome in ("cancelled", "moved"):
                    taken[now] = taken.get(now, 0) - 1
                    moved[booking] = slot
                found.append((request, outcome, now))
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.int64(), pa.string(), pa.int32()))],
                                             ["request_id", "outcome", "old_slot_min"])

    return fold


def fold_days(events: DataFrame, bookings: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``(request_id, outcome, old_slot_min)`` of requests for seats, applied in
    order to the confirmed bookings of their days.  ``events`` has ``request_id``,
    ``site_id``, ``requested_at``, ``booking_date`` and ``slot_min``; cancellations and
    moves also have ``booking_id``, its ``own_slot``, and what forbids the new one (``refusal``)."""
    day = ["site_id", "booking_date"]
    taken = confirmed(bookings).join(events.select(*day).distinct(), day, "left_semi").groupBy(*day, "slot_min").agg(F.count(F.lit(1)).alias("n"))
    columns = [F.col("site_id"), F.unix_date("booking_date").alias("day"), *map(F.col, ["request_id", "booking_id", "own_slot", "slot_min", "refusal", "n"])]
    dealt = events.unionByName(taken, allowMissingColumns=True).repartition(*day) \
        .sortWithinPartitions(*day, F.col("requested_at").asc_nulls_first(), "request_id")
    return dealt.select(columns).mapInArrow(seat_fold(policy.seats_per_slot), "request_id bigint, outcome string, old_slot_min int")


def hand_out_seats(wanted: DataFrame, changes: DataFrame, bookings: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``fold_days`` for requests for a new seat (``wanted``) together with
    cancellations and moves (``changes``).

    Between two changes of a day, seats only fill up, so of the requests for a
    slot that lie between them only the first ones can succeed.  The others are
    full without a look at the day, however many there are."""
    day = ["site_id", "booking_date"]
    freeing = changes.groupBy(*day).agg(F.collect_list(when()).alias("__changes"))
    asked = wanted.join(freeing, day, "left").withColumn("__gap", F.coalesce(F.size(F.filter("__changes", lambda c: c < when())), F.lit(0))).drop("__changes")
    order = Window.partitionBy(*day, "slot_min", "__gap").orderBy("requested_at", "request_id")
    first = asked.withColumn("__rank", F.row_number().over(order)).where(F.col("__rank") <= policy.seats_per_slot).drop("__rank", "__gap")
    first = materialize(first, "seat-requests")
    full = wanted.select("request_id").join(first.select("request_id"), "request_id", "left_anti")
    return fold_days(first.unionByName(changes, allowMissingColumns=True), bookings, policy).unionByName(
        full.withColumn("outcome", F.lit("slot_full")), allowMissingColumns=True)
