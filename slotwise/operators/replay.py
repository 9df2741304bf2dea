"""Requests of all kinds applied in time order, each to the state that the
earlier ones left.

Only seats really need an order of events.  Requests can name stored records
only, never ones that the same log adds, so everything else follows from first
and last events, which aggregate:

* a closure or block holds from its request on, or until its removal, so a day
  is closed before one point of time, after another, or not at all;
* the first valid cancellation of a booking decides when it stops being confirmed;
* a phone number's customer comes from its first event, and their names from the last.

Seats are handed out by a fold over each site's day.  Moves never leave their
day, so days are independent.  Requests for a full slot are settled before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions.ids import placeholder_phone, stable_uuid
from slotwise.functions.text import blank_to_null, digits_only, title_case
from slotwise.operators import intake as it
from slotwise.operators.folds import hand_out_seats, when
from slotwise.operators.grid import slot_starts
from slotwise.operators.validation import absent, bad_time, closed_weekday, first_failure, malformed, validate_registrations, with_prices
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.session import materialize

NEVER = "CAST(NULL AS STRUCT<requested_at: TIMESTAMP, request_id: BIGINT>)"
ALWAYS = "named_struct('requested_at', TIMESTAMP'9999-12-31 00:00:00', 'request_id', 0L)"


# ------------------------------------------------------ closures and blocks

def periods(items: DataFrame, decided: DataFrame, item: str, stored: list[str], added: list[Column]) -> DataFrame:
    """``(site_id, *stored, until, since)`` for each different extent of closures or
    blocks: stored ones hold ``until`` their removal, new ones ``since`` their request."""
    kind = {"closure": "closure", "block": "time_block"}[item]
    gone = decided.where((F.col("outcome") == "removed") & (F.col("item_type") == item)) \
        .select("site_id", F.col("item_id").alias(f"{item}_id"), when().alias("until"))
    old = items.join(gone, ["site_id", f"{item}_id"], "left").select(
        "site_id", *stored, F.coalesce("until", F.expr(ALWAYS)).alias("until"), F.expr(NEVER).alias("since"))
    new = decided.where((F.col("outcome") == "added") & (F.col("kind") == kind)).select(
        "site_id", *[c.alias(name) for name, c in zip(stored, added)], F.expr(NEVER).alias("until"), when().alias("since"))
    return old.unionByName(new).groupBy("site_id", *stored).agg(F.max("until").alias("until"), F.min("since").alias("since"))


def with_refusals(req: DataFrame, closures: DataFrame, blocks: DataFrame, day: str, minute: str, policy: Policy) -> DataFrame:
    """Adds ``closed`` and ``blocked``: whether a closure covers the day, or a
    block the slot, at the time of the request.  Takes periods."""
    days = req.select("site_id", F.col(day).alias("__day")).distinct()
    held = lambda rows, name: rows.agg(F.max("until").alias(f"__{name}_until"), F.min("since").alias(f"__{name}_since"))
    closed = held(days.join(closures.withColumnRenamed("site_id", "__site"), (F.col("site_id") == F.col("__site")) & F.col("__day").between(
        F.col("start_date"), F.col("end_date"))).groupBy("site_id", "__day"), "closed")
    slots = F.filter(slot_starts(policy), lambda s: (s >= F.col("start_min")) & (s < F.col("end_min")))
    blocked = held(blocks.select("site_id", F.col("block_date").alias("__day"), F.explode(slots).alias("__slot"), "until", "since")
                   .groupBy("site_id", "__day", "__slot"), "blocked")
    req = req.withColumn("__day", F.col(day)).withColumn("__slot", F.col(minute)) \
        .join(closed, ["site_id", "__day"], "left").join(blocked, ["site_id", "__day", "__slot"], "left")
    for name in ("closed", "blocked"):
        req = req.withColumn(name, F.coalesce(when() < F.col(f"__{name}_until"), F.lit(False))
                             | F.coalesce(when() > F.col(f"__{name}_since"), F.lit(False)))
    return req.drop("__day", "__slot", *[f"__{n}_{e}" for n in ("closed", "blocked") for e in ("until", "since")])


# ---------------------------------------------------------------- customers

def merge_people(customers: DataFrame, walk_ins: DataFrame, registrations: DataFrame, grants: DataFrame,
                 policy: Policy = DEFAULT_POLICY) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Applies accepted staff bookings and valid registrations to the customers of
    their phone numbers.  Returns the customer of each staff booking, the outcome
    of each registration, and the new customers table."""
    names = lambda first, last: F.struct(F.col(first).alias("first"), F.col(last).alias("last"))
    visits = walk_ins.select("request_id", "site_id", "requested_at", digits_only(F.col("phone")).alias("digits"),
                             names("first_name", "last_name").alias("name"), F.lit(False).alias("registers")) \
        .withColumn("name", F.struct(*[title_case(F.trim(F.col(f"name.{n}"))).alias(n) for n in ("first", "last")]))
    signed = registrations.select("request_id", "site_id", "requested_at", F.col("phone_digits").alias("digits"),
                                  names("first_clean", "last_clean").alias("name"), F.lit(True).alias("registers"))
    known = customers.where("phone IS NOT NULL").groupBy("site_id", F.col("phone").alias("digits")).agg(
        F.min(F.struct("customer_id", "has_pin")).alias("known"))
    granted = grants.select("site_id", digits_only(F.col("phone")).alias("digits")).distinct().withColumn("granted", F.lit(True))
    event = F.struct(when().alias("at"), "name", "registers")
    people = visits.unionByName(signed).where("digits <> ''").groupBy("site_id", "digits").agg(
        F.min(event).alias("first"), F.min(F.when(F.col("registers"), event)).alias("signed"), F.max(F.when(~F.col("registers"), event)).alias("visit")) \
        .join(known, ["site_id", "digits"], "left").join(granted, ["site_id", "digits"], "left")
    signs = F.col("signed").isNotNull() & ~F.coalesce("known.has_pin", F.lit(False))
    last = F.greatest("visit", F.when(signs, F.col("signed")))
    people = materialize(people.select(
        "site_id", "digits", F.coalesce("known.customer_id", stable_uuid("customer", F.col("first.at.request_id"))).alias("customer_id"),
        F.col("known").isNotNull().alias("stored"), F.col("signed.at.request_id").alias("signed_by"), signs.alias("signs"), last["name"].alias("name"),
        F.col("first.at.requested_at").alias("created_at"), F.col("first.registers").alias("registered"), F.coalesce("granted", F.lit(False)).alias("granted")), "people")
    nameless = visits.where("digits = ''").withColumn("customer_id", stable_uuid("customer", F.col("request_id")))
    owners = visits.where("digits <> ''").join(people, ["site_id", "digits"]).select("request_id", "customer_id").unionByName(
        nameless.select("request_id", "customer_id"))
    outcome = (F.when((F.col("request_id") != F.col("signed_by")) | ~F.col("signs"), "already_registered")
               .when(~F.col("stored") & F.col("registered"), "registered").otherwise("claimed"))
    outcomes = signed.join(people.drop("name"), ["site_id", "digits"]).select("request_id", outcome.alias("outcome"))
    updates = people.where("stored AND name IS NOT NULL").select("customer_id", F.col("name").alias("__name"), F.col("signs").alias("__signs"))
    kept = customers.join(updates, "customer_id", "left").withColumns({
        "first_name": F.when(F.col("__name").isNull(), F.col("first_name")).otherwise(F.col("__name.first")),
        "last_name": F.when(F.col("__name").isNull(), F.col("last_name")).otherwise(F.col("__name.last")),
        "has_pin": F.col("has_pin") | F.coalesce("__signs", F.lit(False))})
    added = people.where("NOT stored").select("customer_id", "site_id", "name", F.col("digits").alias("phone"), F.col("signs").alias("has_pin"),
                                              (F.col("registered") & F.col("granted")).alias("is_admin"), "created_at").unionByName(
        nameless.select("customer_id", "site_id", "name", placeholder_phone(policy.placeholder_prefix, F.col("request_id")).alias("phone"),
                        F.lit(False).alias("has_pin"), F.lit(False).alias("is_admin"), F.col("requested_at").alias("created_at")))
    added = added.withColumns({"access_token": stable_uuid("token", F.col("customer_id")), "first_name": F.col("name.first"), "last_name": F.col("name.last")})
    return owners, outcomes, kept.select(customers.columns).unionByName(added.select(customers.columns))


# ------------------------------------------------------------------- replay

def replay_requests(parsed: DataFrame, customers: DataFrame, bookings: DataFrame, booking_changes: DataFrame, closures: DataFrame,
                    time_blocks: DataFrame, services: DataFrame, admin_grants: DataFrame, broadcast_results: DataFrame,
                    policy: Policy = DEFAULT_POLICY) -> dict[str, DataFrame]:
    """Applies typed requests in order of ``requested_at``, then ``request_id``.
    Returns ``outcomes`` (``request_id, site_id, kind, outcome``), the new
    ``customers``, ``bookings``, ``closures`` and ``time_blocks``, the change-log
    rows to append (``changes``) and the broadcasts that were sent."""
    decided = materialize(it.unavailability_decisions(parsed, customers, closures, time_blocks), "closing")
    closing = it.apply_unavailability(decided, closures, time_blocks)
    spans = periods(closures, decided, "closure", ["start_date", "end_date"], [F.col("start_date"), F.col("end_or_start")])
    blocks = periods(time_blocks, decided, "block", ["block_date", "start_min", "end_min"], [F.col("block_date"), F.col("start_time_min"), F.col("end_time_min")])
    broadcasts = it.broadcast_intake(parsed, customers, broadcast_results, policy)
    cancels = materialize(it.cancellation_intake(parsed, customers, bookings, policy)["outcomes"].join(
        parsed.where("kind = 'cancel'").select("request_id", "requested_at", "received_at"), "request_id"), "cancels")

    # requests for a seat, up to the rules that don't depend on other requests for seats
    of_kind = lambda kind: with_refusals(with_prices(parsed.where(F.col("kind") == kind), services), spans, blocks, "booking_date", "booking_time_min", policy)
    staff = it.with_admin_flag(of_kind("staff_booking"), customers, F.col("access_token"))
    own = it.with_token_customer(of_kind("customer_booking"), customers)
    seats = materialize(staff.withColumn("refusal", first_failure(it.booking_rules(policy, it.staff_rules(policy), False), F.lit(None).cast("string"))).unionByName(
        own.withColumn("refusal", first_failure(it.booking_rules(policy, it.customer_rules(), True), F.lit(None).cast("string"))), allowMissingColumns=True)
        .withColumnRenamed("booking_time_min", "slot_min").select(
            "request_id", "site_id", "kind", "requested_at", "received_at", "booking_date", "slot_min", "refusal", "token_customer", "service",
            F.col("list_price").alias("price"), "notes", "phone", "first_name", "last_name"), "seats")
    moves = materialize(decide_moves(parsed, customers, bookings, cancels, spans, blocks, policy), "moves")

    stored = bookings.select("booking_id", "booking_date", F.col("slot_min").alias("own_slot"))
    day_columns = ["request_id", "site_id", "requested_at", "booking_id", "booking_date", "own_slot"]
    changes = moves.where("outcome IS NULL").select(*day_columns, "slot_min", "refusal").unionByName(
        cancels.where("changed").join(stored, "booking_id").select(day_columns), allowMissingColumns=True)
    found = materialize(hand_out_seats(seats.where("refusal IS NULL").select("request_id", "site_id", "requested_at", "booking_date", "slot_min"),
                                       changes, bookings, policy), "seats-taken")

    seats = materialize(seats.join(found.select("request_id", "outcome"), "request_id", "left").withColumn("outcome", F.coalesce("refusal", "outcome")), "seats")
    accepted = seats.where("outcome = 'accepted'")
    checked = materialize(validate_registrations(parsed, policy), "registrations")
    owners, signed, people = merge_people(customers, accepted.where("kind = 'staff_booking'"), checked.where("verdict = 'ok'"), admin_grants, policy)
    new = materialize(accepted.join(owners, "request_id", "left").select(
        stable_uuid("booking", F.col("request_id")).alias("booking_id"), "site_id", F.coalesce("customer_id", "token_customer").alias("customer_id"),
        "service", "price", "booking_date", "slot_min", F.lit("confirmed").alias("status"),
        F.when(F.col("kind") == "staff_booking", "salon").otherwise("customer").alias("booking_source"),
        F.when(F.col("kind") == "staff_booking", blank_to_null(F.col("notes"))).alias("notes"), F.col("requested_at").alias("created_at"), "received_at"), "bookings")

    happened = materialize(found.where("outcome IN ('moved', 'cancelled')").join(
        changes.select("request_id", "booking_id", "requested_at", "slot_min"), "request_id"), "changes")
    last = happened.groupBy("booking_id").agg(F.max_by("slot_min", F.when(F.col("outcome") == "moved", when())).alias("__slot"),
                                              F.max(F.col("outcome") == "cancelled").alias("__cancelled"))
    kept = bookings.join(last, "booking_id", "left").withColumns({
        "slot_min": F.coalesce("__slot", "slot_min"), "status": F.when(F.col("__cancelled"), "cancelled").otherwise(F.col("status"))})
    updates = happened.join(parsed.select("request_id", "received_at"), "request_id").join(
        bookings.select("booking_id", "site_id", "customer_id", "price", "booking_date"), "booking_id").select(
        "request_id", "booking_id", "site_id", "requested_at", "received_at", "customer_id", "price", F.col("booking_date").alias("old_date"), "old_slot_min",
        F.lit("confirmed").alias("old_status"), F.col("booking_date").alias("new_date"), F.coalesce("slot_min", "old_slot_min").alias("new_slot_min"),
        F.when(F.col("outcome") == "moved", "confirmed").otherwise("cancelled").alias("new_status"))
    logged = it.insert_changes(new.drop("received_at"), new.select("booking_id", "received_at")).unionByName(
        it.number_updates(it.update_rows(updates), booking_changes).drop("request_id"))

    outcomes = [
        (None, seats), ("reschedule", moves.join(found.select("request_id", F.col("outcome").alias("__o")), "request_id", "left")
                        .withColumn("outcome", F.coalesce("outcome", "__o"))),
        ("cancel", cancels), (None, decided), ("broadcast", broadcasts["outcomes"]),
        ("registration", checked.join(signed, "request_id", "left").withColumn("outcome", F.coalesce("outcome", "verdict")))]
    rows = None
    for kind, part in outcomes:
        part = part.select("request_id", "site_id", F.lit(kind).alias("kind") if kind else F.col("kind"), "outcome")
        rows = part if rows is None else rows.unionByName(part)
    return {"outcomes": rows, "customers": people, "bookings": kept.select(bookings.columns).unionByName(new.select(bookings.columns)),
            "closures": closing["closures"], "time_blocks": closing["time_blocks"], "changes": logged.select(booking_changes.columns), "broadcasts": broadcasts["jobs"]}


def decide_moves(parsed: DataFrame, customers: DataFrame, bookings: DataFrame, cancels: DataFrame, closures: DataFrame, blocks: DataFrame,
                 policy: Policy) -> DataFrame:
    """Move requests with their booking's day and slot.  ``outcome`` is set if no seat
    was looked for; ``refusal`` holds what forbids the new slot, unless it is the current one."""
    stored = bookings.select("booking_id", "site_id", "customer_id", "status", F.col("booking_date").alias("day"), F.col("slot_min").alias("own_slot"))
    owners = customers.select("customer_id", F.col("access_token").alias("owner_token"))
    ended = cancels.where("changed").select("booking_id", when().alias("ended"))
    req = parsed.where("kind = 'reschedule'").select("request_id", "site_id", "requested_at", "parse_status", "bad_fields", "access_token", "booking_id", "new_time_min") \
        .join(stored, ["booking_id", "site_id"], "left").join(owners, "customer_id", "left").join(ended, "booking_id", "left")
    req = with_refusals(req, closures, blocks, "day", "new_time_min", policy)
    outcome = first_failure([
        ("malformed", malformed()),
        ("not_found", F.col("status").isNull()),
        ("not_owner", ~F.coalesce(F.col("access_token") == F.col("owner_token"), F.lit(False))),
        ("not_confirmed", (F.col("status") != "confirmed") | (when() > F.col("ended"))),
        ("missing_field", absent("new_time_min", "p_new_time")),
        ("bad_time", bad_time(F.col("new_time_min"), "p_new_time", policy)),
    ], F.lit(None).cast("string"))
    refusal = first_failure([("closed_weekday", closed_weekday(F.col("day"), policy)), ("closure", F.col("closed")), ("blocked", F.col("blocked"))],
                            F.lit(None).cast("string"))
    return req.select("request_id", "site_id", "requested_at", "booking_id", F.col("day").alias("booking_date"), "own_slot",
                      F.col("new_time_min").alias("slot_min"), outcome.alias("outcome"), refusal.alias("refusal"))
