"""Admission of request batches: bookings, moves, cancellations,
registrations, closures, blocks and broadcasts.

Every intake returns one outcome per distinct request: the first failing
rule, or the success outcome.  Rules that only need the request and the
snapshot are evaluated row-wise after equi-joins to compact lookup tables.
Order-dependent rules take care never to pile a hot key into one task:

* capacity keeps only the first ``seats`` passing requests of each slot,
  a per-slot top-k that Spark limits before the shuffle;
* "first request wins" rules use a min aggregate per key and a join back,
  both of which aggregate map-side and split skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.clock import local_date
from slotwise.functions.ids import placeholder_phone, stable_uuid
from slotwise.functions.text import blank_to_null, digits_only, title_case, trim_white
from slotwise.operators.availability import confirmed
from slotwise.operators.folds import fold_days
from slotwise.operators.grid import closure_days, covered_days, hidden_grid_slots, on_grid, slot_starts
from slotwise.operators.validation import (
    absent,
    bad_phone,
    bad_time,
    broadcast_fields,
    broadcast_verdict,
    closed_weekday,
    first_failure,
    malformed,
    short_name,
    validate_registrations,
    with_prices,
)
from slotwise.operators.sequence import rank_within
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.session import materialize

ORDER = ["requested_at", "request_id"]


def _no_failure() -> Column:
    return F.lit(None).cast("string")
OUTCOME_COLUMNS = ["request_id", "site_id", "outcome", "booking_id", "customer_id", "booking_date", "slot_min",
                   "service", "price"]


# ----------------------------------------------------------------- lookups

def with_admin_flag(df: DataFrame, customers: DataFrame, token: Column) -> DataFrame:
    """``is_admin_token``: the token belongs to an admin of the row's site."""
    admins = customers.where(F.col("is_admin")).select(
        F.col("site_id").alias("__a_site"), F.col("access_token").alias("__a_tok")
    ).distinct()
    joined = df.withColumn("__tok", token).join(
        admins, (F.col("site_id") == F.col("__a_site")) & (F.col("__tok") == F.col("__a_tok")), "left"
    )
    return joined.withColumn("is_admin_token", F.col("__a_tok").isNotNull()).drop("__a_site", "__a_tok", "__tok")


def with_token_customer(df: DataFrame, customers: DataFrame) -> DataFrame:
    """``token_customer``: the customer of the site holding the token."""
    owners = customers.groupBy(F.col("site_id").alias("__t_site"), F.col("access_token").alias("__t_tok")) \
        .agg(F.min("customer_id").alias("token_customer"))
    return df.join(owners, (F.col("site_id") == F.col("__t_site")) & (F.col("access_token") == F.col("__t_tok")),
                   "left").drop("__t_site", "__t_tok")


def slot_facts(bookings: DataFrame | None, closures: DataFrame, time_blocks: DataFrame,
               policy: Policy = DEFAULT_POLICY, asked: DataFrame | None = None) -> DataFrame:
    """Per site, date and grid slot: confirmed bookings already there
    (``existing``), and whether a closure covers the day or a block the slot.
    One union and one aggregation give all three facts a single join key.

    With ``asked``, rows with a ``site_id`` and ``booking_date``, bookings and
    closures count on those site-days only: a batch of requests then neither
    counts the whole history nor spreads closures over all their days."""
    key = ["site_id", "booking_date", "slot_min"]

    def tag(df, occ, closed, blocked):
        return df.select(*key, F.lit(occ).alias("occ"), F.lit(closed).cast("byte").alias("closed"),
                         F.lit(blocked).cast("byte").alias("blocked"))

    closed_days = (closure_days(closures).withColumnRenamed("day", "booking_date") if asked is None
                   else covered_days(asked, closures))
    clo = closed_days.select("site_id", "booking_date").distinct().withColumn("slot_min", F.explode(slot_starts(policy)))
    blk = hidden_grid_slots(time_blocks, policy).withColumnRenamed("block_date", "booking_date")
    rows = tag(clo, 0, 1, 0).unionByName(tag(blk, 0, 0, 1))
    if bookings is not None:
        occ = confirmed(bookings).where(on_grid(F.col("slot_min"), policy)).select(*key)
        if asked is not None:
            occ = occ.join(asked.select("site_id", "booking_date").distinct(), ["site_id", "booking_date"], "left_semi")
        rows = rows.unionByName(tag(occ, 1, 0, 0))
    return (
        rows.groupBy(*key)
        .agg(F.sum("occ").cast("bigint").alias("existing"), (F.max("closed") > 0).alias("closed"),
             (F.max("blocked") > 0).alias("blocked"))
    )


def with_slot_facts(df: DataFrame, facts: DataFrame, date_col: str, minute_col: str) -> DataFrame:
    f = facts.select(F.col("site_id").alias("__f_site"), F.col("booking_date").alias("__f_date"),
                     F.col("slot_min").alias("__f_slot"), "existing", "closed", "blocked")
    cond = ((F.col("site_id") == F.col("__f_site")) & (F.col(date_col) == F.col("__f_date"))
            & (F.col(minute_col) == F.col("__f_slot")))
    return df.join(f, cond, "left").drop("__f_site", "__f_date", "__f_slot") \
        .withColumn("existing", F.coalesce("existing", F.lit(0).cast("bigint")))


def first_per_key(df: DataFrame, keys: list[str], flag: str = "is_first") -> DataFrame:
    """Flag the earliest row (by requested_at, request_id) of each key.
    A min aggregate per key (partial, map-side) joined back on the key."""
    firsts = df.groupBy(*keys).agg(F.min(F.struct(*ORDER)).alias("__first"))
    return df.join(firsts, keys, "left").withColumn(
        flag, F.struct(*ORDER) == F.col("__first")
    ).drop("__first")


def admit_top_k(passing: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Request ids accepted by capacity: the first ``seats`` passing requests
    of each slot, kept while existing + rank stays within the seats.  The
    rank filter is a literal top-k, so Spark limits each slot before the
    shuffle and a hot slot never gathers in one task."""
    seats = policy.seats_per_slot
    w = Window.partitionBy("site_id", "booking_date", "slot_min").orderBy(*ORDER)
    top = passing.select("request_id", "site_id", "booking_date", "slot_min", "existing", "requested_at") \
        .withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= seats)
    return top.where(F.col("existing") + F.col("__rank") <= seats).select("request_id", F.lit(True).alias("__accepted"))


def _decide_bookings(req: DataFrame, pre: Column, policy: Policy) -> DataFrame:
    """Apply the ordered pre-capacity rules, then capacity."""
    decided = req.withColumn("__pre", pre)
    passing = decided.where(F.col("__pre").isNull()).withColumn("slot_min", F.col("booking_time_min"))
    accepted = admit_top_k(passing, policy)
    return decided.join(accepted, "request_id", "left").withColumn(
        "outcome",
        F.coalesce(F.col("__pre"), F.when(F.col("__accepted"), F.lit("accepted")).otherwise(F.lit("slot_full"))),
    ).drop("__pre", "__accepted")


def booking_rules(policy: Policy, prefix: list[tuple[str, Column]], customer: bool) -> list[tuple[str, Column]]:
    day, minute = F.col("booking_date"), F.col("booking_time_min")
    missing = ("missing_field", day.isNull() | absent("booking_time_min", "p_booking_time"))
    service = ("bad_service", F.col("list_price").isNull())
    middle = [missing, ("past_date", day < local_date(F.col("requested_at"), policy.zone)), service] if customer \
        else [service, missing]
    return prefix + middle + [
        ("closed_weekday", closed_weekday(day, policy)),
        ("bad_time", bad_time(minute, "p_booking_time", policy)),
        ("closure", F.col("closed")),
        ("blocked", F.col("blocked")),
    ]


def staff_rules(policy: Policy = DEFAULT_POLICY) -> list[tuple[str, Column]]:
    """What is checked first in bookings that staff enter."""
    return [
        ("malformed", malformed()),
        ("unauthorized", ~F.col("is_admin_token")),
        ("bad_first_name", short_name(F.col("first_name"), policy)),
        ("bad_last_name", short_name(F.col("last_name"), policy)),
        ("bad_phone", bad_phone(F.col("phone"), policy, allow_empty=True)),
    ]


def customer_rules() -> list[tuple[str, Column]]:
    """What is checked first in bookings that customers make."""
    return [("malformed", malformed()), ("unknown_customer", F.col("token_customer").isNull())]


def number_updates(updates: DataFrame, booking_changes: DataFrame) -> DataFrame:
    """Give change-log UPDATE rows their change_seq: after the booking's
    last logged change, in request order.  ``request_id`` stays beside the log's columns."""
    last = booking_changes.groupBy("booking_id").agg(F.max("change_seq").alias("__last"))
    w = Window.partitionBy("booking_id").orderBy("changed_at", "request_id")
    return updates.join(last, "booking_id", "left").withColumn(
        "change_seq", (F.coalesce("__last", F.lit(0)) + F.row_number().over(w)).cast("bigint")
    ).drop("__last")


def update_rows(df: DataFrame) -> DataFrame:
    """Shape move or cancellation rows as change-log UPDATE rows (before
    numbering).  Expects request_id, booking_id, site_id, customer_id, price,
    requested_at, received_at and old_/new_ date, slot and status."""
    return df.select(
        "request_id", "booking_id", "site_id", F.col("requested_at").alias("changed_at"),
        F.coalesce("received_at", "requested_at").alias("received_at"), F.lit("UPDATE").alias("op"),
        "customer_id", "price", "old_date", "old_slot_min", "old_status", "new_date", "new_slot_min", "new_status",
    )


# ----------------------------------------------------------- staff bookings

def staff_booking_decisions(parsed: DataFrame, customers: DataFrame, facts: DataFrame, services: DataFrame,
                            policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Staff booking requests with their outcome (before customer merge)."""
    req = parsed.where(F.col("kind") == "staff_booking")
    req = with_admin_flag(req, customers, F.col("access_token"))
    req = with_prices(req, services)
    req = with_slot_facts(req, facts, "booking_date", "booking_time_min")
    rules = booking_rules(policy, staff_rules(policy), customer=False)
    return _decide_bookings(req, first_failure(rules, _no_failure()), policy)


def capacity_candidates(parsed: DataFrame, customers: DataFrame, facts: DataFrame, services: DataFrame,
                        policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Staff requests that pass every rule before capacity, with the
    existing count, their full arrival rank in the slot and the verdict."""
    req = parsed.where(F.col("kind") == "staff_booking")
    req = with_admin_flag(req, customers, F.col("access_token"))
    req = with_prices(req, services)
    req = with_slot_facts(req, facts, "booking_date", "booking_time_min")
    rules = booking_rules(policy, staff_rules(policy), customer=False)
    passing = req.where(first_failure(rules, _no_failure()).isNull()).withColumnRenamed("booking_time_min", "slot_min")
    ranked = rank_within(passing, ["site_id", "booking_date", "slot_min"], ORDER, "rank")
    return ranked.select(
        "request_id", "site_id", "booking_date", "slot_min", "existing", "rank",
        F.when(F.col("existing") + F.col("rank") <= policy.seats_per_slot, "accepted").otherwise("slot_full").alias("verdict"),
    )


def upsert_walk_ins(customers: DataFrame, accepted: DataFrame, policy: Policy = DEFAULT_POLICY) -> tuple[DataFrame, DataFrame]:
    """Merge the people of accepted staff bookings into the customers by phone.

    Returns (one row per accepted request, new customers snapshot).  No
    phone: always a new customer with a placeholder phone.  Known phone
    (smallest customer_id of the site): updated.  New phone: the first
    request inserts, later ones update.  Names are those of the last request
    applied to the customer."""
    acc = accepted.select(
        "request_id", "site_id", "requested_at",
        digits_only(F.col("phone")).alias("digits"),
        title_case(F.trim("first_name")).alias("fn"),
        title_case(F.trim("last_name")).alias("ln"),
    )
    no_phone = acc.where(F.col("digits") == "").select(
        "request_id", "site_id", "requested_at",
        stable_uuid("customer", F.col("request_id")).alias("customer_id"),
        F.lit("inserted_no_phone").alias("action"),
        placeholder_phone(policy.placeholder_prefix, F.col("request_id")).alias("phone"),
        F.col("fn").alias("first_name"), F.col("ln").alias("last_name"),
    )
    phoned = acc.where(F.col("digits") != "")
    known = customers.where(F.col("phone").isNotNull()).groupBy(
        "site_id", F.col("phone").alias("digits")).agg(F.min("customer_id").alias("known_id"))
    groups = phoned.groupBy("site_id", "digits").agg(
        F.min(F.struct(*ORDER)).alias("first"),
        F.max_by(F.struct("fn", "ln"), F.struct(*ORDER)).alias("last"),
    ).join(known, ["site_id", "digits"], "left")
    with_phone = phoned.join(groups, ["site_id", "digits"], "inner").select(
        "request_id", "site_id", "requested_at",
        F.coalesce("known_id", stable_uuid("customer", F.col("first.request_id"))).alias("customer_id"),
        F.when(F.col("known_id").isNotNull(), "updated")
        .when(F.col("request_id") == F.col("first.request_id"), "inserted").otherwise("updated").alias("action"),
        F.col("digits").alias("phone"),
        F.col("last.fn").alias("first_name"), F.col("last.ln").alias("last_name"),
    )
    merged = no_phone.unionByName(with_phone)

    updates = groups.where(F.col("known_id").isNotNull()).select(
        F.col("known_id").alias("customer_id"), F.col("last.fn").alias("__fn"), F.col("last.ln").alias("__ln"))
    kept = customers.join(updates, "customer_id", "left").withColumn(
        "first_name", F.coalesce("__fn", "first_name")).withColumn("last_name", F.coalesce("__ln", "last_name")) \
        .drop("__fn", "__ln")
    inserted = merged.where(F.col("action") != "updated").select(
        "customer_id", "site_id", stable_uuid("token", F.col("customer_id")).alias("access_token"),
        "first_name", "last_name", "phone", F.lit(False).alias("has_pin"), F.lit(False).alias("is_admin"),
        F.col("requested_at").alias("created_at"),
    )
    snapshot = kept.unionByName(inserted.select(*customers.columns))
    return merged.drop("requested_at"), snapshot


def staff_booking_intake(parsed: DataFrame, customers: DataFrame, bookings: DataFrame, closures: DataFrame,
                         time_blocks: DataFrame, services: DataFrame, policy: Policy = DEFAULT_POLICY,
                         facts: DataFrame | None = None) -> dict[str, DataFrame]:
    """Admit staff booking requests.  Returns ``outcomes`` (one per request),
    ``customers`` and ``bookings`` (new snapshots) and ``changes`` (INSERT
    rows of the accepted bookings).  Rejected requests change no table.
    ``facts`` (from ``slot_facts``) may be passed when several intakes share it."""
    facts = facts if facts is not None else slot_facts(bookings, closures, time_blocks, policy, parsed)
    decided = materialize(staff_booking_decisions(parsed, customers, facts, services, policy))
    accepted = decided.where(F.col("outcome") == "accepted")
    merged, new_customers = upsert_walk_ins(customers, accepted, policy)
    ids = merged.select("request_id", F.col("customer_id").alias("__cust"))
    outcomes = decided.join(ids, "request_id", "left").select(
        "request_id", "site_id", "outcome",
        F.when(F.col("outcome") == "accepted", stable_uuid("booking", F.col("request_id"))).alias("booking_id"),
        F.when(F.col("outcome") == "accepted", F.col("__cust")).alias("customer_id"),
        "booking_date", F.col("booking_time_min").alias("slot_min"), "service",
        F.when(F.col("outcome") == "accepted", F.col("list_price")).alias("price"),
        "requested_at", "received_at", "notes",
    )
    new_rows = _accepted_bookings(outcomes, "salon", F.col("notes"))
    return {
        "outcomes": outcomes.select(*OUTCOME_COLUMNS),
        "customers": new_customers,
        "bookings": bookings.unionByName(new_rows.select(*bookings.columns)),
        "changes": insert_changes(new_rows, outcomes),
        "merged_customers": merged,
    }


def _accepted_bookings(outcomes: DataFrame, source: str, notes: Column) -> DataFrame:
    acc = outcomes.where(F.col("outcome") == "accepted")
    return acc.select(
        "booking_id", "site_id", "customer_id", "service", "price", "booking_date", "slot_min",
        F.lit("confirmed").alias("status"), F.lit(source).alias("booking_source"),
        blank_to_null(notes).alias("notes") if source == "salon" else F.lit(None).cast("string").alias("notes"),
        F.col("requested_at").alias("created_at"),
    )


def insert_changes(new_rows: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Change-log INSERT rows (change_seq 0) of newly accepted bookings."""
    arrival = outcomes.select("booking_id", "received_at")
    return new_rows.join(arrival, "booking_id", "left").select(
        "booking_id", "site_id", F.lit(0).cast("bigint").alias("change_seq"),
        F.col("created_at").alias("changed_at"), F.coalesce("received_at", "created_at").alias("received_at"),
        F.lit("INSERT").alias("op"), "customer_id", "price",
        F.lit(None).cast("date").alias("old_date"), F.lit(None).cast("int").alias("old_slot_min"),
        F.lit(None).cast("string").alias("old_status"),
        F.col("booking_date").alias("new_date"), F.col("slot_min").alias("new_slot_min"),
        F.col("status").alias("new_status"),
    )


# -------------------------------------------------------- customer bookings

def customer_booking_intake(parsed: DataFrame, customers: DataFrame, bookings: DataFrame, closures: DataFrame,
                            time_blocks: DataFrame, services: DataFrame,
                            policy: Policy = DEFAULT_POLICY, facts: DataFrame | None = None) -> dict[str, DataFrame]:
    """Admit self-service bookings of customers identified by their token:
    unknown_customer and past_date, then the staff rules from the service
    check on, with the capacity rank taken within this batch."""
    facts = facts if facts is not None else slot_facts(bookings, closures, time_blocks, policy, parsed)
    req = parsed.where(F.col("kind") == "customer_booking")
    req = with_token_customer(req, customers)
    req = with_prices(req, services)
    req = with_slot_facts(req, facts, "booking_date", "booking_time_min")
    rules = booking_rules(policy, customer_rules(), customer=True)
    decided = _decide_bookings(req, first_failure(rules, _no_failure()), policy)
    known = ~F.col("outcome").isin("malformed", "unknown_customer")
    outcomes = decided.select(
        "request_id", "site_id", "outcome",
        F.when(F.col("outcome") == "accepted", stable_uuid("booking", F.col("request_id"))).alias("booking_id"),
        F.when(known, F.col("token_customer")).alias("customer_id"),
        "booking_date", F.col("booking_time_min").alias("slot_min"), "service",
        F.when(F.col("outcome") == "accepted", F.col("list_price")).alias("price"),
        "requested_at", "received_at",
    )
    new_rows = _accepted_bookings(outcomes, "customer", F.lit(None))
    return {
        "outcomes": outcomes.select(*OUTCOME_COLUMNS),
        "bookings": bookings.unionByName(new_rows.select(*bookings.columns)),
        "changes": insert_changes(new_rows, outcomes),
    }


# ------------------------------------------------------------ cancellations

def cancellation_intake(parsed: DataFrame, customers: DataFrame, bookings: DataFrame,
                        policy: Policy = DEFAULT_POLICY) -> dict[str, DataFrame]:
    """Staff cancellations: the first request on a confirmed booking cancels
    it; repeats and already cancelled bookings are 'unchanged'."""
    req = parsed.where(F.col("kind") == "cancel")
    req = with_admin_flag(req, customers, F.col("access_token"))
    bk = bookings.select(F.col("booking_id").alias("__bid"), F.col("site_id").alias("__bsite"),
                         F.col("status").alias("b_status"))
    req = req.join(bk, (F.col("booking_id") == F.col("__bid")) & (F.col("site_id") == F.col("__bsite")), "left") \
        .drop("__bid", "__bsite")
    pre = first_failure([
        ("malformed", malformed()),
        ("unauthorized", ~F.col("is_admin_token")),
        ("not_found", F.col("b_status").isNull()),
    ], _no_failure())
    decided = req.withColumn("__pre", pre)
    eligible = first_per_key(decided.where(F.col("__pre").isNull()), ["booking_id"]) \
        .select("request_id", "is_first")
    outcome = F.coalesce(
        F.col("__pre"),
        F.when(F.col("is_first") & (F.col("b_status") == "confirmed"), F.lit("cancelled")).otherwise(F.lit("unchanged")),
    )
    out = decided.join(eligible, "request_id", "left").withColumn("outcome", outcome)
    outcomes = (out.select("request_id", "site_id", "booking_id", "outcome",
                          (F.col("outcome") == "cancelled").alias("changed"), "requested_at", "received_at"))
    done = outcomes.where(F.col("changed"))
    new_bookings = bookings.join(done.select("booking_id", F.lit(True).alias("__c")), "booking_id", "left") \
        .withColumn("status", F.when(F.col("__c"), F.lit("cancelled")).otherwise(F.col("status"))).drop("__c") \
        .select(*bookings.columns)
    changes = update_rows(done.join(bookings, ["booking_id", "site_id"], "inner").select(
        "request_id", "booking_id", "site_id", "requested_at", "received_at", "customer_id", "price",
        F.col("booking_date").alias("old_date"), F.col("slot_min").alias("old_slot_min"),
        F.lit("confirmed").alias("old_status"), F.col("booking_date").alias("new_date"),
        F.col("slot_min").alias("new_slot_min"), F.lit("cancelled").alias("new_status")))
    return {"outcomes": outcomes.drop("requested_at", "received_at"), "bookings": new_bookings,
            "updates": changes}


# ------------------------------------------------------------- reschedules

def reschedule_intake(parsed: DataFrame, customers: DataFrame, bookings: DataFrame, closures: DataFrame,
                      time_blocks: DataFrame, policy: Policy = DEFAULT_POLICY) -> dict[str, DataFrame]:
    """Customers move their own confirmed booking within its day, subject to
    ownership, the half-hour grid, closed weekdays, closures, blocks and the
    seats left once earlier moves are applied.

    Only requests that pass the fixed rules are applied in order, day by day."""
    req = parsed.where(F.col("kind") == "reschedule")
    bk = bookings.select(F.col("booking_id").alias("__bid"), F.col("site_id").alias("__bsite"),
                         F.col("customer_id").alias("b_customer"), F.col("status").alias("b_status"),
                         F.col("booking_date").alias("b_date"), F.col("slot_min").alias("b_slot"))
    owners = customers.select(F.col("customer_id").alias("b_customer"), F.col("access_token").alias("owner_token"))
    req = req.join(bk, (F.col("booking_id") == F.col("__bid")) & (F.col("site_id") == F.col("__bsite")), "left") \
        .drop("__bid", "__bsite").join(owners, "b_customer", "left")
    facts = slot_facts(None, closures, time_blocks, policy, req.select("site_id", F.col("b_date").alias("booking_date")))
    req = with_slot_facts(req, facts, "b_date", "new_time_min")
    found = F.col("b_status").isNotNull()
    static_pre = first_failure([
        ("malformed", malformed()),
        ("not_found", ~found),
        ("not_owner", F.col("owner_token").isNull() | F.col("access_token").isNull()
         | (F.col("access_token") != F.col("owner_token"))),
        ("not_confirmed", F.col("b_status") != "confirmed"),
        ("missing_field", absent("new_time_min", "p_new_time")),
        ("bad_time", bad_time(F.col("new_time_min"), "p_new_time", policy)),
    ], _no_failure())
    static_post = first_failure([
        ("closed_weekday", closed_weekday(F.col("b_date"), policy)),
        ("closure", F.col("closed")),
        ("blocked", F.col("blocked")),
    ], _no_failure())
    req = req.withColumn("static_pre", static_pre).withColumn("static_post", static_post)
    unfound = req.where(~found).select(
        "request_id", "site_id", "booking_id", F.coalesce("static_pre", F.lit("not_found")).alias("outcome"),
        F.lit(None).cast("int").alias("old_slot_min"), F.col("new_time_min").alias("new_slot_min"), "requested_at")
    located = materialize(req.where(found).select("request_id", "site_id", "booking_id", "requested_at", F.col("b_date").alias("booking_date"),
                                                  F.col("b_slot").alias("own_slot"), F.col("new_time_min").alias("slot_min"), "static_pre",
                                                  F.col("static_post").alias("refusal")), "moves")
    folded = fold_days(located.where("static_pre IS NULL").drop("static_pre"), bookings, policy).select("request_id", "outcome")
    before = Window.partitionBy("booking_id").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
    moved_to = F.last(F.when(F.col("outcome") == "moved", F.col("slot_min")), ignorenulls=True).over(before)
    outcomes = located.join(folded, "request_id", "left").withColumn("outcome", F.coalesce("static_pre", "outcome")).select(
        "request_id", "site_id", "booking_id", "outcome", F.coalesce(moved_to, "own_slot").alias("old_slot_min"), F.col("slot_min").alias("new_slot_min"),
        "requested_at")
    outcomes = materialize(outcomes.unionByName(unfound), "moves")
    moves = outcomes.where(F.col("outcome") == "moved")
    last_move = moves.groupBy("booking_id").agg(F.max_by("new_slot_min", F.struct(*ORDER)).alias("__slot"))
    new_bookings = bookings.join(last_move, "booking_id", "left").withColumn(
        "slot_min", F.coalesce("__slot", "slot_min")).drop("__slot").select(*bookings.columns)
    arrivals = req.select("request_id", "received_at")
    updates = update_rows(
        moves.join(arrivals, "request_id", "left")
        .join(bookings.select("booking_id", "customer_id", "price", "booking_date"), "booking_id", "inner")
        .select("request_id", "booking_id", "site_id", "requested_at", "received_at", "customer_id", "price",
                F.col("booking_date").alias("old_date"), "old_slot_min", F.lit("confirmed").alias("old_status"),
                F.col("booking_date").alias("new_date"), "new_slot_min", F.lit("confirmed").alias("new_status")))
    return {"outcomes": outcomes.drop("requested_at"), "bookings": new_bookings, "updates": updates}


# ------------------------------------------------------------ registrations

def registration_intake(parsed: DataFrame, customers: DataFrame, admin_grants: DataFrame,
                        policy: Policy = DEFAULT_POLICY) -> dict[str, DataFrame]:
    """Register customers with a PIN by phone per site: new phones insert,
    staff-entered customers without a PIN are claimed, registered phones are
    refused.  The first valid request of a site and phone decides."""
    checked = validate_registrations(parsed, policy)
    valid = first_per_key(checked.where(F.col("verdict") == "ok"), ["site_id", "phone_digits"])
    known = customers.where(F.col("phone").isNotNull()).groupBy(
        "site_id", F.col("phone").alias("phone_digits")).agg(F.min(F.struct("customer_id", "has_pin", "is_admin")).alias("k"))
    firsts = valid.where(F.col("is_first")).select("site_id", "phone_digits", F.col("request_id").alias("first_id"))
    grants = admin_grants.select("site_id", digits_only(F.col("phone")).alias("phone_digits")).distinct() \
        .withColumn("granted", F.lit(True))
    v = valid.join(known, ["site_id", "phone_digits"], "left").join(firsts, ["site_id", "phone_digits"], "left") \
        .join(grants, ["site_id", "phone_digits"], "left")
    outcome = (F.when(~F.col("is_first"), "already_registered").when(F.col("k").isNull(), "registered")
               .when(~F.col("k.has_pin"), "claimed").otherwise("already_registered"))
    v = v.withColumn("outcome", outcome).select(
        "request_id", "site_id", "outcome", "phone_digits",
        F.coalesce(F.col("k.customer_id"), stable_uuid("customer", F.col("first_id"))).alias("customer_id"),
        F.when(F.col("outcome") == "registered", F.coalesce("granted", F.lit(False)))
        .when(F.col("outcome") == "claimed", F.col("k.is_admin")).otherwise(F.lit(False)).alias("is_admin"),
        "first_clean", "last_clean", "requested_at",
    )
    rejected = checked.where(F.col("verdict") != "ok").select(
        "request_id", "site_id", F.col("verdict").alias("outcome"), "phone_digits",
        F.lit(None).cast("string").alias("customer_id"), F.lit(False).alias("is_admin"),
        "first_clean", "last_clean", "requested_at")
    outcomes = v.unionByName(rejected)
    claims = outcomes.where(F.col("outcome") == "claimed").select(
        "customer_id", F.col("first_clean").alias("__fn"), F.col("last_clean").alias("__ln"))
    kept = customers.join(claims, "customer_id", "left").select(
        "customer_id", "site_id", "access_token",
        F.coalesce("__fn", "first_name").alias("first_name"), F.coalesce("__ln", "last_name").alias("last_name"),
        "phone", (F.col("has_pin") | F.col("__fn").isNotNull()).alias("has_pin"), "is_admin", "created_at")
    added = outcomes.where(F.col("outcome") == "registered").select(
        "customer_id", "site_id", stable_uuid("token", F.col("customer_id")).alias("access_token"),
        F.col("first_clean").alias("first_name"), F.col("last_clean").alias("last_name"),
        F.col("phone_digits").alias("phone"), F.lit(True).alias("has_pin"), "is_admin",
        F.col("requested_at").alias("created_at"))
    return {
        "outcomes": outcomes.select("request_id", "site_id", "outcome", "phone_digits", "customer_id", "is_admin"),
        "customers": kept.unionByName(added),
    }


# ------------------------------------------------------ closures and blocks

def unavailability_decisions(parsed: DataFrame, customers: DataFrame, closures: DataFrame,
                             time_blocks: DataFrame) -> DataFrame:
    """Closure, time-block and removal requests with their outcome."""
    req = parsed.where(F.col("kind").isin("closure", "time_block", "removal"))
    req = with_admin_flag(req, customers, F.col("access_token"))
    kind = F.col("kind")
    end = F.coalesce(F.col("end_date"), F.col("start_date"))
    missing = (
        ((kind == "closure") & F.col("start_date").isNull())
        | ((kind == "time_block") & (F.col("block_date").isNull() | F.col("start_time_min").isNull()
                                     | F.col("end_time_min").isNull()))
        | ((kind == "removal") & (F.col("item_id").isNull()
                                  | ~F.coalesce(F.col("item_type").isin("closure", "block"), F.lit(False))))
    )
    bad_range = (((kind == "closure") & (end < F.col("start_date")))
                 | ((kind == "time_block") & (F.col("end_time_min") <= F.col("start_time_min"))))
    pre = first_failure([
        ("malformed", malformed()),
        ("unauthorized", ~F.col("is_admin_token")),
        ("missing_field", missing),
        ("bad_range", bad_range),
    ], _no_failure())
    decided = req.withColumn("__pre", pre)
    items = closures.select("site_id", F.lit("closure").alias("item_type"), F.col("closure_id").alias("item_id")) \
        .unionByName(time_blocks.select("site_id", F.lit("block").alias("item_type"), F.col("block_id").alias("item_id"))) \
        .withColumn("exists", F.lit(True))
    removals = decided.where((kind == "removal") & F.col("__pre").isNull()) \
        .join(items, ["site_id", "item_type", "item_id"], "inner")
    removed = first_per_key(removals, ["site_id", "item_type", "item_id"]).where(F.col("is_first")) \
        .select("request_id", F.lit(True).alias("__removed"))
    decided = decided.join(removed, "request_id", "left")
    outcome = F.coalesce(
        F.col("__pre"),
        F.when(kind != "removal", F.lit("added")).when(F.col("__removed"), F.lit("removed")).otherwise(F.lit("not_found")),
    )
    new_id = F.when(kind == "closure", stable_uuid("closure", F.col("request_id"))) \
        .otherwise(stable_uuid("block", F.col("request_id")))
    return decided.withColumn("outcome", outcome).withColumn(
        "new_item_id",
        F.when(F.col("outcome") == "added", new_id).when(F.col("outcome") == "removed", F.col("item_id")),
    ).withColumn("end_or_start", end).drop("__pre", "__removed")


def unavailability_intake(parsed: DataFrame, customers: DataFrame, closures: DataFrame,
                          time_blocks: DataFrame) -> dict[str, DataFrame]:
    """Apply closure, block and removal requests; existing bookings are left alone."""
    return apply_unavailability(unavailability_decisions(parsed, customers, closures, time_blocks), closures, time_blocks)


def apply_unavailability(d: DataFrame, closures: DataFrame, time_blocks: DataFrame) -> dict[str, DataFrame]:
    """The closures and blocks after ``unavailability_decisions``."""
    added_c = d.where((F.col("kind") == "closure") & (F.col("outcome") == "added")).select(
        F.col("new_item_id").alias("closure_id"), "site_id", "start_date", F.col("end_or_start").alias("end_date"),
        blank_to_null(F.col("reason")).alias("reason"), F.col("requested_at").alias("created_at"))
    added_b = d.where((F.col("kind") == "time_block") & (F.col("outcome") == "added")).select(
        F.col("new_item_id").alias("block_id"), "site_id", "block_date", F.col("start_time_min").alias("start_min"),
        F.col("end_time_min").alias("end_min"), blank_to_null(F.col("reason")).alias("reason"),
        F.col("requested_at").alias("created_at"))
    gone = d.where(F.col("outcome") == "removed").select("site_id", "item_type", F.col("item_id"))
    new_closures = closures.join(gone.where(F.col("item_type") == "closure").select(
        "site_id", F.col("item_id").alias("closure_id")), ["site_id", "closure_id"], "left_anti").unionByName(added_c)
    new_blocks = time_blocks.join(gone.where(F.col("item_type") == "block").select(
        "site_id", F.col("item_id").alias("block_id")), ["site_id", "block_id"], "left_anti").unionByName(added_b)
    return {
        "outcomes": d.select("request_id", "site_id", "kind", "outcome", F.col("new_item_id").alias("item_id")),
        "decisions": d,
        "closures": new_closures,
        "time_blocks": new_blocks,
    }


# --------------------------------------------------------------- broadcasts

def broadcast_intake(parsed: DataFrame, customers: DataFrame, broadcast_results: DataFrame,
                     policy: Policy = DEFAULT_POLICY) -> dict[str, DataFrame]:
    """Validate and authorise broadcasts; each one the provider accepted is
    logged as an already sent job.  Failed ones leave no job."""
    b = broadcast_fields(parsed)
    b = with_admin_flag(b, customers, F.col("b_token"))
    results = broadcast_results.select("request_id", F.col("ok").alias("__ok"), "provider_message_id")
    b = b.join(results, "request_id", "left")
    rules = broadcast_verdict(policy) + [("unauthorized", ~F.col("is_admin_token"))]
    outcome = first_failure(rules, F.when(F.coalesce(F.col("__ok"), F.lit(False)), F.lit("sent")).otherwise(F.lit("failed")))
    b = b.withColumn("outcome", outcome).withColumn(
        "dedupe_key", F.when(F.col("outcome") == "sent", F.concat(F.lit("broadcast-"), F.col("request_id").cast("string"))))
    jobs = b.where(F.col("outcome") == "sent").select(
        "dedupe_key", "site_id", F.lit("broadcast").alias("kind"), F.lit("all").alias("recipient_type"),
        F.lit(None).cast("string").alias("booking_id"), F.col("b_title").alias("title"),
        F.col("b_message").alias("message"), F.lit("sent").alias("status"), "provider_message_id",
        F.col("requested_at").alias("scheduled_for"), F.col("requested_at").alias("sent_at"),
    )
    return {"outcomes": b.select("request_id", "site_id", "outcome", "dedupe_key"), "jobs": jobs}


# ------------------------------------------------------------ authorisation

STAFF_KINDS = ("staff_booking", "cancel", "closure", "time_block", "removal", "broadcast")


def authorize_requests(parsed: DataFrame, customers: DataFrame) -> DataFrame:
    """Split the staff request log by whether the token is an admin's of the site."""
    req = parsed.where(F.col("kind").isin(*STAFF_KINDS))
    token = F.when(F.col("kind") == "broadcast", trim_white(F.col("access_token"))).otherwise(F.col("access_token"))
    req = with_admin_flag(req, customers, token)
    return req.select("request_id", "site_id", "kind",
                      F.when(F.col("is_admin_token"), "ok").otherwise("unauthorized").alias("verdict"))
