"""Staff agenda, daily totals, seat grid, receipts and calendar rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.clock import (
    ddmmyyyy,
    hhmm,
    italian_long_date,
    iso_weekday,
    local_date,
    local_instant,
    local_minute,
)
from slotwise.operators.grid import booking_sites, on_grid, site_days, slot_starts
from slotwise.operators.sequence import rank_within
from slotwise.policy import DEFAULT_POLICY, Policy


def shown_phone(phone, policy: Policy = DEFAULT_POLICY):
    """The phone as staff see it: '' for null and for placeholders."""
    return F.when(phone.isNull() | phone.startswith(policy.placeholder_prefix), F.lit("")).otherwise(phone)


def day_agenda(bookings: DataFrame, customers: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Confirmed bookings with a known customer, with name and phone,
    ranked within site and day by slot, creation time and id."""
    people = customers.select("customer_id", "first_name", "last_name", "phone")
    rows = bookings.where(F.col("status") == "confirmed").join(people, "customer_id", "inner")
    ranked = rank_within(rows, ["site_id", "booking_date"], ["slot_min", "created_at", "booking_id"])
    return ranked.select(
        "site_id", "booking_date", "position",
        "booking_id", "slot_min", "first_name", "last_name",
        shown_phone(F.col("phone"), policy).alias("phone"),
        "service", "price", "status", "booking_source",
        F.coalesce(F.col("notes"), F.lit("")).alias("notes"),
        "customer_id", "created_at",
    )


AGENDA_COLUMNS = ["site_id", "booking_date", "position", "booking_id", "slot_min", "first_name", "last_name",
                  "phone", "service", "price", "status", "booking_source", "notes"]


def _agenda_rows(bookings: DataFrame, customers: DataFrame) -> DataFrame:
    """day_agenda without its per-day ranking, for aggregates that need no order."""
    return bookings.where(F.col("status") == "confirmed").join(
        customers.select("customer_id"), "customer_id", "left_semi"
    )


def daily_summary(bookings: DataFrame, customers: DataFrame, policy: Policy = DEFAULT_POLICY,
                  partitions: int | None = None) -> DataFrame:
    """Agenda count and exact expected revenue of every site and day of the
    range, zero for empty days.  Days and bookings are unioned and summed in
    one aggregation."""
    days = site_days(booking_sites(bookings), policy.range_start, policy.range_end, partitions)
    zero = F.lit(0).cast("decimal(10,2)")
    rows = days.select("site_id", "booking_date", F.lit(1).cast("byte").alias("g"),
                       F.lit(0).alias("n"), zero.alias("price")).unionByName(
        _agenda_rows(bookings, customers).select(
            "site_id", "booking_date", F.lit(0).cast("byte").alias("g"), F.lit(1).alias("n"), "price")
    )
    return (
        rows.groupBy("site_id", "booking_date")
        .agg(F.max("g").alias("g"), F.sum("n").cast("bigint").alias("bookings"),
             F.sum("price").cast("decimal(20,2)").alias("revenue"))
        .where(F.col("g") == 1)
        .drop("g")
    )


def agenda_grid(bookings: DataFrame, customers: DataFrame, policy: Policy = DEFAULT_POLICY,
                partitions: int | None = None) -> DataFrame:
    """Seats 1 and 2 of every grid slot of every site and day, filled by the
    slot's agenda bookings in creation order; later bookings are not shown.

    Only the first two bookings of each slot are kept (a literal top-k per
    slot), folded into one small (slot, seat) map per day and joined to the
    site-day rows; the 44 seats of a day are exploded after the join."""
    seats = policy.seats_per_slot
    place = F.col("slot_min") * (seats + 1) + F.col("seat")  # one number for each seat of each slot
    w = Window.partitionBy("site_id", "booking_date", "slot_min").orderBy("created_at", "booking_id")
    seated = (
        _agenda_rows(bookings, customers)
        .where(on_grid(F.col("slot_min"), policy)
               & F.col("booking_date").between(F.lit(policy.range_start), F.lit(policy.range_end)))
        .withColumn("seat", F.row_number().over(w))
        .where(F.col("seat") <= seats)
    )
    per_day = seated.groupBy("site_id", "booking_date").agg(F.map_from_entries(F.collect_list(F.struct(
        place.alias("k"), F.col("booking_id")))).alias("taken"))
    days = site_days(booking_sites(bookings), policy.range_start, policy.range_end, partitions)
    return days.join(per_day, ["site_id", "booking_date"], "left").select(
        "site_id", "booking_date", "taken", F.explode(slot_starts(policy)).alias("slot_min")
    ).select("site_id", "booking_date", "slot_min", "taken",
             F.explode(F.sequence(F.lit(1), F.lit(seats))).alias("seat")).select(
        "site_id", "booking_date", "slot_min", "seat",
        F.try_element_at("taken", place).alias("booking_id"),
    )


def next_client(bookings: DataFrame, customers: DataFrame, policy: Policy = DEFAULT_POLICY,
                as_of: dt.datetime | None = None) -> DataFrame:
    """Per site and day, the first agenda booking not yet started: any for a
    future day, from the current local minute for today, none for past days.
    A min over (slot, creation, id) per day aggregates partially."""
    as_of = as_of or policy.as_of
    now = F.lit(as_of)
    today, now_min = local_date(now, policy.zone), local_minute(now, policy.zone)
    ahead = _agenda_rows(bookings, customers).where(
        (F.col("booking_date") > today) | ((F.col("booking_date") == today) & (F.col("slot_min") >= now_min))
    )
    first = ahead.groupBy("site_id", "booking_date").agg(
        F.min(F.struct("slot_min", "created_at", "booking_id")).alias("m")
    )
    return first.select("site_id", "booking_date", F.col("m.booking_id").alias("booking_id"),
                        F.col("m.slot_min").alias("slot_min"))


def booking_receipts(bookings: DataFrame, customers: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Confirmation record of every agenda booking."""
    people = customers.select("customer_id", "first_name", "last_name", "phone")
    rows = bookings.where(F.col("status") == "confirmed").join(people, "customer_id", "inner")
    return rows.select(
        "booking_id",
        F.trim(F.concat_ws(" ", "first_name", "last_name")).alias("full_name"),
        "service", "price",
        italian_long_date(F.col("booking_date")).alias("long_date"),
        hhmm(F.col("slot_min")).alias("time_label"),
        shown_phone(F.col("phone"), policy).alias("phone"),
    )


def customer_bookings(bookings: DataFrame, customers: DataFrame) -> DataFrame:
    """Each customer's confirmed bookings by date, slot and id, past ones
    kept (the list a customer sees)."""
    ranked = rank_within(_agenda_rows(bookings, customers), ["customer_id"], ["booking_date", "slot_min", "booking_id"])
    return ranked.select(
        "customer_id", "position", "booking_id", "site_id",
        "booking_date", "slot_min", "service", "price",
    )


def appointment_times(bookings: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each booking's local date and slot as a UTC instant, with labels."""
    return bookings.select(
        "booking_id",
        local_instant(F.col("booking_date"), F.col("slot_min"), policy.zone).alias("appointment_at"),
        ddmmyyyy(F.col("booking_date")).alias("date_label"),
        hhmm(F.col("slot_min")).alias("time_label"),
    )


def unavailability_list(closures: DataFrame, time_blocks: DataFrame) -> DataFrame:
    """Closures and blocks of each site in one list, by start date, then
    start minute (nulls first), type and id."""
    rows = closures.select(
        "site_id", F.lit("closure").alias("item_type"), F.col("closure_id").alias("item_id"),
        "start_date", "end_date", F.lit(None).cast("int").alias("start_min"),
        F.lit(None).cast("int").alias("end_min"), "reason",
    ).unionByName(time_blocks.select(
        "site_id", F.lit("block").alias("item_type"), F.col("block_id").alias("item_id"),
        F.col("block_date").alias("start_date"), F.col("block_date").alias("end_date"),
        "start_min", "end_min", "reason",
    ))
    ranked = rank_within(rows, ["site_id"], ["start_date", F.asc_nulls_first("start_min"), "item_type", "item_id"])
    return ranked.select("site_id", "position", "item_type", "item_id",
                       "start_date", "end_date", "start_min", "end_min", "reason")


def booking_calendar(bookings: DataFrame, policy: Policy = DEFAULT_POLICY, as_of: dt.datetime | None = None,
                     disable_past: bool = True) -> DataFrame:
    """Month-grid rows of the date picker, from the first month to the last
    month holding bookings.  The span is one global min/max aggregate."""
    as_of = as_of or policy.as_of
    today = local_date(F.lit(as_of), policy.zone)
    span = bookings.agg(F.min("booking_date").alias("lo"), F.max("booking_date").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.trunc("lo", "month"), F.last_day("hi"), F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    month_start = F.trunc("day", "month")
    closed = iso_weekday(F.col("day")).isin(*policy.closed_iso_weekdays)
    past = F.col("day") < today
    return days.select(
        "day",
        month_start.alias("month_start"),
        F.floor((F.dayofmonth("day") - 1 + F.weekday(month_start)) / 7).cast("int").alias("week_row"),
        F.weekday("day").alias("weekday_col"),
        (F.col("day") == today).alias("is_today"),
        past.alias("is_past"),
        closed.alias("closed_weekday"),
        (~closed & ~(F.lit(disable_past) & past)).alias("selectable"),
    )


def next_open_day(requests: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Default date offered to each request: its local day, moved past a
    Sunday (+2) or a Monday (+1).  Closures are ignored."""
    day = local_date(F.col("requested_at"), policy.zone)
    dow = iso_weekday(day)
    return requests.dropDuplicates(["request_id"]).select(
        "request_id", day.alias("local_date"),
        F.when(dow == 7, F.date_add(day, 2)).when(dow == 1, F.date_add(day, 1)).otherwise(day).alias("default_date"),
    )
