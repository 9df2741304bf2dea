"""Slot availability, booking-rule conflicts and slot statistics.

The per-slot views aggregate their facts (bookings, blocked slots, closed
days) with map-side partial aggregation, fold them into one small slot map
per site and day, and join that to the generated site-day rows before the
22-fold explode: the grid is generated where it is used and never shuffled,
and no join runs per slot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.clock import iso_weekday, local_date
from slotwise.operators.grid import (
    blocked_slots,
    hidden_grid_slots,
    booking_sites,
    closure_days,
    covered_days,
    on_grid,
    site_days,
    slot_starts,
)
from slotwise.policy import DEFAULT_POLICY, Policy

_KEY = ["site_id", "booking_date", "slot_min"]


def confirmed(bookings: DataFrame) -> DataFrame:
    return bookings.where(F.col("status") == "confirmed")


def slot_occupancy(bookings: DataFrame) -> DataFrame:
    """Confirmed bookings per site, date and exact slot minute; empty slots
    are absent and off-grid minutes are their own rows."""
    return confirmed(bookings).groupBy(*_KEY).agg(F.count(F.lit(1)).alias("occupied"))


def slot_states(
    bookings: DataFrame,
    closures: DataFrame,
    time_blocks: DataFrame,
    start: dt.date,
    end: dt.date,
    policy: Policy = DEFAULT_POLICY,
    partitions: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Per site (of bookings), day in [start, end] and grid slot:
    ``occupied`` confirmed bookings at that exact minute, and whether a
    closure covers the day or a block hides the slot.

    The facts (bookings, blocked slots, closed days) are aggregated first,
    then folded into one small slot map per site and day; the site-day rows
    are joined to those maps on their own partitioning and only then
    exploded into the 22 slots, so the grid itself never crosses a shuffle."""
    in_range = F.col("booking_date").between(F.lit(start), F.lit(end))
    no_slot = F.lit(-1)

    def tag(df, occ, blocked, closed):
        return df.select("site_id", "booking_date", "slot_min", F.lit(occ).alias("occ"),
                         F.lit(blocked).cast("byte").alias("blocked"), F.lit(closed).cast("byte").alias("closed"))

    occ = confirmed(bookings).where(in_range & on_grid(F.col("slot_min"), policy))
    hidden = hidden_grid_slots(time_blocks, policy) if strict else blocked_slots(time_blocks, policy)
    blocked = (
        hidden.withColumnRenamed("block_date", "booking_date")
        .where(in_range & on_grid(F.col("slot_min"), policy))
    )
    closed = closure_days(closures, start, end).select(
        "site_id", F.col("day").alias("booking_date"), no_slot.alias("slot_min"))
    facts = tag(occ, 1, 0, 0).unionByName(tag(blocked, 0, 1, 0)).unionByName(tag(closed, 0, 0, 1))
    per_slot = facts.groupBy(*_KEY).agg(
        F.sum("occ").cast("bigint").alias("occ"), F.max("blocked").alias("blocked"), F.max("closed").alias("closed"))
    per_day = per_slot.groupBy("site_id", "booking_date").agg(
        (F.max("closed") > 0).alias("is_closure"),
        F.map_from_entries(F.collect_list(F.when(
            F.col("slot_min") >= 0, F.struct("slot_min", F.struct("occ", "blocked"))))).alias("slots"),
    )
    days = site_days(booking_sites(bookings), start, end, partitions)
    joined = days.join(per_day, ["site_id", "booking_date"], "left")
    cell = F.try_element_at("slots", F.col("slot_min"))
    return joined.select("site_id", "booking_date", "is_closure", "slots",
                         F.explode(slot_starts(policy)).alias("slot_min")).select(
        *_KEY,
        F.coalesce(cell.getField("occ"), F.lit(0).cast("bigint")).alias("occupied"),
        F.coalesce(F.col("is_closure"), F.lit(False)).alias("is_closure"),
        F.coalesce(cell.getField("blocked") > 0, F.lit(False)).alias("is_blocked"),
    )


def slot_availability(
    bookings: DataFrame,
    closures: DataFrame,
    time_blocks: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    start: dt.date | None = None,
    end: dt.date | None = None,
    partitions: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Occupancy, remaining seats and the first state that holds of
    closed_weekday, closure, blocked, full and open, per site, day and slot.

    By default a block hides the slot starts of the booking view (start,
    start + 30, ... up to end - 30); ``strict`` uses the admission rule
    instead (start <= slot < end), which also hides slots of blocks that
    start off the half hour."""
    start = start or policy.range_start
    end = end or policy.range_end
    states = slot_states(bookings, closures, time_blocks, start, end, policy, partitions, strict)
    seats = F.lit(policy.seats_per_slot)
    state = (
        F.when(iso_weekday(F.col("booking_date")).isin(*policy.closed_iso_weekdays), "closed_weekday")
        .when(F.col("is_closure"), "closure")
        .when(F.col("is_blocked"), "blocked")
        .when(F.col("occupied") >= seats, "full")
        .otherwise("open")
    )
    return states.select(
        *_KEY,
        "occupied",
        F.greatest(F.lit(0).cast("bigint"), seats - F.col("occupied")).cast("bigint").alias("remaining"),
        state.alias("state"),
    )


def day_rules(
    bookings: DataFrame,
    closures: DataFrame,
    time_blocks: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    start: dt.date | None = None,
    end: dt.date | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Per site and day: closed by a closure (weekdays play no part) and the
    ascending distinct blocked slot starts, empty when none."""
    start = start or policy.range_start
    end = end or policy.range_end
    days = site_days(booking_sites(bookings), start, end, partitions, day_col="day")
    rows = (
        days.select("site_id", "day", F.lit(1).cast("byte").alias("g"), F.lit(0).cast("byte").alias("closed"),
                    F.lit(None).cast("int").alias("slot_min"))
        .unionByName(
            closure_days(closures, start, end).select(
                "site_id", "day", F.lit(0).cast("byte").alias("g"), F.lit(1).cast("byte").alias("closed"),
                F.lit(None).cast("int").alias("slot_min"))
        )
        .unionByName(
            blocked_slots(time_blocks, policy)
            .where(F.col("block_date").between(F.lit(start), F.lit(end)))
            .select("site_id", F.col("block_date").alias("day"), F.lit(0).cast("byte").alias("g"),
                    F.lit(0).cast("byte").alias("closed"), "slot_min")
        )
    )
    return (
        rows.groupBy("site_id", "day")
        .agg(
            F.max("g").alias("g"),
            (F.max("closed") > 0).alias("is_closed"),
            F.sort_array(F.collect_set("slot_min")).alias("blocked_times"),
        )
        .where(F.col("g") == 1)
        .drop("g")
    )


def closure_conflicts(bookings: DataFrame, closures: DataFrame) -> DataFrame:
    """Confirmed bookings on a day a closure of their site covers; the count
    of distinct covering closures, never a repeated booking."""
    days = covered_days(confirmed(bookings), closures)
    return (
        confirmed(bookings)
        .select("booking_id", "site_id", "booking_date")
        .join(days, ["site_id", "booking_date"], "inner")
        .groupBy("booking_id", "site_id", "booking_date")
        .agg(F.countDistinct("closure_id").alias("closures"))
    )


def block_conflicts(bookings: DataFrame, time_blocks: DataFrame) -> DataFrame:
    """Confirmed bookings whose start lies in a same-day block of their site,
    start_min <= slot_min < end_min, with the number of matching blocks."""
    b = confirmed(bookings).select("booking_id", "site_id", "booking_date", "slot_min").alias("b")
    t = time_blocks.select("site_id", "block_date", "block_id", "start_min", "end_min").alias("t")
    cond = (
        (F.col("b.site_id") == F.col("t.site_id"))
        & (F.col("b.booking_date") == F.col("t.block_date"))
        & (F.col("t.start_min") <= F.col("b.slot_min"))
        & (F.col("b.slot_min") < F.col("t.end_min"))
    )
    return (
        b.join(t, cond, "inner")
        .groupBy(F.col("b.booking_id").alias("booking_id"), F.col("b.site_id").alias("site_id"),
                 F.col("b.booking_date").alias("booking_date"), F.col("b.slot_min").alias("slot_min"))
        .agg(F.countDistinct("t.block_id").alias("blocks"))
    )


def booking_rule_check(bookings: DataFrame, closures: DataFrame, time_blocks: DataFrame) -> DataFrame:
    """Verdict per stored booking: 'ok' when cancelled, else 'closure' before
    'blocked' before 'ok'.  Opening hours and capacity are not checked."""
    closed = covered_days(bookings, closures).select("site_id", "booking_date").distinct() \
        .withColumn("in_closure", F.lit(True))
    blocked = block_conflicts(bookings, time_blocks).select("booking_id", F.lit(True).alias("in_block"))
    verdict = (
        F.when(F.col("status") != "confirmed", "ok")
        .when(F.col("in_closure"), "closure")
        .when(F.col("in_block"), "blocked")
        .otherwise("ok")
    )
    return (
        bookings.select("booking_id", "site_id", "booking_date", "status")
        .join(closed, ["site_id", "booking_date"], "left")
        .join(blocked, "booking_id", "left")
        .select("booking_id", "site_id", "booking_date", verdict.alias("verdict"))
    )


def reschedule_options(bookings: DataFrame, policy: Policy = DEFAULT_POLICY, as_of: dt.datetime | None = None) -> DataFrame:
    """For each upcoming confirmed booking, the grid slots of its day with
    the confirmed count at each, its own seat discounted.  Each day's counts
    travel as one small slot->count map, so targets join once per day rather
    than once per slot.  Closures and blocks are ignored here."""
    as_of = as_of or policy.as_of
    today = local_date(F.lit(as_of), policy.zone)
    upcoming = confirmed(bookings).where(F.col("booking_date") >= today)
    per_day = (
        slot_occupancy(upcoming)
        .groupBy("site_id", "booking_date")
        .agg(F.map_from_entries(F.collect_list(F.struct("slot_min", "occupied"))).alias("counts"))
    )
    targets = upcoming.select("booking_id", "site_id", "booking_date", F.col("slot_min").alias("own_slot"))
    own = F.col("slot_min") == F.col("own_slot")
    taken = F.coalesce(F.try_element_at("counts", F.col("slot_min")), F.lit(0).cast("bigint")) - F.when(own, 1).otherwise(0)
    return (
        targets.join(per_day, ["site_id", "booking_date"], "left")
        .select("booking_id", "own_slot", "counts", F.explode(slot_starts(policy)).alias("slot_min"))
        .select(
            "booking_id", "slot_min",
            taken.cast("bigint").alias("taken"),
            (taken < policy.seats_per_slot).alias("selectable"),
            own.alias("is_current"),
        )
    )


def overbooked_slots(bookings: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Slots holding more confirmed bookings than seats, with their ids.
    Counts are aggregated first; ids are gathered only for overfull slots."""
    counts = slot_occupancy(bookings).where(F.col("occupied") > policy.seats_per_slot)
    ids = (
        confirmed(bookings).select(*_KEY, "booking_id")
        .join(counts.select(*_KEY), _KEY, "left_semi")
        .groupBy(*_KEY).agg(F.sort_array(F.collect_list("booking_id")).alias("booking_ids"))
    )
    return counts.join(ids, _KEY, "inner").select(
        *_KEY, "occupied", (F.col("occupied") - policy.seats_per_slot).cast("bigint").alias("extra"), "booking_ids"
    )


def slot_utilization(
    bookings: DataFrame,
    closures: DataFrame,
    time_blocks: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    start: dt.date = dt.date(2024, 1, 2),
    end: dt.date = dt.date(2025, 6, 30),
    partitions: int | None = None,
) -> DataFrame:
    """Offered and used seats per site, ISO weekday and slot over open,
    unclosed, unblocked seat-days of [start, end]."""
    seats = policy.seats_per_slot
    states = slot_states(bookings, closures, time_blocks, start, end, policy, partitions)
    open_rows = states.where(
        ~iso_weekday(F.col("booking_date")).isin(*policy.closed_iso_weekdays)
        & ~F.col("is_closure") & ~F.col("is_blocked")
    )
    return (
        open_rows.groupBy("site_id", iso_weekday(F.col("booking_date")).alias("iso_weekday"), "slot_min")
        .agg(
            (F.count(F.lit(1)) * seats).cast("bigint").alias("offered"),
            F.sum(F.least(F.col("occupied"), F.lit(seats).cast("bigint"))).cast("bigint").alias("used"),
        )
        .withColumn("utilization", F.col("used") / F.col("offered"))
    )


def stranded_upcoming(bookings: DataFrame, closures: DataFrame, time_blocks: DataFrame,
                      policy: Policy = DEFAULT_POLICY, as_of: dt.datetime | None = None) -> DataFrame:
    """Per site and verdict, upcoming confirmed bookings that now clash with
    a closure or a block: how many, and the earliest date."""
    as_of = as_of or policy.as_of
    upcoming = bookings.where(F.col("booking_date") >= local_date(F.lit(as_of), policy.zone))
    return (
        booking_rule_check(upcoming, closures, time_blocks)
        .where(F.col("verdict").isin("closure", "blocked"))
        .groupBy("site_id", "verdict")
        .agg(F.count(F.lit(1)).alias("bookings"), F.min("booking_date").alias("first_date"))
    )


def busiest_slots(bookings: DataFrame, k: int = 5) -> DataFrame:
    """Per site, the k (ISO weekday, slot) pairs with most confirmed
    bookings; ties by weekday then slot.  A top-k per site."""
    counts = confirmed(bookings).groupBy(
        "site_id", iso_weekday(F.col("booking_date")).alias("iso_weekday"), "slot_min"
    ).agg(F.count(F.lit(1)).alias("bookings"))
    w = Window.partitionBy("site_id").orderBy(F.desc("bookings"), "iso_weekday", "slot_min")
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("site_id", "rank", "iso_weekday", "slot_min", "bookings")
    )
