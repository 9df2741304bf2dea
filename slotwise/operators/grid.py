"""Row generators: the slot grid, closed days and blocked slots.

The grid is generated, never joined: every site's days come from
``sequence`` + ``explode``, then the 22 slot starts from a second explode.
The site-day rows are spread over the cluster by an explicit repartition
before the 22-fold explode, so a large grid is never built in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.policy import DEFAULT_POLICY, Policy


def slot_starts(policy: Policy = DEFAULT_POLICY) -> Column:
    return F.sequence(F.lit(policy.first_slot_min), F.lit(policy.last_slot_min), F.lit(policy.slot_step_min))


def on_grid(minute: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """True for a minute that is one of the grid's slot starts."""
    return (
        (minute >= policy.first_slot_min)
        & (minute <= policy.last_slot_min)
        & (((minute - policy.first_slot_min) % policy.slot_step_min) == 0)
    )


def booking_sites(bookings: DataFrame) -> DataFrame:
    """Distinct sites that hold bookings (partial then final aggregate)."""
    return bookings.select("site_id").where(F.col("site_id").isNotNull()).distinct()


def site_days(sites: DataFrame, start: dt.date, end: dt.date, partitions: int | None = None,
              day_col: str = "booking_date") -> DataFrame:
    """Every site crossed with every date of [start, end], by explode."""
    days = sites.select(
        "site_id",
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias(day_col),
    )
    if partitions:
        days = days.repartition(partitions, "site_id", day_col)
    return days


def slot_grid(site_day_rows: DataFrame, policy: Policy = DEFAULT_POLICY, day_col: str = "booking_date") -> DataFrame:
    """The slot starts of every site and day."""
    return site_day_rows.select("site_id", day_col, F.explode(slot_starts(policy)).alias("slot_min"))


def closure_days(closures: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """(site_id, day, closure_id) for each day a closure covers, both ends
    included; reversed closures cover nothing.  Clipping to [start, end]
    keeps open-ended closures from exploding past the range asked for."""
    lo = F.col("start_date") if start is None else F.greatest(F.col("start_date"), F.lit(start))
    hi = F.col("end_date") if end is None else F.least(F.col("end_date"), F.lit(end))
    return (
        closures.select("site_id", "closure_id", lo.alias("lo"), hi.alias("hi"))
        .where(F.col("lo") <= F.col("hi"))
        .select("site_id", "closure_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    )


def covered_days(rows: DataFrame, closures: DataFrame) -> DataFrame:
    """(site_id, booking_date, closure_id) for each site and date that occurs
    in ``rows`` and each closure covering it.  Closures are never spread over
    their days, so one that ends in the year 9999 costs no more than another."""
    days = rows.select("site_id", "booking_date").distinct()
    spans = closures.select(F.col("site_id").alias("__c_site"), "closure_id", "start_date", "end_date")
    covers = (F.col("site_id") == F.col("__c_site")) & F.col("booking_date").between(F.col("start_date"), F.col("end_date"))
    return days.join(spans, covers).select("site_id", "booking_date", "closure_id")


def closed_periods(closures: DataFrame) -> DataFrame:
    """(site_id, closed_from, closed_to): each site's closures with overlapping
    ones joined, so that a day lies in one period at most.  Reversed closures
    cover nothing."""
    order = Window.partitionBy("site_id").orderBy("start_date", "end_date")
    apart = F.col("start_date") > F.max("end_date").over(order.rowsBetween(Window.unboundedPreceding, -1))
    numbered = closures.where("start_date <= end_date").withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")) \
        .withColumn("period", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("site_id", "period").agg(
        F.min("start_date").alias("closed_from"), F.max("end_date").alias("closed_to")).drop("period")


def blocked_slots(time_blocks: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Slot starts a block hides from the booking view: start_min,
    start_min + 30, ... up to end_min - 30, distinct per site and day.
    Blocks under 30 minutes or reversed hide nothing."""
    step = policy.slot_step_min
    return (
        time_blocks.where((F.col("end_min") - F.col("start_min")) >= step)
        .select(
            "site_id", "block_date",
            F.explode(F.sequence(F.col("start_min"), F.col("end_min") - step, F.lit(step))).alias("slot_min"),
        )
        .distinct()
    )


def hidden_grid_slots(time_blocks: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Grid slot starts refused by admission: start_min <= slot < end_min.
    Admission only tests grid minutes, so this equals the half-open range
    test while staying an equi-join key."""
    grid = slot_starts(policy)
    return (
        time_blocks.where(F.col("end_min") > F.col("start_min"))
        .select(
            "site_id", "block_date",
            F.explode(
                F.filter(grid, lambda s: (s >= F.col("start_min")) & (s < F.col("end_min")))
            ).alias("slot_min"),
        )
        .distinct()
    )
