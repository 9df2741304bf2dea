"""Jobs that answer what-if questions about bookings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from slotwise.operators import intake as it
from slotwise.operators import planning as pl
from slotwise.plans.intake import apply_unavailability, typed_requests
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.session import materialize, pin_utc
from slotwise.sources.tables import load_tables, read_table


def stranded_rebooking_plan(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY, as_of: dt.datetime | None = None) -> DataFrame:
    """A new slot for each upcoming booking that is stranded once staff's closures
    and blocks are applied."""
    pin_utc(spark)
    after = apply_unavailability(spark, root)
    closures, blocks = materialize(after["closures"], "closures"), materialize(after["time_blocks"], "time-blocks")
    return pl.rebooking_plan(read_table(spark, root, "bookings"), closures, blocks, policy, as_of)


def expected_waits(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """How long customers would wait if services took their advertised time."""
    pin_utc(spark)
    return pl.expected_waits(read_table(spark, root, "bookings"), read_table(spark, root, "services"), policy)


def lost_demand(spark: SparkSession, root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Customers refused for want of a seat, whether they booked after all, and the revenue lost."""
    pin_utc(spark)
    parsed = typed_requests(spark, root, "customer_booking")
    tables = load_tables(spark, root, "customers", "bookings", "closures", "time_blocks", "services")
    outcomes = it.customer_booking_intake(parsed, **tables, policy=policy)["outcomes"]
    return pl.lost_demand(outcomes.join(parsed.select("request_id", "requested_at"), "request_id"), tables["services"])
