"""Live confirmed-booking counts and revenue per site, day and slot.

A booking counts where its change with the greatest change_seq puts it.
Each micro-batch folds its changes into a table of the latest state per booking
(greatest change_seq wins, so copies, late and out-of-order rows are harmless),
takes its bookings out of the totals of their old slots and adds them to their
new ones.  Both tables are in buckets, of which only touched ones are read and
rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.sources.buckets import BUCKETS, BucketedTable
from slotwise.sources.sinks import publish_version
from slotwise.streaming.common import change_stream

STATE = ("booking_id STRING, change_seq BIGINT, site_id BIGINT, new_date DATE, new_slot_min INT, new_status STRING, "
         "price DECIMAL(10,2)")
SLOTS = "site_id BIGINT, booking_date DATE, slot_min INT, bookings BIGINT, priced BIGINT, revenue DECIMAL(20,2)"
KEY = ["site_id", "booking_date", "slot_min"]


def latest_per_booking(rows: DataFrame) -> DataFrame:
    values = F.struct("change_seq", "site_id", "new_date", "new_slot_min", "new_status", "price")
    return rows.groupBy("booking_id").agg(F.max_by(values, "change_seq").alias("s")).select("booking_id", "s.*")


def slot_totals(parts: DataFrame) -> DataFrame:
    """The sums per slot; ``priced`` counts the bookings that have a price."""
    return parts.groupBy(*KEY).agg(F.sum("bookings").alias("bookings"), F.sum("priced").alias("priced"),
                                   F.sum("revenue").cast("decimal(20,2)").alias("revenue"))


def shares(state: DataFrame, sign: int) -> DataFrame:
    """What each confirmed booking adds to its slot, or takes from it if ``sign`` is -1."""
    return state.where(F.col("new_status") == "confirmed").select(
        "site_id", F.col("new_date").alias("booking_date"), F.col("new_slot_min").alias("slot_min"),
        F.lit(sign).cast("bigint").alias("bookings"), F.when(F.col("price").isNull(), 0).otherwise(sign).cast("bigint").alias("priced"),
        (F.coalesce("price", F.lit(0)) * sign).cast("decimal(20,2)").alias("revenue"))


def summary_tables(spark: SparkSession, root: str, buckets: int = BUCKETS,
                   version: int | None = None) -> tuple[BucketedTable, BucketedTable]:
    """The latest state per booking, and the totals per slot."""
    return (BucketedTable.read_from(spark, root, "state", STATE, ("booking_id",), buckets, version),
            BucketedTable.read_from(spark, root, "slots", SLOTS, ("site_id", "booking_date"), buckets, version))


class SummarySink:
    def __init__(self, root: str, buckets: int = BUCKETS):
        self.root = root
        self.buckets = buckets

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self._apply(batch, batch_id)
        finally:
            batch.unpersist()

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state, slots = summary_tables(spark, self.root, self.buckets, batch_id - 1)
        buckets = state.touched(batch)
        old = state.rows(buckets)
        new_state = state.with_buckets(buckets, latest_per_booking(old.unionByName(batch.select(old.columns))))
        touched = batch.select("booking_id").distinct()
        moved = slot_totals(shares(old.join(touched, "booking_id", "left_semi"), -1).unionByName(
            shares(new_state.rows(buckets).join(touched, "booking_id", "left_semi"), 1))).persist()
        try:
            days = slots.touched(moved)
            new_slots = slots.with_buckets(days, slot_totals(slots.rows(days).unionByName(moved)).where("bookings > 0"))
        finally:
            moved.unpersist()
        publish_version(spark, self.root, batch_id, {"state": new_state.listing(), "slots": new_slots.listing()})


def start_summary_stream(spark: SparkSession, changes_path: str, root: str, files_per_trigger: int | None = None,
                         available_now: bool = True):
    stream = change_stream(spark, changes_path, files_per_trigger)
    writer = stream.writeStream.foreachBatch(SummarySink(root)).option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="15 seconds")
    return writer.start()


def current_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-slot rows with the day totals of their site and date."""
    slots = summary_tables(spark, root)[1].rows().withColumn("revenue", F.when(F.col("priced") > 0, F.col("revenue")))
    w = Window.partitionBy("site_id", "booking_date")
    return slots.select(*KEY, "bookings", "revenue",
                        F.sum("bookings").over(w).alias("day_bookings"),
                        F.sum("revenue").over(w).cast("decimal(20,2)").alias("day_revenue"))
