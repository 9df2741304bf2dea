"""Emit each reminder when its send time arrives, unless a move or a
cancellation of its booking came first.

The stream keeps the outbox current exactly as the outbox stream does (the
jobs of every touched booking rebuilt from its whole logged history), and
keeps a stream clock: the latest arrival time seen (``received_at``) minus a
delay.  Each micro-batch then emits the waiting reminders whose send time
the clock has passed and that were not emitted before.  A move or a
cancellation counts only if it was made by the send time, whenever it
arrives; after the reminder was emitted it cannot take it back.
Event time only advances with data, so a quiet stream needs heartbeat rows
to release reminders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators.notifications import REMINDER_KINDS
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.sources.sinks import folder_exists, latest_version, publish_version, read_version, write_table
from slotwise.streaming.common import change_stream
from slotwise.streaming.outbox import OutboxSink

EMITTED = ["dedupe_key", "site_id", "booking_id", "kind", "recipient_external_id", "scheduled_for", "emitted_at"]


class DueReminderSink(OutboxSink):
    def __init__(self, customers: DataFrame, root: str, policy: Policy = DEFAULT_POLICY,
                 delay: dt.timedelta = dt.timedelta(minutes=10)):
        super().__init__(customers, root, policy)
        self.delay = delay

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table = self.rebuild(batch, batch_id)
        jobs = table.rows()
        base = latest_version(spark, self.root, before=batch_id)
        seen = batch.agg(F.max("received_at").alias("t"))
        if base is not None:
            seen = seen.unionByName(read_version(spark, self.root, "clock", base).select("t"))
        clock = seen.agg(F.max("t").alias("t"))
        latest = clock.collect()[0].t  # one aggregated value: the stream clock
        now = None if latest is None else F.lit(latest - self.delay).cast("timestamp")
        stood = (F.col("status") == "pending") | (F.col("superseded_at") > F.col("scheduled_for"))
        due = jobs.where(F.col("kind").isin(*REMINDER_KINDS) & stood
                         & (F.col("scheduled_for") <= now if now is not None else F.lit(False))) \
            .withColumn("now", now if now is not None else F.lit(None).cast("timestamp"))
        if folder_exists(spark, f"{self.root}/emitted"):
            before = spark.read.parquet(f"{self.root}/emitted").where(F.col("batch") < batch_id).select("dedupe_key")
            due = due.join(before, "dedupe_key", "left_anti")
        write_table(due.select(*EMITTED[:-1], F.col("now").alias("emitted_at")), f"{self.root}/emitted/batch={batch_id}")
        publish_version(spark, self.root, batch_id, {"jobs": table.listing(), "clock": clock})


def start_due_reminder_stream(spark: SparkSession, changes_path: str, customers: DataFrame, out: str,
                              policy: Policy = DEFAULT_POLICY, delay: dt.timedelta = dt.timedelta(minutes=10),
                              files_per_trigger: int | None = None, available_now: bool = True):
    """Emitted reminders are appended under ``out/emitted``."""
    stream = change_stream(spark, changes_path, files_per_trigger)
    writer = stream.writeStream.foreachBatch(DueReminderSink(customers, out, policy, delay)) \
        .option("checkpointLocation", f"{out}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def emitted_reminders(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/emitted").select(*EMITTED)
