"""Keep the notification outbox current while booking changes stream in.

Every job key embeds its booking id and supersession never crosses
bookings, so a booking's jobs depend only on that booking's changes.  Each
micro-batch appends its distinct changes to a log, then rebuilds the jobs of the
bookings it touched from their whole logged history.  Log and job table are in
buckets by booking, and a batch reads and rewrites only those of its bookings.
Late, repeated and out-of-order rows therefore give the same table as the batch
replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators.notifications import replay_notifications
from slotwise.operators.reports import distinct_changes
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.sources.buckets import BUCKETS, BucketedTable
from slotwise.sources.sinks import publish_version
from slotwise.sources.tables import SCHEMAS
from slotwise.streaming.common import change_stream

JOBS = ("dedupe_key STRING, site_id BIGINT, kind STRING, booking_id STRING, recipient_type STRING, "
        "recipient_external_id STRING, scheduled_for TIMESTAMP, status STRING, last_error STRING, created_seq BIGINT, "
        "title STRING, message STRING, changed_at TIMESTAMP, superseded_at TIMESTAMP")


def job_table(spark: SparkSession, root: str, buckets: int = BUCKETS, version: int | None = None) -> BucketedTable:
    return BucketedTable.read_from(spark, root, "jobs", JOBS, ("booking_id",), buckets, version)


class OutboxSink:
    """foreachBatch sink that publishes job table versions under ``root``."""

    def __init__(self, customers: DataFrame, root: str, policy: Policy = DEFAULT_POLICY, buckets: int = BUCKETS):
        self.customers = customers
        self.root = root
        self.policy = policy
        self.buckets = buckets

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self._apply(batch, batch_id)
        finally:
            batch.unpersist()

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        publish_version(batch.sparkSession, self.root, batch_id, {"jobs": self.rebuild(batch, batch_id).listing()})

    def rebuild(self, batch: DataFrame, batch_id: int) -> BucketedTable:
        """Log the batch's distinct changes and return the new job table, not yet committed."""
        spark = batch.sparkSession
        jobs = job_table(spark, self.root, self.buckets, batch_id - 1)
        buckets = jobs.touched(batch)
        if not buckets:
            return jobs
        log = f"{self.root}/log-of-{len(jobs.folders)}"
        # a replayed batch replaces the parts that it wrote before
        distinct_changes(batch).withColumn("bucket", jobs.bucket()).withColumn("batch", F.lit(batch_id)) \
            .hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("bucket", "batch").parquet(log)
        logged = spark.read.schema(SCHEMAS["booking_changes"] + ", bucket INT, batch BIGINT").option("basePath", log) \
            .parquet(*[f"{log}/bucket={b}" for b in buckets]).where(F.col("batch") <= batch_id).drop("bucket", "batch")
        touched = batch.select("booking_id").distinct()
        rebuilt = replay_notifications(logged.join(touched, "booking_id", "left_semi"), self.customers, self.policy)
        untouched = jobs.rows(buckets).join(touched, "booking_id", "left_anti")
        return jobs.with_buckets(buckets, untouched.unionByName(rebuilt.select(*untouched.columns)))


def start_outbox_stream(spark: SparkSession, changes_path: str, customers: DataFrame, root: str,
                        policy: Policy = DEFAULT_POLICY, files_per_trigger: int | None = None,
                        available_now: bool = True):
    """Start the stream; the newest committed ``jobs`` version under ``root``
    is the current outbox."""
    stream = change_stream(spark, changes_path, files_per_trigger)
    writer = stream.writeStream.foreachBatch(OutboxSink(customers, root, policy)) \
        .option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_outbox(spark: SparkSession, root: str) -> DataFrame:
    return job_table(spark, root).rows()
