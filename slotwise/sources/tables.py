"""Declared schemas of the snapshot tables and a typed, projected read.

Reading with an explicit schema avoids inference, and selecting columns and
filters on the returned DataFrame lets Catalyst push both into the Parquet
scan (``ReadSchema`` and ``PushedFilters`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotwise.sources.sinks import published_path, read_all_versions

SCHEMAS: dict[str, str] = {
    "customers": (
        "customer_id STRING, site_id BIGINT, access_token STRING, first_name STRING, last_name STRING, "
        "phone STRING, has_pin BOOLEAN, is_admin BOOLEAN, created_at TIMESTAMP"
    ),
    "bookings": (
        "booking_id STRING, site_id BIGINT, customer_id STRING, service STRING, price DECIMAL(10,2), "
        "booking_date DATE, slot_min INT, status STRING, booking_source STRING, notes STRING, "
        "created_at TIMESTAMP"
    ),
    "booking_changes": (
        "booking_id STRING, site_id BIGINT, change_seq BIGINT, changed_at TIMESTAMP, received_at TIMESTAMP, "
        "op STRING, customer_id STRING, price DECIMAL(10,2), old_date DATE, old_slot_min INT, "
        "old_status STRING, new_date DATE, new_slot_min INT, new_status STRING"
    ),
    "notification_jobs": (
        "job_id BIGINT, site_id BIGINT, kind STRING, booking_id STRING, recipient_type STRING, "
        "recipient_external_id STRING, title STRING, message STRING, scheduled_for TIMESTAMP, "
        "status STRING, attempts INT, claimed_at TIMESTAMP, sent_at TIMESTAMP, "
        "provider_message_id STRING, last_error STRING, dedupe_key STRING, created_at TIMESTAMP, "
        "created_seq BIGINT"
    ),
    "delivery_results": (
        "job_id BIGINT, run_id STRING, ok BOOLEAN, provider_message_id STRING, error STRING"
    ),
    "requests": (
        "request_id BIGINT, site_id BIGINT, kind STRING, requested_at TIMESTAMP, received_at TIMESTAMP, "
        "body STRING"
    ),
    "broadcast_results": (
        "request_id BIGINT, ok BOOLEAN, provider_message_id STRING, recipients INT, error STRING"
    ),
    "closures": (
        "closure_id STRING, site_id BIGINT, start_date DATE, end_date DATE, reason STRING, "
        "created_at TIMESTAMP"
    ),
    "time_blocks": (
        "block_id STRING, site_id BIGINT, block_date DATE, start_min INT, end_min INT, reason STRING, "
        "created_at TIMESTAMP"
    ),
    "admin_grants": "site_id BIGINT, phone STRING, granted_at TIMESTAMP",
    "services": "service STRING, price DECIMAL(10,2), advertised_min INT",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one table with its declared schema, optionally projected: its
    newest state published under ``root``, or else the snapshot there."""
    path = published_path(spark, root.rstrip("/"), name) or table_path(root, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return df.select(*columns) if columns else df


DECISIONS = "decided_requests"


def undecided(spark: SparkSession, root: str, requests: DataFrame) -> DataFrame:
    """The requests that no batch published under ``root`` has decided yet.  Each
    batch records its requests in the commit that changes the tables, so a log
    can be read again without applying anything twice."""
    decided = read_all_versions(spark, root.rstrip("/"), DECISIONS)
    return requests if decided is None else requests.join(decided.select("request_id"), "request_id", "left_anti").select(requests.columns)


def load_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}
