"""Typed reads of the snapshot tables, request ingestion and writers."""

from slotwise.sources.tables import SCHEMAS, read_table, load_tables
from slotwise.sources.requests import ingest_requests, BODY_FIELDS

__all__ = ["SCHEMAS", "read_table", "load_tables", "ingest_requests", "BODY_FIELDS"]
