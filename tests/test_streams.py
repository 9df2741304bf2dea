"""Streams against their batch twins: several micro-batches, rows split
across files out of order, a restart from the checkpoint and a replayed
micro-batch."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from slotwise.operators.notifications import replay_notifications
from slotwise.sources.tables import read_table
from slotwise.streaming.admission import admission_outcomes, start_admission_stream
from slotwise.streaming.common import run_available
from slotwise.streaming.outbox import OutboxSink, current_outbox, job_table, start_outbox_stream
from slotwise.streaming.summary import SummarySink, current_summary, start_summary_stream, summary_tables
from tests.compare import rows_of_spark
from slotwise.plans import reference_sql
from tests.compare import rows_of_sql

JOB_COLS = ["dedupe_key", "site_id", "kind", "booking_id", "recipient_type", "recipient_external_id",
            "scheduled_for", "status", "last_error", "created_seq"]


def split_files(root: str, table: str, parts: int) -> list[str]:
    """Write the table's rows, shuffled across ``parts`` files."""
    t = pq.read_table(f"{root}/{table}.parquet")
    out = tempfile.mkdtemp(prefix="split-")
    order = sorted(range(t.num_rows), key=lambda i: (i * 7919) % t.num_rows)
    chunk = (len(order) + parts - 1) // parts
    paths = []
    for k in range(parts):
        path = f"{out}/part-{k}.parquet"
        pq.write_table(t.take(order[k * chunk:(k + 1) * chunk]), path)
        paths.append(path)
    return paths


def feed(paths: list[str]) -> str:
    folder = tempfile.mkdtemp(prefix="feed-")
    return folder


def add_files(folder: str, paths: list[str]) -> None:
    for p in paths:
        pq.write_table(pq.read_table(p), f"{folder}/{os.path.basename(p)}")


def test_outbox_stream_restart_equals_replay(spark, odd):
    parts = split_files(odd, "booking_changes", 4)
    src = feed(parts)
    out = tempfile.mkdtemp(prefix="outbox-")
    customers = read_table(spark, odd, "customers")
    add_files(src, parts[:2])
    run_available(start_outbox_stream(spark, src, customers, out, files_per_trigger=1))
    add_files(src, parts[2:])
    run_available(start_outbox_stream(spark, src, customers, out, files_per_trigger=1))
    got = sorted(rows_of_spark(current_outbox(spark, out).select(*JOB_COLS)), key=repr)
    expected = sorted(rows_of_spark(replay_notifications(read_table(spark, odd, "booking_changes"), customers)
                                    .select(*JOB_COLS)), key=repr)
    assert got == expected


def test_replayed_batch_overwrites_its_version(spark, odd):
    customers = read_table(spark, odd, "customers")
    changes = read_table(spark, odd, "booking_changes")
    out = tempfile.mkdtemp(prefix="outbox-")
    sink = OutboxSink(customers, out)
    sink(changes, 0)
    first = sorted(rows_of_spark(current_outbox(spark, out)), key=repr)
    sink(changes, 0)
    again = sorted(rows_of_spark(current_outbox(spark, out)), key=repr)
    assert first == again and len(first) > 0


def test_summary_stream_restart_equals_batch(spark, odd):
    parts = split_files(odd, "booking_changes", 3)
    src = feed(parts)
    out = tempfile.mkdtemp(prefix="summary-")
    add_files(src, parts[:1])
    run_available(start_summary_stream(spark, src, out, files_per_trigger=1))
    add_files(src, parts[1:])
    run_available(start_summary_stream(spark, src, out, files_per_trigger=1))
    got = sorted(rows_of_spark(current_summary(spark, out)), key=repr)
    _, expected = rows_of_sql(odd, reference_sql("live_daily_summary_stream"))
    assert got == sorted(expected, key=repr)


def test_a_batch_rewrites_only_the_buckets_of_its_bookings(spark, odd):
    customers, changes = read_table(spark, odd, "customers"), read_table(spark, odd, "booking_changes")
    one = changes.where("booking_id is not null").agg({"booking_id": "min"}).first()[0]
    out = tempfile.mkdtemp(prefix="outbox-")
    sink = OutboxSink(customers, out)
    sink(changes, 0)
    before, rows = job_table(spark, out), sorted(rows_of_spark(current_outbox(spark, out)), key=repr)
    sink(changes.where(F.col("booking_id") == one), 1)
    after = job_table(spark, out)
    assert sum(a != b for a, b in zip(before.folders, after.folders)) == 1
    assert sorted(rows_of_spark(current_outbox(spark, out)), key=repr) == rows

    out = tempfile.mkdtemp(prefix="summary-")
    sink = SummarySink(out)
    sink(changes, 0)
    before, rows = summary_tables(spark, out), sorted(rows_of_spark(current_summary(spark, out)), key=repr)
    sink(changes.where(F.col("booking_id") == one), 1)
    sink(changes.where("false"), 2)
    after = summary_tables(spark, out)
    assert sum(a != b for a, b in zip(before[0].folders, after[0].folders)) == 1
    assert sum(a != b for a, b in zip(before[1].folders, after[1].folders)) <= 2
    assert sorted(rows_of_spark(current_summary(spark, out)), key=repr) == rows


def test_admission_stream_never_redecides_after_restart(spark, odd):
    parts = split_files(odd, "requests", 2)
    src = feed(parts)
    out = tempfile.mkdtemp(prefix="admission-")
    tables = [read_table(spark, odd, t) for t in ("customers", "bookings", "closures", "time_blocks", "services")]
    add_files(src, parts[:1])
    run_available(start_admission_stream(spark, src, *tables, out, files_per_trigger=1))
    first = {r.request_id: r.outcome for r in admission_outcomes(spark, out).collect()}
    add_files(src, parts[1:])
    run_available(start_admission_stream(spark, src, *tables, out, files_per_trigger=1))
    rows = admission_outcomes(spark, out).collect()
    ids = [r.request_id for r in rows]
    assert len(ids) == len(set(ids))
    assert all({r.request_id: r.outcome for r in rows}[k] == v for k, v in first.items())
    staff = read_table(spark, odd, "requests").where("kind = 'staff_booking'").select("request_id").distinct().count()
    assert len(ids) == staff
    seats = {}
    for r in rows:
        if r.outcome == "accepted":
            seats[(r.site_id, r.booking_date, r.slot_min)] = seats.get((r.site_id, r.booking_date, r.slot_min), 0) + 1
    assert seats and max(seats.values()) <= 2


def test_closed_periods_cover_the_same_days_as_the_closures(spark):
    """Made-up closures: overlapping, nested, equal, touching, reversed and endless ones."""
    import datetime as dt

    from slotwise.operators.grid import closed_periods

    day = lambda k: dt.date(2025, 1, 1) + dt.timedelta(days=k)
    spans = [(1, 0, 9), (1, 2, 4), (1, 6, 12), (1, 13, 13), (1, 20, 15), (1, 30, 31), (1, 30, 31), (2, 3, 5)]
    rows = [(s, day(a), day(b)) for s, a, b in spans] + [(2, day(40), dt.date(9999, 12, 31)), (2, None, day(1))]
    found = closed_periods(spark.createDataFrame(rows, "site_id BIGINT, start_date DATE, end_date DATE")).collect()
    for site in (1, 2):
        for k in range(60):
            covered = any(s == site and a and a <= day(k) <= b for s, a, b in rows)
            assert sum(r.site_id == site and r.closed_from <= day(k) <= r.closed_to for r in found) == covered


def test_due_reminders_match_the_clock(spark, odd):
    import datetime as dt

    from slotwise.streaming.reminders import emitted_reminders, start_due_reminder_stream

    customers = read_table(spark, odd, "customers")
    changes = read_table(spark, odd, "booking_changes")
    replay = replay_notifications(changes, customers).where("kind like 'reminder%'").collect()
    clock = changes.agg({"received_at": "max"}).collect()[0][0] - dt.timedelta(minutes=10)

    out = tempfile.mkdtemp(prefix="reminders-")
    run_available(start_due_reminder_stream(spark, f"{odd}/booking_changes.parquet", customers, out))
    one = {r.dedupe_key: r.scheduled_for for r in emitted_reminders(spark, out).collect()}
    live = {r.dedupe_key: r.scheduled_for for r in replay if r.scheduled_for <= clock
            and (r.status == "pending" or r.superseded_at > r.scheduled_for)}
    assert one == live and one

    parts = split_files(odd, "booking_changes", 2)
    src = feed(parts)
    add_files(src, parts)
    out2 = tempfile.mkdtemp(prefix="reminders-")
    run_available(start_due_reminder_stream(spark, src, customers, out2, files_per_trigger=1))
    two = emitted_reminders(spark, out2).collect()
    keys = [r.dedupe_key for r in two]
    produced = {r.dedupe_key: r.scheduled_for for r in replay}
    assert len(keys) == len(set(keys)) and set(one) <= set(keys)
    assert all(r.dedupe_key in produced and r.scheduled_for <= r.emitted_at for r in two)


def test_only_a_cancellation_before_the_send_time_stops_a_reminder(spark):
    """Made-up changes: one booking cancelled before its 24-hour reminder is
    due, one after; in one micro-batch and in several the result is the same."""
    import datetime as dt

    from slotwise.sources.tables import SCHEMAS
    from slotwise.streaming.reminders import emitted_reminders, start_due_reminder_stream

    def change(booking, seq, at, status, old=None):
        day = dt.date(2025, 3, 10)
        return (booking, 1, seq, at, at, "UPDATE" if old else "INSERT", "c1", None, day if old else None,
                600 if old else None, old, day, 600, status)

    made, due = dt.datetime(2025, 3, 1, 9), dt.datetime(2025, 3, 9, 9)  # 10:00 in Rome is 09:00 UTC
    rows = [change("late", 0, made, "confirmed"), change("early", 0, made, "confirmed"),
            change("early", 1, due - dt.timedelta(hours=1), "cancelled", "confirmed"),
            change("late", 1, due + dt.timedelta(hours=6), "cancelled", "confirmed"),
            change("clock", 0, dt.datetime(2025, 3, 12), "cancelled")]
    customers = spark.createDataFrame([("c1", 1, "t", "Ada", "Rossi", "3331234567", True, False, made)], SCHEMAS["customers"])
    for size in (len(rows), 2):
        src, out = tempfile.mkdtemp(prefix="changes-"), tempfile.mkdtemp(prefix="reminders-")
        for k in range(0, len(rows), size):
            spark.createDataFrame(rows[k:k + size], SCHEMAS["booking_changes"]).coalesce(1).write.mode("append").parquet(src)
        run_available(start_due_reminder_stream(spark, src, customers, out, files_per_trigger=1))
        assert [(r.booking_id, r.kind) for r in emitted_reminders(spark, out).collect()] == [("late", "reminder_24h")]
