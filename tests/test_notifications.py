"""Hand-built change logs: the lifecycle and move-back scenarios, reminder
timing, stale claims and the retry ladder.  All names and phones are made up."""

import datetime as dt

from pyspark.sql import functions as F

from slotwise.operators import dispatch as dp
from slotwise.operators import notifications as nt
from slotwise.sources.tables import SCHEMAS

UTC = dt.timezone.utc


def customers(spark):
    rows = [("c1", 1, "tok1", "Anna", "Rossi", "5550000001", True, False, dt.datetime(2024, 1, 1, tzinfo=UTC))]
    return spark.createDataFrame(rows, SCHEMAS["customers"])


def change(seq, at, op, old, new, status_old, status_new):
    return ("b1", 1, seq, at, at, op, "c1", None,
            old[0] if old else None, old[1] if old else None, status_old, new[0], new[1], status_new)


def changes(spark, rows):
    df = spark.createDataFrame(rows, SCHEMAS["booking_changes"].replace("price DECIMAL(10,2)", "price STRING"))
    return df.withColumn("price", F.col("price").cast("decimal(10,2)"))


D = dt.date(2024, 3, 5)  # a Tuesday
T0 = dt.datetime(2024, 2, 20, 10, 0, tzinfo=UTC)


def test_create_move_cancel_lifecycle(spark):
    log = changes(spark, [
        change(0, T0, "INSERT", None, (D, 600), None, "confirmed"),
        change(1, T0 + dt.timedelta(hours=1), "UPDATE", (D, 600), (D, 660), "confirmed", "confirmed"),
        change(2, T0 + dt.timedelta(hours=2), "UPDATE", (D, 660), (D, 660), "confirmed", "cancelled"),
        change(2, T0 + dt.timedelta(hours=2), "UPDATE", (D, 660), (D, 660), "confirmed", "cancelled"),
    ])
    out = nt.replay_notifications(log, customers(spark)).collect()
    assert len(out) == 9
    pending = [r for r in out if r.status == "pending"]
    cancelled = [r for r in out if r.status == "cancelled"]
    assert len(pending) == 5 and all(not r.kind.startswith("reminder") for r in pending)
    assert len(cancelled) == 4 and all(r.kind.startswith("reminder") for r in cancelled)
    reasons = {(r.dedupe_key.split("-")[0], r.created_seq): r.last_error for r in cancelled}
    assert reasons[("24h", 0)] == "superseded by a new time"
    assert reasons[("24h", 1)] == "booking cancelled"


def test_move_back_leaves_no_live_reminder(spark):
    log = changes(spark, [
        change(0, T0, "INSERT", None, (D, 600), None, "confirmed"),
        change(1, T0 + dt.timedelta(hours=1), "UPDATE", (D, 600), (D, 660), "confirmed", "confirmed"),
        change(2, T0 + dt.timedelta(hours=2), "UPDATE", (D, 660), (D, 600), "confirmed", "confirmed"),
    ])
    out = nt.replay_notifications(log, customers(spark)).collect()
    assert len(out) == 9
    assert not [r for r in out if r.kind.startswith("reminder") and r.status == "pending"]


def test_reminder_times_and_edge(spark):
    # 10:00 in Rome on 2024-03-05 is 09:00 UTC.
    booked = dt.datetime(2024, 2, 27, 9, 0, tzinfo=UTC)
    log = changes(spark, [change(0, booked, "INSERT", None, (D, 600), None, "confirmed")])
    rem = {r.kind: r.scheduled_for for r in nt.schedule_reminders(nt.classify_changes(log, customers(spark))).collect()}
    assert rem["reminder_24h"] == dt.datetime(2024, 3, 4, 9, 0)
    assert rem["reminder_1h"] == dt.datetime(2024, 3, 5, 8, 0)
    exactly = changes(spark, [change(0, dt.datetime(2024, 3, 4, 9, 0, tzinfo=UTC), "INSERT", None, (D, 600), None, "confirmed")])
    kinds = [r.kind for r in nt.schedule_reminders(nt.classify_changes(exactly, customers(spark))).collect()]
    assert kinds == ["reminder_1h"]


def jobs(spark, rows):
    base = dict(site_id=1, kind="new_booking", booking_id=None, recipient_type="all", recipient_external_id=None,
                title="t", message="m", scheduled_for=dt.datetime(2025, 6, 30, tzinfo=UTC), status="pending",
                attempts=0, claimed_at=None, sent_at=None, provider_message_id=None, last_error=None,
                created_at=dt.datetime(2025, 6, 1, tzinfo=UTC), created_seq=-1)
    full = []
    for r in rows:
        d = dict(base, **r)
        d.setdefault("dedupe_key", f"k{d['job_id']}")
        full.append(d)
    cols = [c.split()[0] for c in SCHEMAS["notification_jobs"].split(", ")]
    return spark.createDataFrame([tuple(d[c] for c in cols) for d in full], SCHEMAS["notification_jobs"])


def test_stale_claim_boundary(spark):
    as_of = dt.datetime(2025, 7, 1, tzinfo=UTC)
    j = jobs(spark, [
        dict(job_id=1, status="processing", claimed_at=as_of - dt.timedelta(minutes=10)),
        dict(job_id=2, status="processing", claimed_at=as_of - dt.timedelta(minutes=10, seconds=1), last_error="x"),
    ])
    out = {r.job_id: r for r in dp.recover_stale_jobs(j, as_of=as_of).collect()}
    assert not out[1].recovered and out[1].status == "processing"
    assert out[2].recovered and out[2].status == "pending" and out[2].claimed_at is None
    assert out[2].last_error == "x\nrecovered after processing timeout"


def test_retry_ladder_and_missing_recipient(spark):
    as_of = dt.datetime(2025, 7, 1, tzinfo=UTC)
    j = jobs(spark, [dict(job_id=i, status="processing", attempts=i, claimed_at=as_of) for i in range(5)]
             + [dict(job_id=9, status="processing", recipient_type="customer")])
    results = spark.createDataFrame(
        [(i, "r1", False, None, "provider 500") for i in range(5)] + [(9, "r1", False, None, "missing_recipient"),
                                                                    (9, "r1", False, None, "missing_recipient")],
        SCHEMAS["delivery_results"])
    out = {r.job_id: r for r in dp.apply_delivery_results(j, results, as_of=as_of).collect()}
    for i in range(4):
        assert out[i].outcome == "retry" and out[i].status == "pending"
        assert out[i].scheduled_for == dt.datetime(2025, 7, 1, 0, i + 1)
    assert out[4].outcome == "failed" and out[4].attempts == 5
    assert out[9].outcome == "skipped" and out[9].status == "failed" and out[9].attempts == 1
    summary = dp.dispatch_summary(dp.apply_delivery_results(j, results, as_of=as_of)).collect()[0]
    assert (summary.claimed, summary.sent, summary.failed, summary.skipped) == (6, 0, 5, 1)


def test_due_limit_clamp():
    from slotwise.policy import DEFAULT_POLICY
    assert [DEFAULT_POLICY.clamp_limit(x) for x in (None, 0, 500)] == [50, 1, 100]


def test_revive_gives_move_back_live_reminders(spark):
    log = changes(spark, [
        change(0, T0, "INSERT", None, (D, 600), None, "confirmed"),
        change(1, T0 + dt.timedelta(hours=1), "UPDATE", (D, 600), (D, 660), "confirmed", "confirmed"),
        change(2, T0 + dt.timedelta(hours=2), "UPDATE", (D, 660), (D, 600), "confirmed", "confirmed"),
    ])
    out = nt.replay_notifications(log, customers(spark), revive=True).collect()
    live = [r for r in out if r.kind.startswith("reminder") and r.status == "pending"]
    assert len(live) == 2 and all(r.created_seq == 2 for r in live)
