"""Batch jobs that write their changed tables as one committed version."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from slotwise.plans import contacts, intake, outbox, publish, reports
from slotwise.sources.sinks import latest_version, published_path, read_version
from slotwise.sources.tables import read_table


def test_staff_batch_writes_every_changed_table(spark, sf001):
    out = tempfile.mkdtemp(prefix="publish-")
    publish.publish_staff_bookings(spark, sf001, out, 1)
    assert latest_version(spark, out) == 1
    outcomes = read_version(spark, out, "outcomes")
    accepted = outcomes.where("outcome = 'accepted'").count()
    assert accepted > 0
    bookings = read_version(spark, out, "bookings")
    assert bookings.count() == read_table(spark, sf001, "bookings").count() + accepted
    changes = read_version(spark, out, "booking_changes")
    assert changes.count() == read_table(spark, sf001, "booking_changes").count() + accepted
    jobs = read_version(spark, out, "notification_jobs")
    old = read_table(spark, sf001, "notification_jobs")
    assert jobs.select("job_id").distinct().count() == jobs.count()
    assert jobs.select("dedupe_key").distinct().count() == jobs.count()
    new = jobs.join(old.select("job_id"), "job_id", "left_anti")
    top = old.agg(F.max("job_id")).collect()[0][0]
    ids = sorted(r.job_id for r in new.select("job_id").collect())
    assert ids == list(range(top + 1, top + 1 + len(ids))) and ids
    assert new.where("kind = 'new_booking'").count() == accepted


def test_rerun_writes_the_same_rows(spark, sf001):
    a, b = tempfile.mkdtemp(prefix="publish-"), tempfile.mkdtemp(prefix="publish-")
    publish.publish_registrations(spark, sf001, a, 1)
    publish.publish_registrations(spark, sf001, b, 1)
    ra = sorted(map(tuple, read_version(spark, a, "customers").collect()))
    rb = sorted(map(tuple, read_version(spark, b, "customers").collect()))
    assert ra == rb


def test_claim_run_writes_payload_lines(spark, sf001):
    out = tempfile.mkdtemp(prefix="publish-")
    publish.publish_claim_run(spark, sf001, out, 3)
    lines = spark.read.json(published_path(spark, out, "payloads")).collect()
    claimed = read_version(spark, out, "claimed")
    deliverable = claimed.where(F.col("resolution").isin("segment", "aliases")).count()
    assert len(lines) == deliverable
    assert all(r.payload.target_channel == "push" and r.idempotency_key for r in lines)


def test_tables_are_read_back_and_replays_leave_committed_files_alone(spark, scratch_dir):
    import glob

    import pytest

    from slotwise.sources.sinks import publish_version
    from slotwise.sources.tables import SCHEMAS, read_table

    rows = lambda *names: spark.createDataFrame([(n, None, None) for n in names], SCHEMAS["services"])
    rows("old").write.parquet(f"{scratch_dir}/services.parquet")
    assert [r.service for r in read_table(spark, scratch_dir, "services").collect()] == ["old"]
    publish_version(spark, scratch_dir, 1, {"services": rows("first")})
    files = set(glob.glob(f"{scratch_dir}/v=1/**/*.parquet", recursive=True))
    publish_version(spark, scratch_dir, 1, {"services": rows("again")})
    publish_version(spark, scratch_dir, 2, {"outcomes": rows("x")})
    assert files < set(glob.glob(f"{scratch_dir}/v=1/**/*.parquet", recursive=True))
    assert latest_version(spark, scratch_dir) == 2
    assert [r.service for r in read_table(spark, scratch_dir, "services").collect()] == ["again"]
    with pytest.raises(LookupError):
        read_version(spark, scratch_dir, "customers")


def test_no_pin_is_written(spark, sf0001):
    import glob

    import pyarrow.parquet as pq

    from slotwise.plans.intake import registration_intake
    from slotwise.session import checkpoint_root

    before = set(glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/**/*.parquet", recursive=True))
    assert registration_intake(spark, sf0001).count()
    new = set(glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/**/*.parquet", recursive=True)) - before
    names = {c for f in new for c in pq.read_schema(f).names}
    assert "phone" in names and not names & {"pin", "pin_confirm"}


def test_a_booking_moved_twice_in_a_batch_keeps_its_last_reminders(spark, odd, scratch_dir):
    from pyspark.sql import functions as F

    from slotwise.plans.publish import publish_reschedules

    publish_reschedules(spark, odd, scratch_dir, 1)
    live = read_version(spark, scratch_dir, "notification_jobs").where("kind like 'reminder%' and status = 'pending' and created_seq > 0")
    assert live.groupBy("booking_id", "kind").agg(F.count("*").alias("n"), F.max("created_at").alias("t")).where("n > 1 and t >= '2025-07-01'").count() == 0


@pytest.fixture()
def shop(request, scratch_dir):
    """A folder of its own with the small tables (or others), which jobs may publish to."""
    tables = request.getfixturevalue(getattr(request, "param", "sf0001"))
    for name in os.listdir(tables):
        os.symlink(f"{tables}/{name}", f"{scratch_dir}/{name}")
    return scratch_dir


CHANGED = {"customers": "customer_id", "bookings": "booking_id", "closures": "closure_id", "time_blocks": "block_id", "notification_jobs": "dedupe_key"}


@pytest.mark.parametrize("kind", ["staff_bookings", "customer_bookings", "reschedules", "cancellations", "registrations", "unavailability", "broadcasts"])
def test_a_batch_published_twice_is_applied_once(spark, shop, kind):
    job = getattr(publish, f"publish_{kind}")
    state = lambda: {n: sorted(map(str, read_table(spark, shop, n).collect())) for n in (*CHANGED, "booking_changes")}
    start = state()
    job(spark, shop, shop, 1)
    first = state()
    job(spark, shop, shop, 2)
    assert state() == first != start
    for name, key in CHANGED.items():
        assert read_table(spark, shop, name).groupBy(key).count().where("count > 1").isEmpty()


def test_outbox_refresh_takes_its_steps_in_order_and_adds_nothing_twice(spark, odd, scratch_dir):
    # an outbox made up for the test: cancelled reminders wait again, and half of the reminders to come are missing
    root, reminder = tempfile.mkdtemp(prefix="outbox-"), F.col("kind").startswith("reminder")
    read_table(spark, odd, "notification_jobs").withColumn("status", F.when(reminder & (F.col("status") == "cancelled"), "pending").otherwise(F.col("status"))) \
        .where(~(reminder & (F.col("scheduled_for") > "2025-07-01") & (F.col("job_id") % 2 == 0))).write.parquet(f"{root}/notification_jobs.parquet")
    for name in ("bookings", "customers", "booking_changes"):
        os.symlink(f"{odd}/{name}.parquet", f"{root}/{name}.parquet")
    stored = {r.job_id: r for r in read_table(spark, root, "notification_jobs").collect()}
    gone = {r.job_id for r in outbox.purge_orphan_jobs(spark, root).collect()}
    ended = {r.job_id: r.last_error for r in outbox.supersede_reminders(spark, root).collect()}
    back = {r.job_id: r.last_error for r in outbox.recover_stale_jobs(spark, root).collect() if r.job_id not in ended}
    new = {r.dedupe_key: r for r in outbox.outbox_backfill(spark, root).collect()}
    found = {r.job_id: r for r in publish.outbox_refresh(spark, root).collect()}
    assert gone and ended and back and new
    assert {i for i in found if i in stored} == stored.keys() - gone
    for i in stored.keys() - gone:
        expected = ("cancelled", ended[i]) if i in ended else ("pending", back[i]) if i in back else (stored[i].status, stored[i].last_error)
        assert (found[i].status, found[i].last_error) == expected
    added = [r for i, r in found.items() if i not in stored]
    assert {r.dedupe_key for r in added} == new.keys() and min(r.job_id for r in added) > max(stored)
    for r in added:
        assert r.dedupe_key[-8:-3] in r.message and r.message != r.title and (r.kind == "reminder_1h" or "Tomorrow" in r.message)
        assert (r.recipient_type, r.status, r.attempts, r.created_seq, r.claimed_at) == ("customer", "pending", 0, -1, None)
    publish.refresh_outbox(spark, root, scratch_dir, 1)
    for name in ("bookings", "customers", "booking_changes"):
        os.symlink(f"{root}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    again = publish.outbox_refresh(spark, scratch_dir)
    assert again.count() == len(found)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_each_move_cancels_the_reminders_before_it(spark, request, which, scratch_dir):
    from zoneinfo import ZoneInfo

    root = request.getfixturevalue(which)
    jobs = read_table(spark, root, "notification_jobs").collect()
    keys, live, seq = {j.dedupe_key for j in jobs}, {}, {}
    for j in jobs:
        if j.kind.startswith("reminder") and j.status in ("pending", "processing"):
            live.setdefault(j.booking_id, set()).add(j.dedupe_key)
    for c in read_table(spark, root, "booking_changes").collect():
        seq[c.booking_id] = max(seq.get(c.booking_id, 0), c.change_seq)
    reachable = {r.customer_id for r in contacts.push_audience(spark, root).where("external_id is not null").collect()}
    rows = sorted(publish.reschedule_changes(spark, root).collect(), key=lambda r: (r.changed_at, r.request_id))
    moved = {r.request_id for r in intake.reschedule_intake(spark, root).where("outcome = 'moved'").collect()}
    assert {r.request_id for r in rows} == moved and len(rows) == len(moved)
    for r in rows:
        assert r.superseded == sorted(live.get(r.booking_id, ()))
        seq[r.booking_id] = seq.get(r.booking_id, 0) + 1
        assert r.change_seq == seq[r.booking_id] and r.old_date == r.new_date and r.old_slot_min != r.new_slot_min
        live[r.booking_id], slot = set(), r.new_slot_min
        at = dt.datetime(r.new_date.year, r.new_date.month, r.new_date.day, slot // 60, slot % 60, tzinfo=ZoneInfo("Europe/Rome"))
        for prefix, lead in (("24h", 24), ("1h", 1)):
            key = f"{prefix}-{r.booking_id}-{r.new_date}-{slot // 60:02}:{slot % 60:02}:00"
            if at - dt.timedelta(hours=lead) > r.changed_at.replace(tzinfo=dt.timezone.utc) and r.customer_id in reachable and key not in keys:
                live[r.booking_id].add(key)
                keys.add(key)
    publish.publish_reschedules(spark, root, scratch_dir, 1)
    left = {}
    for j in read_version(spark, scratch_dir, "notification_jobs").where("kind like 'reminder%' and status in ('pending', 'processing')").collect():
        left.setdefault(j.booking_id, set()).add(j.dedupe_key)
    assert left == {b: k for b, k in live.items() if k}


def test_payloads_come_back_as_they_were_written(spark, sf001, scratch_dir):
    # a made-up notice with characters that need care in JSON lines
    text = 'line\nbreak\r\n "quoted" back\\slash \u2028 😀 {"a": 1}'
    jobs = read_table(spark, sf001, "notification_jobs").withColumn("message", F.lit(text))
    jobs.write.parquet(f"{scratch_dir}/notification_jobs.parquet")
    os.symlink(f"{sf001}/customers.parquet", f"{scratch_dir}/customers.parquet")
    found = {r.job_id: r for r in publish.payload_folder(spark, scratch_dir).collect()}
    claimed = {r.job_id: r for r in outbox.dispatch_claim_run(spark, scratch_dir).collect() if r.resolution in ("segment", "aliases")}
    assert found.keys() == claimed.keys() and found
    for i, r in found.items():
        assert r.content_it == r.content_en == text and r.kind == claimed[i].kind
        assert (r.external_ids or []) == claimed[i].external_ids and (r.segments is None) == (r.external_ids is not None)
        assert r.payload_keys == sorted(["app_id", "contents", "data", "headings", "include_aliases" if r.external_ids else "included_segments", "target_channel", "url"])


def test_walk_ins_are_written_with_their_origin(spark, odd):
    stored = {r.customer_id: r for r in read_table(spark, odd, "customers").collect()}
    merged = intake.upsert_walk_ins(spark, odd).collect()
    names = {r.customer_id: (r.first_name, r.last_name) for r in merged}
    rows = publish.walk_in_customer_snapshot(spark, odd).collect()
    assert {r.origin for r in rows} == {f"customer-{i}" for i in stored} | {f"request-{r.request_id}" for r in merged if r.action != "updated"}
    for r in rows:
        old = stored.get(r.customer_id)
        assert (r.first_name, r.last_name) == names.get(r.customer_id, old and (old.first_name, old.last_name))
        assert old is None or (r.phone, r.access_token, r.has_pin, r.is_admin) == (old.phone, old.access_token, old.has_pin, old.is_admin)
    assert len({r.access_token for r in rows}) == len({r.customer_id for r in rows}) == len(rows)


@pytest.mark.parametrize("shop", ["sf001"], indirect=True)
def test_merged_customers_keep_all_bookings(spark, shop):
    before, people = read_table(spark, shop, "bookings").collect(), {r.customer_id: r for r in read_table(spark, shop, "customers").collect()}
    groups = contacts.phone_duplicates(spark, shop).collect()
    stays = {i: min(g.customer_ids, key=lambda c: (not people[c].has_pin, c)) for g in groups for i in g.customer_ids}
    rows = {r.customer_id: r for r in contacts.merge_duplicate_customers(spark, shop, out=shop).collect()}
    assert groups and rows.keys() == people.keys() - {i for i, s in stays.items() if i != s}
    for g in groups:
        row = rows[stays[g.customer_ids[0]]]
        assert row.phone == g.phone_digits and row.is_admin == (g.admins > 0) and [*row.merged_ids] == [i for i in g.customer_ids if i != row.customer_id]
    owners = {b.booking_id: stays.get(b.customer_id, b.customer_id) for b in before}
    assert {b.booking_id: b.customer_id for b in read_table(spark, shop, "bookings").collect()} == owners
    assert all(r.bookings == sum(o == i for o in owners.values()) for i, r in rows.items())
    assert all(not r.merged_ids for r in contacts.merge_duplicate_customers(spark, shop, out=shop, version=2).collect())


def test_forgotten_customers_leave_figures_but_no_names(spark, shop):
    revenue = lambda: sorted(map(str, reports.site_revenue_by_month(spark, shop).collect()))
    before, people = revenue(), {r.customer_id: r for r in read_table(spark, shop, "customers").collect()}
    recent = {b.customer_id for b in read_table(spark, shop, "bookings").collect() if b.booking_date >= dt.date(2025, 1, 1)}
    gone = {i for i, c in people.items() if not c.is_admin and c.created_at < dt.datetime(2025, 1, 1) and i not in recent}
    record = contacts.forget_inactive_customers(spark, shop, out=shop).collect()
    assert {r.row_id for r in record if r.table_name == "customers"} == gone and gone
    assert {r.table_name for r in record} == {"customers", "bookings", "notification_jobs"}
    for c in read_table(spark, shop, "customers").collect():
        assert (c.first_name, c.last_name, c.phone) == (("", "", None) if c.customer_id in gone else people[c.customer_id][3:6])
    theirs = read_table(spark, shop, "bookings").where(F.col("customer_id").isin(*gone))
    left = read_table(spark, shop, "notification_jobs").join(theirs.select("booking_id"), "booking_id", "left_semi")
    assert theirs.where("notes is not null").isEmpty() and left.where("message <> '' or recipient_external_id is not null or last_error is not null").isEmpty()
    assert revenue() == before and contacts.forget_inactive_customers(spark, shop, out=shop, version=2).isEmpty()


def test_tables_written_from_the_log(spark, shop):
    publish.publish_logged_jobs(spark, shop, shop, 1)
    assert outbox.enqueue_jobs(spark, shop).isEmpty()
    publish.publish_rebuilt_outbox(spark, shop, shop, 2)
    replayed = {r.dedupe_key: (r.status, r.last_error) for r in outbox.notification_replay(spark, shop).collect()}
    assert {r.dedupe_key: (r.status, r.last_error) for r in read_table(spark, shop, "notification_jobs").where("booking_id is not null").collect()} == replayed
    publish.publish_admin_grants(spark, shop, shop, 3)
    assert contacts.grant_admins(spark, shop).where("granted").isEmpty()
    publish.publish_distinct_changes(spark, shop, shop, 4)
    assert reports.change_log_dedupe(spark, shop).where("copies > 1").isEmpty()
