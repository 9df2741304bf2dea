"""The replay of all requests against one request after another."""

import datetime as dt
from collections import Counter

import pytest

from slotwise.operators.validation import with_pin_problem
from slotwise.plans import replay
from slotwise.sources.requests import ingest_requests
from slotwise.sources.tables import read_table
from tests.sequential import Shop

UTC = dt.timezone.utc


def shop_and_log(spark, root):
    tables = {n: [r.asDict() for r in read_table(spark, root, n).collect()]
              for n in ("customers", "bookings", "closures", "time_blocks", "services", "admin_grants", "broadcast_results")}
    log = [r.asDict() for r in with_pin_problem(ingest_requests(read_table(spark, root, "requests"))).collect()]
    for r in log:
        r["requested_at"], r["received_at"] = (r[c].replace(tzinfo=UTC) for c in ("requested_at", "received_at"))
    return Shop(**tables), sorted(log, key=lambda r: (r["requested_at"], r["request_id"]))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_replay_and_agenda_equal_one_request_after_another(spark, request, which):
    root = request.getfixturevalue(which)
    shop, log = shop_and_log(spark, root)
    expected = {r["request_id"]: shop.apply(r) for r in log}
    found = {r.request_id: r.outcome for r in replay.request_log_replay(spark, root).collect()}
    wrong = [(i, log_kind(log, i), expected[i], found.get(i)) for i in expected if found.get(i) != expected[i]]
    assert not wrong and len(found) == len(expected), (len(wrong), wrong[:5])
    agenda = Counter()
    for b in shop.bookings.values():
        c = shop.people.get(b["customer_id"])
        if c and b["status"] == "confirmed":
            phone = "" if (c["phone"] or "MANUAL-").startswith("MANUAL-") else c["phone"]
            agenda[b["site_id"], b["booking_date"], b["slot_min"], c["first_name"], c["last_name"], phone, b["service"], b["price"], b["booking_source"], b["notes"] or ""] += 1
    rows = replay.agenda_after_requests(spark, root).collect()
    assert Counter(tuple(r[:3] + r[4:]) for r in rows) == agenda
    assert len({r.booking_id for r in rows}) == len(rows)


def log_kind(log, request_id):
    return next(r["kind"] for r in log if r["request_id"] == request_id)


def test_successive_runs_apply_each_request_once(spark, sf001):
    shop, log = shop_and_log(spark, sf001)
    cut, expected = dt.datetime(2025, 7, 8, tzinfo=UTC), {}
    for run in (1, 2):
        for r in log:
            if r["request_id"] not in expected and (run == 2 or r["received_at"] < cut):
                expected[r["request_id"]] = (run, shop.apply(r))
    found = {r.request_id: (r.run, r.outcome, r.new_rows) for r in replay.incremental_request_runs(spark, sf001).collect()}
    assert found == {i: (*e, shop.rows[i]) for i, e in expected.items()}
