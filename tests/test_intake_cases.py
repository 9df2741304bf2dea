"""Boundary cases of the admission rules on small hand-built tables.
Every name, phone and token below is made up for the test."""

import datetime as dt
import json
from decimal import Decimal

from slotwise.operators import agenda, availability, contacts, intake, validation
from slotwise.sources.requests import ingest_requests
from slotwise.sources.tables import SCHEMAS

UTC = dt.timezone.utc
AT = dt.datetime(2024, 3, 1, 8, 0, tzinfo=UTC)


def frame(spark, table, rows):
    cols = [c.split()[0] for c in SCHEMAS[table].split(", ")]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], SCHEMAS[table])


def customers(spark, extra=()):
    base = [dict(customer_id="admin", site_id=1, access_token="staff-token", first_name="Sara", last_name="Neri",
                 phone="5551234567", has_pin=True, is_admin=True, created_at=AT),
            dict(customer_id="walk", site_id=1, access_token="walk-token", first_name="Ugo", last_name="Bassi",
                 phone="5550000099", has_pin=False, is_admin=False, created_at=AT)]
    return frame(spark, "customers", base + list(extra))


def services(spark):
    return spark.createDataFrame([("Taglio", Decimal("17.00"), 40), ("Barba", Decimal("5.00"), 20)], SCHEMAS["services"])


def requests(spark, kind, bodies, start=1):
    rows = [dict(request_id=start + i, site_id=1, kind=kind, requested_at=AT + dt.timedelta(minutes=i),
                 received_at=AT + dt.timedelta(minutes=i), body=b if isinstance(b, str) or b is None else json.dumps(b))
            for i, b in enumerate(bodies)]
    return ingest_requests(frame(spark, "requests", rows))


def staff(date, time, service="Taglio", phone="5557654321", first="Lia", last="Conti"):
    return {"p_access_token": "staff-token", "p_first_name": first, "p_last_name": last, "p_phone": phone,
            "p_service": service, "p_booking_date": date, "p_booking_time": time, "p_notes": None}


def run_staff(spark, bodies, bookings=(), closures=(), blocks=()):
    out = intake.staff_booking_intake(
        requests(spark, "staff_booking", bodies), customers(spark), frame(spark, "bookings", list(bookings)),
        frame(spark, "closures", list(closures)), frame(spark, "time_blocks", list(blocks)), services(spark))
    return out, [r.outcome for r in out["outcomes"].orderBy("request_id").collect()]


def test_phone_and_name_cleaning(spark):
    rows = [dict(customer_id=f"c{i}", site_id=1, access_token=f"t{i}", first_name=f, last_name="Rossi", phone=p,
                 has_pin=False, is_admin=False, created_at=AT)
            for i, (p, f) in enumerate([("+39 555-000 0001", " d'angelo "), ("1234567", "ANNA-MARIA"),
                                         ("12345678", " x "), ("1" * 15, "élia"), ("1" * 16, "Élia")])]
    got = {r.customer_id: r for r in contacts.clean_contacts(frame(spark, "customers", rows)).collect()}
    assert got["c0"].phone_digits == "395550000001" and got["c0"].first_clean == "D'Angelo"
    assert got["c1"].first_clean == "Anna-Maria"
    assert [got[f"c{i}"].phone_ok for i in range(1, 5)] == [False, True, True, False]
    assert not got["c2"].names_ok and got["c3"].first_clean == "Élia"


def test_opening_hours(spark):
    times = ["08:30", "09:00", "09:15", "19:30", "20:00", "9:00", "09:00:30", "10:00:00", None]
    parsed = requests(spark, "staff_booking", [staff("2024-03-05", t) for t in times])
    got = [r.verdict for r in validation.check_opening_hours(parsed).orderBy("request_id").collect()]
    assert got == ["bad_time", "ok", "bad_time", "ok", "bad_time", "ok", "bad_time", "ok", "missing_field"]


def test_rule_order_and_closures_blocks(spark):
    closures = [dict(closure_id="cl", site_id=1, start_date=dt.date(2024, 3, 5), end_date=dt.date(2024, 3, 7),
                     created_at=AT)]
    blocks = [dict(block_id="bl", site_id=1, block_date=dt.date(2024, 3, 12), start_min=600, end_min=660,
                   created_at=AT)]
    bodies = [staff("2024-03-04", "10:00", service="Colore"),   # unknown service on a Monday
              staff("2024-03-05", "10:00"), staff("2024-03-07", "10:00"), staff("2024-03-08", "10:00"),
              staff("2024-03-12", "10:00"), staff("2024-03-12", "10:30"), staff("2024-03-12", "11:00")]
    _, got = run_staff(spark, bodies, closures=closures, blocks=blocks)
    assert got == ["bad_service", "closure", "closure", "accepted", "blocked", "blocked", "accepted"]


def test_closures_without_end_cover_every_later_day(spark):
    closures = [dict(closure_id=f"c{i}", site_id=1, start_date=dt.date(2024, 3, 6), end_date=dt.date(9999, 12, 31),
                     created_at=AT) for i in range(50)]
    _, got = run_staff(spark, [staff("2024-03-05", "10:00"), staff("2024-03-06", "10:00"), staff("2025-03-06", "10:00")],
                       closures=closures)
    assert got == ["accepted", "closure", "closure"]
    booked = frame(spark, "bookings", [
        dict(booking_id=f"b{i}", site_id=1, customer_id="walk", service="Taglio", price=Decimal("17.00"), booking_date=day,
             slot_min=600, status="confirmed", booking_source="salon", created_at=AT)
        for i, day in enumerate([dt.date(2024, 3, 5), dt.date(2024, 3, 6), dt.date(2030, 1, 1)])])
    found = availability.closure_conflicts(booked, frame(spark, "closures", closures)).collect()
    assert {r.booking_id: r.closures for r in found} == {"b1": 50, "b2": 50}


def test_capacity_counts_confirmed_only(spark):
    day = dt.date(2024, 3, 13)
    booked = [dict(booking_id=f"b{i}", site_id=1, customer_id="walk", service="Taglio", price=Decimal("17.00"),
                   booking_date=day, slot_min=600, status=s, booking_source="customer", created_at=AT)
              for i, s in enumerate(["confirmed", "cancelled"])]
    bodies = [staff("2024-03-13", "10:00", first="x"), staff("2024-03-13", "10:00"), staff("2024-03-13", "10:00")]
    _, got = run_staff(spark, bodies, bookings=booked)
    assert got == ["bad_first_name", "accepted", "slot_full"]


def test_walk_ins_without_phone_are_separate_customers(spark):
    bodies = [staff("2024-03-13", "10:00", phone=""), staff("2024-03-13", "11:00", phone=""),
              staff("2024-03-14", "10:00", phone="555 000 0099", first="  ugo ", last="BASSI"),
              staff("2024-03-14", "11:00", phone="555-765-4322"), staff("2024-03-14", "12:00", phone="5557654322")]
    out, got = run_staff(spark, bodies)
    assert got == ["accepted"] * 5
    merged = {r.request_id: r for r in out["merged_customers"].collect()}
    assert merged[1].action == merged[2].action == "inserted_no_phone"
    assert merged[1].customer_id != merged[2].customer_id and merged[1].phone.startswith("MANUAL-")
    assert len(merged[1].phone) == len("MANUAL-") + 32
    assert merged[3].action == "updated" and merged[3].customer_id == "walk" and merged[3].first_name == "Ugo"
    assert (merged[4].action, merged[5].action) == ("inserted", "updated")
    assert merged[4].customer_id == merged[5].customer_id
    assert out["customers"].count() == 2 + 3


def test_registration_claim_then_refuse(spark):
    body = {"p_first_name": "ugo", "p_last_name": "bassi", "p_phone": "555 000 0099", "p_pin": "1234",
            "p_pin_confirm": "1234"}
    bad_pin = dict(body, p_pin="12a4", p_pin_confirm="12a4")
    mismatch = dict(body, p_pin_confirm="4321")
    grants = spark.createDataFrame([], SCHEMAS["admin_grants"])
    out = intake.registration_intake(requests(spark, "registration", [body, body, bad_pin, mismatch]),
                                     customers(spark), grants)
    got = [(r.outcome, r.customer_id) for r in out["outcomes"].orderBy("request_id").collect()]
    assert got == [("claimed", "walk"), ("already_registered", "walk"), ("bad_pin", None), ("pin_mismatch", None)]
    walk = out["customers"].where("customer_id = 'walk'").collect()[0]
    assert walk.has_pin and walk.first_name == "Ugo"


def test_broadcast_lengths(spark):
    def body(title):
        return {"access_token": " staff-token ", "title": title, "message": "Avviso ai clienti", "url": None}
    titles = ["ab", "abc", "a" * 60, "a" * 61, "\U0001F600" * 31, "  abc  "]
    got = [r.verdict for r in validation.validate_broadcasts(requests(spark, "broadcast", [body(t) for t in titles]))
           .orderBy("request_id").collect()]
    assert got == ["missing_field", "ok", "ok", "too_long", "too_long", "ok"]


def test_own_seat_and_next_client(spark):
    day = dt.date(2025, 7, 1)
    rows = [dict(booking_id=b, site_id=1, customer_id="walk", service="Taglio", price=Decimal("17.00"),
                 booking_date=day, slot_min=m, status="confirmed", booking_source="salon",
                 created_at=AT + dt.timedelta(minutes=i))
            for i, (b, m) in enumerate([("a", 720), ("b", 720), ("c", 750)])]
    bookings = frame(spark, "bookings", rows)
    opts = {(r.booking_id, r.slot_min): r for r in availability.reschedule_options(
        bookings, as_of=dt.datetime(2025, 6, 30, tzinfo=UTC)).collect()}
    assert opts[("a", 720)].selectable and opts[("a", 720)].is_current and opts[("a", 720)].taken == 1
    assert not opts[("c", 720)].selectable
    # 12:00:40 in Rome is 10:00:40 UTC in summer.
    nxt = agenda.next_client(bookings, customers(spark), as_of=dt.datetime(2025, 7, 1, 10, 0, 40, tzinfo=UTC)).collect()
    assert [(r.booking_id, r.slot_min) for r in nxt] == [("a", 720)]


def test_malformed_bodies_never_fail(spark):
    # Deliberately broken bodies, made up for the test.
    bodies = [None, "", "[1, 2]", '{"p_booking_date": "2024-02-30"', '{"p_booking_date": "2024-02-30", "p_booking_time": 900}']
    got = requests(spark, "staff_booking", bodies).orderBy("request_id").collect()
    assert [r.parse_status for r in got] == ["malformed"] * 4 + ["ok"]
    assert got[4].bad_fields == ["p_booking_date", "p_booking_time"] and got[4].booking_date is None


def test_bodies_must_be_one_json_object(spark):
    """Made-up bodies: text after the object breaks it, repeated keys don't."""
    from slotwise.sources.requests import ingest_requests

    bodies = ['{"p_phone":"1"} x', '{"p_phone":"1","p_phone":"2"}', '{"p_phone":"3"},0', '{"p_phone":"4"},0],[1', ' {"p_phone":"5"} ', "[1]", "", None]
    rows = spark.createDataFrame([(i, 1, "registration", None, None, b) for i, b in enumerate(bodies)],
                                 "request_id BIGINT, site_id BIGINT, kind STRING, requested_at TIMESTAMP, received_at TIMESTAMP, body STRING")
    found = {r.request_id: (r.parse_status, r.phone) for r in ingest_requests(rows).collect()}
    assert {i: p for i, (s, p) in found.items() if s == "ok"} == {1: "2", 4: "5"}


def test_code_of_the_body_parser_is_small_enough_to_compile(spark, tmp_path):
    """The JVM never compiles a method of more than 8,000 bytes, so it would stay slow on every row."""
    from slotwise.sources.requests import parse_bodies

    frame(spark, "requests", []).write.parquet(f"{tmp_path}/requests")
    plan = parse_bodies(spark.read.parquet(f"{tmp_path}/requests"))._jdf.queryExecution().executedPlan()
    parts = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$").codegenStringSeq(plan)
    sizes = [parts.apply(i)._3().maxMethodCodeSize() for i in range(parts.size())]
    assert sizes and 0 < max(sizes) <= 8000


def test_body_fields_that_fail_their_rule_are_named(spark):
    """Made-up bodies with values of wrong types, dates and times."""
    bodies = [{"p_booking_time": "9:30", "p_new_time": "23:59:00", "p_start_time": "24:00", "p_end_time": "10:00:01", "p_start_date": "2024-02-30"},
              {"p_phone": 5, "p_notes": None, "p_reason": {"a": "b"}, "title": 7, "p_service": "Taglio|17"}]
    first, second = requests(spark, "staff_booking", bodies).orderBy("request_id").collect()
    assert (first.booking_time_min, first.new_time_min, first.start_time_min, first.end_time_min, first.start_date) == (570, 1439, None, None, None)
    assert first.bad_fields == ["p_end_time", "p_start_date", "p_start_time"]
    assert (second.phone, second.notes, second.reason, second.title, second.service) == (None, None, None, None, "Taglio")
    assert second.bad_fields == ["p_phone", "p_reason"]
