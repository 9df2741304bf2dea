"""Rebooking, waits and lost demand against plain sequential versions."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from slotwise.operators.planning import expected_waits
from slotwise.plans import intake, planning
from slotwise.sources.tables import SCHEMAS, read_table

UTC = dt.timezone.utc


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stranded_bookings_take_the_earliest_free_seats(spark, request, which):
    from zoneinfo import ZoneInfo

    root = request.getfixturevalue(which)
    after = intake.apply_unavailability(spark, root)
    closures, blocks, bookings = (df.collect() for df in (after["closures"], after["time_blocks"], read_table(spark, root, "bookings").where("status = 'confirmed'")))
    today, end = dt.date(2025, 7, 1), dt.date(2025, 7, 31)
    shut, blocked, taken = set(), defaultdict(list), defaultdict(int)
    for c in closures:
        day = max(c.start_date, today)
        while day <= min(c.end_date, end):
            shut.add((c.site_id, day))
            day += dt.timedelta(1)
    for b in blocks:
        blocked[b.site_id, b.block_date].append((b.start_min, b.end_min))
    refused = lambda site, day, slot: (site, day) in shut or any(a <= slot < z for a, z in blocked[site, day])
    for b in bookings:
        taken[b.site_id, b.booking_date, b.slot_min] += 1
    expected = {}
    for b in sorted((b for b in bookings if b.booking_date >= today and refused(b.site_id, b.booking_date, b.slot_min)),
                    key=lambda b: (b.site_id, b.booking_date, b.slot_min, b.booking_id)):
        expected[b.booking_id] = (None, None)
        for day in (b.booking_date + dt.timedelta(i) for i in range((end - b.booking_date).days + 1)):
            found = next((slot for slot in range(540, 1171, 30) if (day, slot) > (b.booking_date, b.slot_min) and day.isoweekday() not in (1, 7)
                          and not refused(b.site_id, day, slot) and taken[b.site_id, day, slot] < 2
                          and dt.datetime(day.year, day.month, day.day, slot // 60, slot % 60, tzinfo=ZoneInfo("Europe/Rome")) > dt.datetime(2025, 7, 1, tzinfo=UTC)), None)
            if found:
                taken[b.site_id, day, found] += 1
                expected[b.booking_id] = (day, found)
                break
    assert {r.booking_id: (r.new_date, r.new_slot_min) for r in planning.stranded_rebooking_plan(spark, root).collect()} == expected and expected


def test_waits_follow_the_two_places(spark, sf001):
    minutes = {r.service: r.advertised_min for r in read_table(spark, sf001, "services").collect()}
    days, expected = defaultdict(list), {}
    for b in read_table(spark, sf001, "bookings").where("status = 'confirmed'").collect():
        days[b.site_id, b.booking_date].append((b.slot_min, b.created_at, b.booking_id, minutes.get(b.service, 30)))
    for rows in days.values():
        places = [0, 0]
        for slot, _, booking, length in sorted(rows):
            places.sort()
            start = max(slot, places[0])
            places[0], expected[booking] = start + length, (start, start - slot)
    assert {r.booking_id: (r.start_min, r.wait_min) for r in planning.expected_waits(spark, sf001).collect()} == expected


def test_waits_push_later_customers_back(spark):
    day, made = dt.date(2025, 7, 8), dt.datetime(2025, 7, 1)
    rows = [(f"b{i}", 1, "c", service, None, day, slot, status, "salon", None, made + dt.timedelta(minutes=i))
            for i, (service, slot, status) in enumerate([("long", 540, "confirmed"), ("long", 540, "confirmed"), ("other", 570, "confirmed"),
                                                         ("long", 570, "cancelled"), ("other", 570, "confirmed"), ("other", 585, "confirmed")])]
    services = spark.createDataFrame([("long", None, 60)], SCHEMAS["services"])
    found = {r.booking_id: (r.start_min, r.wait_min) for r in expected_waits(spark.createDataFrame(rows, SCHEMAS["bookings"]), services).collect()}
    assert found == {"b0": (540, 0), "b1": (540, 0), "b2": (600, 30), "b4": (600, 30), "b5": (630, 45)}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_lost_demand_counts_unbroken_searches(spark, request, which):
    root = request.getfixturevalue(which)
    prices = {r.service: r.price for r in read_table(spark, root, "services").collect()}
    when = {r.request_id: r.requested_at for r in read_table(spark, root, "requests").collect()}
    rows = defaultdict(list)
    for r in intake.customer_booking_intake(spark, root).collect():
        if r.outcome in ("accepted", "closed_weekday", "closure", "blocked", "slot_full"):
            rows[r.site_id, r.customer_id].append((when[r.request_id], r.request_id, r.outcome, r.service))
    expected = set()
    for (site, customer), asked in rows.items():
        run = []
        for at, request_id, outcome, service in sorted(asked) + [(None, None, "end", None)]:
            if outcome not in ("accepted", "end"):
                run.append((request_id, outcome, service))
            elif run:
                expected.add((run[0][0], site, customer, len(run), run[-1][1], request_id, 0 if request_id else prices[run[-1][2]]))
                run = []
    assert {tuple(r) for r in planning.lost_demand(spark, root).collect()} == expected and expected
