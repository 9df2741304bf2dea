from pyspark.sql import functions as F

from slotwise.plans import reports
from slotwise.sources.tables import read_table


def test_active_customer_estimate_within_five_percent(spark, sf001):
    est = reports.monthly_active_customers_approx(spark, sf001)
    b = read_table(spark, sf001, "bookings")
    exact = b.groupBy("site_id", F.trunc("booking_date", "month").alias("month")).agg(
        F.countDistinct("customer_id").alias("exact"))
    rows = est.join(exact, ["site_id", "month"], "full_outer").collect()
    assert rows and all(r.exact is not None and r.active_customers is not None for r in rows)
    assert all(abs(r.active_customers - r.exact) <= 0.05 * r.exact for r in rows)


def test_older_snapshots_get_declared_defaults(spark):
    import datetime as dt

    from slotwise.operators.quality import with_defaults

    # A made-up booking row from before the source and notes columns existed.
    old = spark.createDataFrame([("b1", 1, "c1", "Taglio", 17.0, dt.date(2024, 3, 5), 600, None,
                                  dt.datetime(2024, 3, 1))],
                                "booking_id string, site_id long, customer_id string, service string, price double, "
                                "booking_date date, slot_min int, status string, created_at timestamp")
    row = with_defaults(old, "bookings").collect()[0]
    assert row.booking_source == "customer" and row.notes is None
    assert row.status is None  # a stored null is no missing column
    assert str(row.price) == "17.00"


def test_months_of_upgraded_snapshots_are_read_alone(spark, sf0001, scratch_dir):
    from slotwise.plans.quality import upgrade_bookings

    read_table(spark, sf0001, "bookings").drop("notes").write.parquet(f"{scratch_dir}/old")
    found = upgrade_bookings(spark, [f"{scratch_dir}/old"], f"{scratch_dir}/new")
    one = found.where("month = DATE'2024-05-01'")
    assert "PartitionFilters: [isnotnull(month" in one._jdf.queryExecution().toString()  # other months' files aren't opened
    assert one.count() == read_table(spark, sf0001, "bookings").where("trunc(booking_date, 'month') = '2024-05-01'").count() > 0
    assert found.count() == read_table(spark, sf0001, "bookings").count()


def test_reject_breakdown_counts_every_request_once(spark, odd):
    from collections import Counter

    from slotwise.plans import intake

    got = {(r.site_id, r.kind, r.outcome): r.requests for r in intake.request_reject_breakdown(spark, odd).collect()}
    expected = Counter()
    singles = [("staff_booking", intake.staff_booking_intake), ("customer_booking", intake.customer_booking_intake),
               ("reschedule", intake.reschedule_intake), ("cancel", intake.cancellation_intake),
               ("registration", intake.registration_intake), ("broadcast", intake.broadcast_intake)]
    for kind, job in singles:
        for r in job(spark, odd).collect():
            expected[(r.site_id, kind, r.outcome)] += 1
    for r in intake.unavailability_intake(spark, odd).collect():
        expected[(r.site_id, r.kind, r.outcome)] += 1
    assert got == dict(expected)
    distinct = read_table(spark, odd, "requests").select("request_id").distinct().count()
    assert sum(got.values()) == distinct
