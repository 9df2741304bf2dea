from pyspark.sql import functions as F

from slotwise.plans import availability as jobs

def test_block_edges(spark):
    blocks = spark.createDataFrame(
        [(1, "2024-03-05", 615, 675, "b1"), (1, "2024-03-06", 600, 615, "b2"), (1, "2024-03-07", 600, 570, "b3")],
        "site_id long, d string, start_min int, end_min int, block_id string",
    ).withColumn("block_date", F.to_date("d"))
    from slotwise.operators.grid import blocked_slots, hidden_grid_slots
    got = sorted((r.block_date.isoformat(), r.slot_min) for r in blocked_slots(blocks).collect())
    assert got == [("2024-03-05", 615), ("2024-03-05", 645)]
    hidden = sorted((r.block_date.isoformat(), r.slot_min) for r in hidden_grid_slots(blocks).collect())
    assert hidden == [("2024-03-05", 630), ("2024-03-05", 660), ("2024-03-06", 600)]


def test_flagship_has_no_python_or_cartesian(spark, sf001):
    plan = jobs.slot_availability(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_strict_blocks_hide_admission_slots(spark):
    import datetime as dt
    from decimal import Decimal

    from slotwise.operators.availability import slot_availability
    from slotwise.sources.tables import SCHEMAS

    day = dt.date(2024, 3, 5)
    bookings = spark.createDataFrame(
        [("b", 1, "c", "Taglio", Decimal("17.00"), day, 540, "confirmed", "salon", None, dt.datetime(2024, 3, 1))],
        SCHEMAS["bookings"])
    blocks = spark.createDataFrame([("k", 1, day, 615, 675, None, dt.datetime(2024, 3, 1))], SCHEMAS["time_blocks"])
    closures = spark.createDataFrame([], SCHEMAS["closures"])

    def blocked(strict):
        rows = slot_availability(bookings, closures, blocks, start=day, end=day, strict=strict).collect()
        return sorted(r.slot_min for r in rows if r.state == "blocked")

    assert blocked(False) == []
    assert blocked(True) == [630, 660]
