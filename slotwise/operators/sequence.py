"""Dense, deterministic ids for new rows without a single-task window.

Rows are range-partitioned and sorted by a unique order, each partition's
rows are counted, and every row gets ``start`` + the rows of earlier
partitions + its place in its own partition.  Only one small row per
partition meets in one place, so the numbering scales with the data, and
because range partitions keep the global order the ids equal the rank in
that order whatever the partition bounds turn out to be.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.session import materialize, shuffle_partitions


def assign_ids(df: DataFrame, order_cols: list[str], start: int, id_col: str = "job_id") -> DataFrame:
    """``df`` with ``id_col`` = start + 1, start + 2, ... in ``order_cols``
    order (which must be unique)."""
    parts = shuffle_partitions(df.sparkSession)
    placed = df.repartitionByRange(parts, *order_cols).sortWithinPartitions(*order_cols) \
        .withColumn("__pid", F.spark_partition_id()).withColumn("__pos", F.monotonically_increasing_id())
    placed = materialize(placed, "ids")
    counts = placed.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"), F.min("__pos").alias("__first"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    # One row per partition: a size bounded by the partition count.
    out = placed.join(F.broadcast(offsets), "__pid")
    return out.withColumn(
        id_col, (F.lit(start) + F.col("__before") + (F.col("__pos") - F.col("__first")) + 1).cast("bigint")
    ).drop("__pid", "__pos", "__n", "__first", "__before")


def max_id(df: DataFrame, id_col: str = "job_id") -> int:
    """The largest id in use (one aggregated value), 0 for an empty table."""
    value = df.agg(F.max(id_col).alias("m")).collect()[0].m
    return 0 if value is None else int(value)


def rank_within(df: DataFrame, group_cols: list[str], order: list, name: str = "position") -> DataFrame:
    """``df`` with ``name`` = 1-based rank of each row within its group by
    ``order`` (columns or sort expressions, unique within a group).

    A plain window would sort a whole group in one task, so a group holding
    a third of all rows would hold up the job.  Instead rows are range
    partitioned by (group, order), so a large group spans many partitions;
    each partition's share of a group is counted, and a row's rank is its
    place in its partition plus the group's rows in earlier partitions.  The
    window that adds those counts sees one row per group and partition."""
    keys = [F.col(c) for c in group_cols] + [F.col(c) if isinstance(c, str) else c for c in order]
    parts = shuffle_partitions(df.sparkSession)
    placed = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys) \
        .withColumn("__pid", F.spark_partition_id()).withColumn("__pos", F.monotonically_increasing_id())
    placed = materialize(placed, "rank")
    counts = placed.groupBy(*group_cols, "__pid").agg(F.count(F.lit(1)).alias("__n"), F.min("__pos").alias("__first"))
    before = Window.partitionBy(*group_cols).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    out = placed.join(offsets, [*group_cols, "__pid"], "inner")
    return out.withColumn(name, (F.col("__before") + F.col("__pos") - F.col("__first") + 1).cast("int")) \
        .drop("__pid", "__pos", "__n", "__first", "__before")
