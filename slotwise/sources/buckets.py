"""Tables kept in buckets by key, for streams that change a few rows at a time.

A row's bucket follows from a hash of its key.  A micro-batch reads and writes
the buckets of the keys it touches; the others stay in the folders where earlier
batches put them.  A commit lists the folder of every bucket, so readers see all
changes of a batch or none.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.sources.sinks import published_path, subfolders

BUCKETS = 32  # Spark lists up to 32 paths without a job of its own; larger tables want more


@dataclass(frozen=True)
class BucketedTable:
    """A table as one commit left it: ``folders`` has a path for each bucket, or
    None for an empty one."""
    spark: SparkSession
    root: str
    name: str
    schema: str
    key: tuple[str, ...]
    folders: tuple[str | None, ...]

    @classmethod
    def read_from(cls, spark: SparkSession, root: str, name: str, schema: str, key: tuple[str, ...],
                  buckets: int = BUCKETS, version: int | None = None) -> BucketedTable:
        """The newest committed state, up to ``version`` when given.  ``buckets``
        counts for a new table only; an existing one keeps its number."""
        path = published_path(spark, root, name, version)
        folders = [None] * buckets if path is None else spark.read.parquet(path).first().folders
        return cls(spark, root, name, schema, key, tuple(folders))

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(len(self.folders))).cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that the keys of ``rows`` belong to."""
        return sorted(r.bucket for r in rows.select(self.bucket().alias("bucket")).distinct().collect())

    def rows(self, buckets: list[int] | None = None) -> DataFrame:
        """All rows, or those of some buckets."""
        chosen = self.folders if buckets is None else [self.folders[b] for b in buckets]
        paths = [f for f in chosen if f]
        if paths:
            return self.spark.read.schema(self.schema).parquet(*paths)
        return self.spark.range(0).select(F.from_json(F.lit("{}"), self.schema).alias("row")).select("row.*")

    def with_buckets(self, buckets: list[int], rows: DataFrame) -> BucketedTable:
        """The table with ``rows`` as the whole content of ``buckets``.  They are
        written to a new folder, which nobody reads before the table is committed."""
        if not buckets:
            return self
        folder = f"{self.root}/{self.name}-buckets/{uuid.uuid4().hex}"
        rows.withColumn("bucket", self.bucket()).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(folder)
        written = set(subfolders(self.spark, folder))
        folders = list(self.folders)
        for b in buckets:
            folders[b] = f"{folder}/bucket={b}" if f"bucket={b}" in written else None
        return replace(self, folders=tuple(folders))

    def listing(self) -> DataFrame:
        """What a commit stores under the table's name."""
        return self.spark.range(1).coalesce(1).select(F.array(*[F.lit(f).cast("string") for f in self.folders]).alias("folders"))
