"""Writers: table snapshots, versioned publishes and JSON payload folders.

Parquet has no in-place update, so every change is written as a new
snapshot.  A batch that changes several tables writes them all under one
new version folder and then records the version in a commit log; readers
take the newest committed version, so a half-written batch is never seen.
A replayed batch writes a folder of its own, so committed files never change.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder is there; a fault of the storage is raised, never taken for an absent folder."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders directly in a folder."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = target.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(target)
    return [f.getPath().getName() for f in found if f.isDirectory()]


def publish_version(spark: SparkSession, root: str, version: int, tables: dict[str, DataFrame],
                    partition_by: dict[str, list[str]] | None = None, payloads: DataFrame | None = None) -> None:
    """Write ``tables`` to a new folder of ``version`` and commit it last.  A
    replay writes another folder and another commit, which readers prefer.
    ``payloads`` go to a folder of the same commit as JSON lines."""
    partition_by = partition_by or {}
    folder = f"v={int(version)}/attempt-{uuid.uuid4().hex}"
    for name, df in tables.items():
        write_table(df, f"{root}/{folder}/{name}", partition_by.get(name))
    if payloads is not None:
        write_payload_folder(payloads, f"{root}/{folder}/payloads")
        tables = tables | {"payloads": payloads}
    spark.range(1).select(F.lit(folder).alias("folder"), F.array(*[F.lit(t) for t in sorted(tables)]).alias("tables"),
                          F.current_timestamp().alias("committed_at")) \
        .coalesce(1).write.mode("append").parquet(f"{root}/_commits/version={int(version)}")


def _newest(spark: SparkSession, root: str, condition: Column) -> Row | None:
    """The newest commit that meets a condition; None before any commit."""
    if not folder_exists(spark, f"{root}/_commits"):
        return None
    commits = spark.read.schema("folder STRING, tables ARRAY<STRING>, committed_at TIMESTAMP, version BIGINT") \
        .parquet(f"{root}/_commits")
    return commits.where(condition).orderBy(F.desc("version"), F.desc("committed_at")).first()


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The newest committed version under ``root`` (below ``before`` when
    given), or None when nothing is committed yet."""
    row = _newest(spark, root, F.lit(True) if before is None else F.col("version") < before)
    return None if row is None else int(row.version)


def published_path(spark: SparkSession, root: str, name: str, version: int | None = None) -> str | None:
    """Where the newest committed state of a table is, up to ``version`` when
    given; None if no commit holds the table."""
    held = F.array_contains("tables", name)
    row = _newest(spark, root, held if version is None else held & (F.col("version") <= version))
    return None if row is None else f"{root}/{row.folder}/{name}"


def read_version(spark: SparkSession, root: str, name: str, version: int | None = None) -> DataFrame:
    path = published_path(spark, root, name, version)
    if path is None:
        raise LookupError(f"no committed version under {root} holds {name}")
    return spark.read.parquet(path)


def read_all_versions(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The rows of a table that every version only adds to, from all commits
    together; None if no commit holds it.  The driver sees one path a commit."""
    if not folder_exists(spark, f"{root}/_commits"):
        return None
    commits = spark.read.schema("folder STRING, tables ARRAY<STRING>").parquet(f"{root}/_commits")
    folders = [r.folder for r in commits.where(F.array_contains("tables", name)).select("folder").collect()]
    return spark.read.parquet(*[f"{root}/{folder}/{name}" for folder in folders]) if folders else None


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per line, as a folder of part files."""
    df.write.mode("overwrite").json(path)


def write_payload_folder(payloads: DataFrame, path: str) -> None:
    """Push payloads as JSON lines holding job id, idempotency key and the
    payload object itself (not a quoted string), for a separate sender."""
    quoted_key = F.regexp_extract(F.to_json(F.array("idempotency_key")), r"^\[(.*)\]$", 1)
    line = F.concat(F.lit('{"job_id":'), F.col("job_id").cast("string"), F.lit(',"idempotency_key":'), quoted_key,
                    F.lit(',"payload":'), F.col("payload"), F.lit("}"))
    payloads.select(line.alias("value")).write.mode("overwrite").text(path)
