"""Declared-constraint checks of the snapshot tables, for quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns each table declares NOT NULL (every column but the listed nullable ones).
NULLABLE = {
    "customers": {"phone"},
    "bookings": {"notes"},
    "closures": {"reason"},
    "time_blocks": {"reason"},
    "notification_jobs": {"booking_id", "recipient_external_id", "claimed_at", "sent_at", "provider_message_id",
                          "last_error"},
}
ENUMS = {
    "bookings": {"status": ("confirmed", "cancelled"), "booking_source": ("customer", "salon")},
    "notification_jobs": {"status": ("pending", "processing", "sent", "failed", "cancelled"),
                          "recipient_type": ("admin", "customer", "all")},
}


def _duplicate_flag(df: DataFrame, key: str) -> DataFrame:
    """``__dup_<key>``: the key value occurs more than once.  Counted per key
    with a partial aggregate, then joined back."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n")) \
        .where(F.col("__n") > 1).select(key, F.lit(True).alias(f"__dup_{key}"))
    return df.join(counts, key, "left")


def _parent_flag(df: DataFrame, key: str, parent: DataFrame, parent_key: str, flag: str) -> DataFrame:
    ids = parent.select(F.col(parent_key).alias(key)).where(F.col(key).isNotNull()).distinct() \
        .withColumn(flag, F.lit(True))
    return df.join(ids, key, "left")


def _violations(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    first = df.columns[0]
    tagged = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in rules]))
    return df.select(F.lit(table).alias("table_name"), F.col(first).cast("string").alias("row_id"),
                     F.explode(tagged).alias("rule"))


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table, row (its first column as text) and broken rule:
    not_null, bad_enum, bad_range, duplicate_key, missing_parent."""
    out = None
    for table in ("customers", "bookings", "closures", "time_blocks", "notification_jobs"):
        df = tables[table]
        first = df.columns[0]
        df = _duplicate_flag(df, first)
        rules: list[tuple[str, Column]] = []
        required = [c for c in tables[table].columns if c not in NULLABLE[table]]
        rules.append(("not_null", F.greatest(*[F.col(c).isNull() for c in required])))
        enum_checks = [F.coalesce(~F.col(c).isin(*allowed), F.lit(False))
                       for c, allowed in ENUMS.get(table, {}).items()]
        if enum_checks:
            rules.append(("bad_enum", F.greatest(*enum_checks)))
        if table == "closures":
            rules.append(("bad_range", F.col("end_date") < F.col("start_date")))
        if table == "time_blocks":
            rules.append(("bad_range", F.col("end_min") <= F.col("start_min")))
        dup = F.coalesce(F.col(f"__dup_{first}"), F.lit(False))
        if table == "notification_jobs":
            df = _duplicate_flag(df, "dedupe_key")
            dup = dup | F.coalesce(F.col("__dup_dedupe_key"), F.lit(False))
            df = _parent_flag(df, "booking_id", tables["bookings"], "booking_id", "__parent")
            rules.append(("missing_parent", F.col("booking_id").isNotNull() & F.col("__parent").isNull()))
        if table == "bookings":
            df = _parent_flag(df, "customer_id", tables["customers"], "customer_id", "__parent")
            rules.append(("missing_parent", F.col("__parent").isNull()))
        rules.append(("duplicate_key", dup))
        v = _violations(df.select(first, *[c for c in df.columns if c != first]), table, rules)
        out = v if out is None else out.unionByName(v)
    return out.distinct()


def split_clean(df: DataFrame, table: str, violations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows) of one table given its violations."""
    first = df.columns[0]
    bad = violations.where(F.col("table_name") == table).select(F.col("row_id")).distinct()
    keyed = df.withColumn("__row_id", F.col(first).cast("string"))
    clean = keyed.join(bad, keyed["__row_id"].eqNullSafe(bad["row_id"]), "left_anti").drop("__row_id")
    quarantined = keyed.join(bad, keyed["__row_id"].eqNullSafe(bad["row_id"]), "left_semi").drop("__row_id")
    return clean, quarantined


# Column defaults of the source schema; columns added by later schema
# versions are filled with these when an older snapshot lacks them.
DEFAULTS = {
    "customers": {"has_pin": "false", "is_admin": "false"},
    "bookings": {"status": "'confirmed'", "booking_source": "'customer'"},
    "notification_jobs": {"status": "'pending'", "attempts": "0", "created_seq": "-1"},
}


def with_defaults(df: DataFrame, table: str) -> DataFrame:
    """The table in its declared schema: columns that an older snapshot lacks are
    added with the declared default, else null.  Values that it holds stay, nulls
    included.  Column order follows the declaration."""
    from slotwise.sources.tables import SCHEMAS

    defaults = DEFAULTS.get(table, {})
    cols = []
    for spec in SCHEMAS[table].split(", "):
        name, kind = spec.split(" ", 1)
        default = F.expr(defaults[name]).cast(kind) if name in defaults else F.lit(None).cast(kind)
        cols.append((F.col(name).cast(kind) if name in df.columns else default).alias(name))
    return df.select(*cols)
