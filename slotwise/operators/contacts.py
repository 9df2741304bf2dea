"""Customer contact cleaning, phone matching and push audiences."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions.text import digits_only, title_case
from slotwise.policy import DEFAULT_POLICY, Policy


def phone_ok(digits: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    return F.length(digits).between(policy.phone_min_digits, policy.phone_max_digits)


def name_ok(name: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    return F.length(F.trim(F.coalesce(name, F.lit("")))) >= policy.name_min_len


def external_id(phone: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Push external id: null for a null phone, a placeholder or under the
    minimum digits; else the prefix and all ASCII digits."""
    digits = digits_only(phone)
    usable = phone.isNotNull() & ~phone.startswith(policy.placeholder_prefix) \
        & (F.length(digits) >= policy.phone_min_digits)
    return F.when(usable, F.concat(F.lit(policy.external_id_prefix), digits))


def clean_contacts(customers: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Phone to bare digits, names trimmed and title-cased, validity flags."""
    digits = digits_only(F.col("phone"))
    return customers.select(
        "customer_id",
        digits.alias("phone_digits"),
        phone_ok(digits, policy).alias("phone_ok"),
        title_case(F.trim("first_name")).alias("first_clean"),
        title_case(F.trim("last_name")).alias("last_clean"),
        (name_ok(F.col("first_name"), policy) & name_ok(F.col("last_name"), policy)).alias("names_ok"),
    )


def push_audience(customers: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each customer's push external id and role tag."""
    return customers.select(
        "customer_id", "site_id",
        external_id(F.col("phone"), policy).alias("external_id"),
        F.when(F.col("is_admin"), "admin").otherwise("customer").alias("role"),
    )


def admin_recipients(customers: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per site with an admin, the sorted push ids of admins whose phone has
    enough digits; placeholders are not excluded and repeats are kept."""
    digits = digits_only(F.col("phone"))
    ident = F.when(F.length(digits) >= policy.phone_min_digits, F.concat(F.lit(policy.external_id_prefix), digits))
    return (
        customers.where(F.col("is_admin"))
        .groupBy("site_id")
        .agg(F.sort_array(F.collect_list(ident)).alias("external_ids"))
    )


def match_customers(admin_grants: DataFrame, customers: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Resolve configured staff phones to at most one customer of their
    site: the smallest customer_id whose stored phone equals the digits."""
    grants = admin_grants.select("site_id", "phone").distinct().withColumn("digits", digits_only(F.col("phone")))
    best = (
        customers.where(F.col("phone").isNotNull())
        .groupBy("site_id", F.col("phone").alias("digits"))
        .agg(F.min(F.struct("customer_id", "has_pin", "is_admin")).alias("c"))
    )
    good = phone_ok(F.col("digits"), policy)
    joined = grants.join(best, ["site_id", "digits"], "left")
    matched = good & F.col("c").isNotNull()
    status = F.when(~good, "bad_phone").when(matched, "matched").otherwise("not_found")
    return joined.select(
        "site_id", "phone", "digits", status.alias("status"),
        F.when(matched, F.col("c.customer_id")).alias("customer_id"),
        F.when(matched, F.col("c.has_pin")).alias("has_pin"),
        F.when(matched, F.col("c.is_admin")).alias("is_admin"),
    )


def grant_admins(customers: DataFrame, admin_grants: DataFrame) -> DataFrame:
    """Set is_admin for customers whose stored phone equals the digits of a
    grant of their site; never clear it.  Returns the full customer rows
    plus ``granted`` (changed from false to true)."""
    grants = admin_grants.select("site_id", digits_only(F.col("phone")).alias("phone")).distinct() \
        .withColumn("listed", F.lit(True))
    joined = customers.join(grants, ["site_id", "phone"], "left")
    listed = F.coalesce(F.col("listed"), F.lit(False))
    return joined.withColumn("granted", ~F.col("is_admin") & listed) \
        .withColumn("is_admin", F.col("is_admin") | listed).drop("listed")


def phone_duplicates(customers: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Customers of one site sharing a cleaned, usable phone."""
    digits = digits_only(F.col("phone"))
    usable = customers.where(
        F.col("phone").isNotNull() & ~F.col("phone").startswith(policy.placeholder_prefix)
        & (F.length(digits) >= policy.phone_min_digits)
    ).withColumn("phone_digits", digits)
    return (
        usable.groupBy("site_id", "phone_digits")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sort_array(F.collect_list("customer_id")).alias("customer_ids"),
            F.count_if(F.col("has_pin")).alias("with_pin"),
            F.count_if(F.col("is_admin")).alias("admins"),
        )
        .where(F.col("customers") >= 2)
    )


def merge_duplicates(customers: DataFrame, bookings: DataFrame, booking_changes: DataFrame, policy: Policy = DEFAULT_POLICY) -> dict[str, DataFrame]:
    """Merges the customers that ``phone_duplicates`` lists.  One of each group
    stays, with a PIN if any has one, then the smallest id; it gets the cleaned
    phone, staff rights if any had them, and the others' bookings and changes.
    ``merged`` maps removed ids to the ids that stay."""
    members = phone_duplicates(customers, policy).select("phone_digits", (F.col("admins") > 0).alias("any_admin"), F.explode("customer_ids").alias("customer_id"), "site_id") \
        .join(customers.select("customer_id", "has_pin"), "customer_id")
    best = members.groupBy("site_id", "phone_digits").agg(F.min_by("customer_id", F.struct(~F.col("has_pin"), "customer_id")).alias("stays"))
    members = members.join(best, ["site_id", "phone_digits"])
    merged = members.where("customer_id <> stays").select("customer_id", "stays")
    kept = members.where("customer_id = stays").select("customer_id", "phone_digits", "any_admin")
    people = customers.join(merged, "customer_id", "left_anti").join(kept, "customer_id", "left").withColumns({
        "phone": F.coalesce("phone_digits", "phone"), "is_admin": F.col("is_admin") | F.coalesce("any_admin", F.lit(False))})
    moved = lambda rows: rows.join(merged, "customer_id", "left").withColumn("customer_id", F.coalesce("stays", "customer_id")).select(rows.columns)
    return {"customers": people.select(customers.columns), "bookings": moved(bookings), "booking_changes": moved(booking_changes), "merged": merged}


def forget_customers(customers: DataFrame, bookings: DataFrame, jobs: DataFrame, cutoff: dt.date) -> dict[str, DataFrame]:
    """Clears names, phones, notes and messages of customers who aren't staff, were
    created before ``cutoff`` and have no booking from then on.  ``cleared`` lists
    the changed rows and columns, without the values."""
    active = bookings.where(F.col("booking_date") >= F.lit(cutoff)).select("customer_id")
    gone = customers.where(~F.col("is_admin") & (F.col("created_at") < F.lit(dt.datetime.combine(cutoff, dt.time(), dt.timezone.utc)))) \
        .join(active, "customer_id", "left_anti").select("customer_id")
    their_bookings = bookings.join(gone, "customer_id", "left_semi").select("booking_id")
    out, records = {}, None
    for name, rows, key, ids, blanks in (
            ("customers", customers, "customer_id", gone, {"first_name": "", "last_name": "", "phone": None}),
            ("bookings", bookings, "booking_id", their_bookings, {"notes": None}),
            ("notification_jobs", jobs, "booking_id", their_bookings, {"message": "", "recipient_external_id": None, "last_error": None})):
        marked = rows.join(ids.withColumn("__gone", F.lit(True)), key, "left")
        out[name] = marked.withColumns({c: F.when(F.col("__gone"), F.lit(v)).otherwise(F.col(c)) for c, v in blanks.items()}).select(rows.columns)
        held = F.array_compact(F.array(*[F.when(F.coalesce(F.col(c), F.lit("")) != "", F.lit(c)) for c in sorted(blanks)]))
        record = marked.where("__gone").select(F.lit(name).alias("table_name"), F.col(rows.columns[0]).cast("string").alias("row_id"), "site_id", held.alias("cleared")) \
            .where(F.size("cleared") > 0)
        records = record if records is None else records.unionByName(record)
    return out | {"cleared": records}
