"""Pseudonyms for personal data that keep its format.

Valid card numbers, phone numbers, social security numbers, IP addresses and
dates are mapped to other valid ones by a keyed permutation (a Feistel network)
within their format, so equal values stay equal in all documents and different
ones stay different.  E-mail addresses get keyed names.  Without the key the
values can't be told back.

All work is done with built-in column functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.spans import filled, with_matches

EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
FORMS = {
    "date": r"\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "ip": r"\d{1,3}(?:\.\d{1,3}){3}",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4}",
    "card": r"\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{1,7}|\d{4}([ -])\d{6}\2\d{5}",
}
# numbers that are part of a longer number or word are something else
ANY = EMAIL + r"|(?<![\w.+-])(?:" + "|".join(FORMS[k] for k in FORMS) + r")(?![\w-]|\.\d)"
KINDS = ("email", *FORMS)
ROUNDS = 5
DAYS = 146_097  # in 400 years of the calendar, which is 189 * 773
FIRST_DAY = "1800-01-01"


def keyed(key: str, *parts: Column) -> Column:
    """A number below 2^60 that only the key's holder can work out."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256), 1, 15), 16, 10).cast("long")


def permuted(left: Column, right: Column, lefts: Column, rights: Column, key: str, form: Column) -> Column:
    """``(left, right)`` moved within ``lefts`` times ``rights`` values: a
    Feistel network whose halves may differ in size.  Every round adds a keyed
    function of one half to the other, which can be undone, so no two values
    meet."""
    def both(s: Column, i: Column) -> Column:
        new = F.pmod(s["left"] + F.pmod(keyed(key, form, i, F.lit("l"), s["right"]), lefts), lefts)
        return F.struct(new.alias("left"), s["right"].alias("right"))

    def other(s: Column, i: Column) -> Column:
        return F.struct(s["left"].alias("left"), F.pmod(s["right"] + F.pmod(keyed(key, form, i, F.lit("r"), s["left"]), rights), rights).alias("right"))

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(2 * ROUNDS)), start, lambda s, i: F.when(i % 2 == 1, both(s, i)).otherwise(other(s, i)))


def let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` worked out once."""
    return F.get(F.transform(F.array(value), use), 0)


def power_of_ten(n: Column) -> Column:
    return F.pow(F.lit(10.0), n).cast("long")


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def permuted_digits(digits: Column, key: str, form: str) -> Column:
    """Another string of as many digits."""
    n, half = F.length(digits), F.floor(F.length(digits) / 2).cast("int")
    first, last = F.substr(digits, F.lit(1), half), F.substr(digits, half + 1)
    moved = permuted(first.cast("long"), last.cast("long"), power_of_ten(half), power_of_ten(n - half), key, F.concat(F.lit(form), n.cast("string")))
    return let(moved, lambda s: F.concat(F.lpad(s["left"].cast("string"), half, F.lit("0")), F.lpad(s["right"].cast("string"), n - half, F.lit("0"))))


def in_format(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order; all other characters stay."""
    place = lambda i: F.length(digits_of(F.substr(value, F.lit(1), i)))
    one = lambda i: F.substr(value, i, F.lit(1))
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), lambda i: F.when(
        one(i).rlike(r"\d"), F.substr(digits, place(i), F.lit(1))).otherwise(one(i))), "")


def luhn_sum(digits: Column) -> Column:
    """Sum for the check digit of a card number, from the right, the last digit counted once."""
    def one(i: Column) -> Column:
        d = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.transform(F.sequence(F.lit(0), F.length(digits) - 1), one), F.lit(0), lambda a, b: a + b)


def new_card(value: Column, key: str) -> Column:
    body = F.substr(digits_of(value), F.lit(1), F.length(digits_of(value)) - 1)
    checked = let(permuted_digits(body, key, "card"), lambda b: F.concat(b, F.pmod(-luhn_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))
    return F.when(luhn_sum(digits_of(value)) % 10 == 0, let(checked, lambda d: in_format(value, d)))


def new_phone(value: Column, key: str) -> Column:
    """The country code stays."""
    code = F.length(F.regexp_extract(value, r"^\+\d{1,3}(?=\D)", 0))
    rest = F.substr(value, code + 1)
    return F.concat(F.substr(value, F.lit(1), code), let(permuted_digits(digits_of(rest), key, "phone"), lambda d: in_format(rest, d)))


def new_ssn(value: Column, key: str) -> Column:
    """Areas 001 to 899 without 666, groups from 01, serials from 0001."""
    area, group, serial = (F.substr(value, F.lit(a), F.lit(n)).cast("long") for a, n in ((1, 3), (5, 2), (8, 4)))
    place = area - F.when(area > 666, 2).otherwise(1)
    moved = permuted(place * 99 + group - 1, serial - 1, F.lit(898 * 99), F.lit(9999), key, F.lit("ssn"))
    pad = lambda x, n: F.lpad(x.cast("string"), n, "0")
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(valid, let(moved, lambda s: let(F.floor(s["left"] / 99), lambda a: F.concat_ws(
        "-", pad(a + F.when(a >= 665, 2).otherwise(1), 3), pad(s["left"] % 99 + 1, 2), pad(s["right"] + 1, 4)))))


def new_ip(value: Column, key: str) -> Column:
    part = lambda i: F.get(F.split(value, r"\."), i).cast("long")
    moved = permuted(part(0) * 256 + part(1), part(2) * 256 + part(3), F.lit(65536), F.lit(65536), key, F.lit("ip"))
    valid = reduce(lambda a, b: a & b, [part(i) <= 255 for i in range(4)])
    return F.when(valid, let(moved, lambda s: F.concat_ws(".", *[x.cast("string") for half in ("left", "right") for x in (F.floor(s[half] / 256), s[half] % 256)])))


def new_date(value: Column, key: str) -> Column:
    """Dates from 1800 to 2199.  Of ``12/11/2001``, the first part is the day if it can be."""
    out = F.lit(None).cast("string")
    for form in ("MM/dd/yyyy", "dd/MM/yyyy", "yyyy-MM-dd"):
        day = F.to_date(F.try_to_timestamp(value, F.lit(form)))
        place = F.datediff(day, F.lit(FIRST_DAY).cast("date"))
        moved = permuted(F.floor(place / 773), place % 773, F.lit(DAYS // 773), F.lit(773), key, F.lit("date"))
        new = let(moved, lambda s: F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), (s["left"] * 773 + s["right"]).cast("int")), form))
        out = F.when(place.between(0, DAYS - 1), new).otherwise(out)
    return out


def new_email(value: Column, key: str) -> Column:
    """Addresses at one domain stay at one domain."""
    name = lambda part, size: F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), F.lower(part)), 256), 1, size)
    return F.concat(F.lit("u"), name(value, 16), F.lit("@"), name(F.substring_index(value, "@", -1), 8), F.lit(".example"))


MAKERS = {"email": new_email, "date": new_date, "ssn": new_ssn, "ip": new_ip, "phone": new_phone, "card": new_card}


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``(doc_id, text, found)`` for every row of ``docs``: the text with all
    personal data replaced, and how many values of each kind there were (a map
    by ``KINDS``).  Values that aren't valid in their format stay as they are;
    null texts stay null."""
    rows = with_matches(docs.select("doc_id", "text"), "text", {"values": ANY})

    def kind_of(v: Column) -> Column:
        out = F.when(v.contains("@"), "email")
        for name, form in FORMS.items():
            out = out.when(v.rlike(f"^(?:{form})$"), name)
        return out

    rows = rows.withColumn("values", F.transform("values", lambda v: F.struct(kind_of(v).alias("kind"), v.alias("old"))))

    def replaced(v: Column) -> Column:
        new = None
        for name, make in MAKERS.items():
            new = F.when(v["kind"] == name, make(v["old"], key)) if new is None else new.when(v["kind"] == name, make(v["old"], key))
        return F.struct(v["kind"].alias("kind"), v["old"].alias("old"), new.alias("new"))

    rows = rows.withColumn("values", F.when(F.size("values") > 0, F.transform("values", replaced)))
    count = lambda k: F.coalesce(F.size(F.filter("values", lambda v: (v["kind"] == k) & v["new"].isNotNull())), F.lit(0))
    return rows.select("doc_id", F.when(F.col("values").isNull(), F.col("text")).otherwise(
        filled("values_gaps", F.transform("values", lambda v: F.coalesce(v["new"], v["old"])))).alias("text"),
        F.create_map(*[x for k in KINDS for x in (F.lit(k), count(k))]).alias("found"))
