"""Raw request bodies to one typed row per request.

Bodies are JSON objects.  They are parsed once into a ``VARIANT`` so each
field's JSON type can be checked: a field that is present but not a JSON
string, or a string that fails its date or time rule, becomes null and is
named in ``bad_fields``.  One bad row never fails the job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# (output column, body key without the p_ prefix, parse rule)
BODY_FIELDS: list[tuple[str, str, str]] = [
    ("access_token", "access_token", "text"),
    ("first_name", "first_name", "text"),
    ("last_name", "last_name", "text"),
    ("phone", "phone", "text"),
    ("pin", "pin", "text"),
    ("pin_confirm", "pin_confirm", "text"),
    ("service", "service", "service"),
    ("booking_date", "booking_date", "date"),
    ("booking_time_min", "booking_time", "time"),
    ("notes", "notes", "text"),
    ("booking_id", "booking_id", "text"),
    ("new_time_min", "new_time", "time"),
    ("start_date", "start_date", "date"),
    ("end_date", "end_date", "date"),
    ("block_date", "block_date", "date"),
    ("start_time_min", "start_time", "time"),
    ("end_time_min", "end_time", "time"),
    ("reason", "reason", "text"),
    ("item_type", "item_type", "text"),
    ("item_id", "item_id", "text"),
    ("title", "title", "text"),
    ("message", "message", "text"),
    ("url", "url", "text"),
]

# Broadcast bodies carry their keys without the p_ prefix.
UNPREFIXED_KINDS = ("broadcast",)

INGESTED_COLUMNS = (
    ["request_id", "site_id", "kind", "requested_at", "parse_status"]
    + [c for c, _, _ in BODY_FIELDS]
    + ["bad_fields"]
)


def ingest_requests(requests: DataFrame, kinds: tuple[str, ...] | None = None) -> DataFrame:
    """One typed row per distinct request_id; repeated rows are copies.

    ``kinds`` restricts the rows before the dedupe shuffle and the parse;
    copies share their kind, so the result is the same rows.  Keeps
    ``received_at`` beside the documented columns for arrival-order
    consumers."""
    if kinds is not None:
        requests = requests.where(F.col("kind").isin(*kinds))
    return parse_bodies(requests.dropDuplicates(["request_id"]), kinds)


# H:MM, HH:MM or HH:MM:00, and YYYY-MM-DD.
_TIME_SQL = (
    "CASE WHEN {t} RLIKE '^([0-9]:[0-5][0-9]|([01][0-9]|2[0-3]):[0-5][0-9](:00)?)\\\\z' "
    "THEN CAST(split_part({t}, ':', 1) AS INT) * 60 + CAST(split_part({t}, ':', 2) AS INT) END"
)
_DATE_SQL = "CASE WHEN {t} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\\\\z' THEN try_to_date({t}, 'yyyy-MM-dd') END"


def parse_bodies(requests: DataFrame, kinds: tuple[str, ...] | None = None) -> DataFrame:
    """The row-wise part of ``ingest_requests``: no dedupe, so it also runs
    on a stream.

    Staged projections keep each step evaluated once per row: the body is
    parsed once into a map of the keys that it carries, with the texts of JSON
    strings and null for other values; the map becomes one struct of texts; and
    dates and times are read from arrays, by one expression each.  So the
    generated code stays small enough to be compiled, however many fields there
    are."""
    only_plain = kinds is not None and all(k in UNPREFIXED_KINDS for k in kinds)
    only_prefixed = kinds is not None and not any(k in UNPREFIXED_KINDS for k in kinds)
    plain = "kind IN (" + ", ".join(f"'{k}'" for k in UNPREFIXED_KINDS) + ")"
    base = ["request_id", "site_id", "kind", "requested_at", "received_at"]

    def by_kind(expression: Callable[[str], str]) -> str:
        """An expression that takes the prefix of the body's keys."""
        if only_plain or only_prefixed:
            return expression("" if only_plain else "p_")
        return f"CASE WHEN {plain} THEN {expression('')} ELSE {expression('p_')} END"

    # The parser ignores text after a value.  So each body is followed by its own
    # hash in an array: only if it is one JSON value by itself is the hash second.
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # the last of repeated keys counts
    parsed = requests.selectExpr(*base, "xxhash64(body) AS __h", "try_parse_json(concat('[', body, ',', xxhash64(body), ']')) AS __a").selectExpr(
        *base, "CASE WHEN try_variant_get(__a, '$[1]', 'bigint') = __h THEN try_variant_get(__a, '$[0]', 'map<string,variant>') END AS __m")
    texts = parsed.selectExpr(*base, "transform_values(map_filter(__m, (k, v) -> NOT is_variant_null(v)), "
                              "(k, v) -> CASE WHEN schema_of_variant(v) = 'STRING' THEN try_variant_get(v, '$', 'string') END) AS __texts")

    struct = lambda prefix: "struct<" + ",".join(f"{prefix}{key}:string" for _, key, _ in BODY_FIELDS) + ">"
    keys = lambda prefix: ", ".join(f"'{prefix}{key}'" for _, key, _ in BODY_FIELDS)
    fields = texts.selectExpr(
        *base, "__texts IS NOT NULL AS __obj",
        by_kind(lambda prefix: f"CAST(variant_get(to_variant_object(__texts), '$', '{struct(prefix)}') AS {struct('')})") + " AS __f",
        "filter(map_keys(map_filter(__texts, (k, v) -> v IS NULL)), k -> " + by_kind(lambda prefix: f"k IN ({keys(prefix)})") + ") AS __other")

    typed = {rule: [(column, key) for column, key, r in BODY_FIELDS if r == rule] for rule in ("date", "time")}
    fields = fields.selectExpr("*", *[f"array({', '.join(f'__f.{key}' for _, key in typed[rule])}) AS __raw_{rule}" for rule in typed])
    valued = fields.selectExpr("*", *[f"transform(__raw_{rule}, t -> {sql.format(t='t')}) AS __{rule}" for rule, sql in (("date", _DATE_SQL), ("time", _TIME_SQL))])
    place = {column: f"__{rule}[{i}]" for rule, columns in typed.items() for i, (column, _) in enumerate(columns)}
    value = lambda column, key, rule: place.get(column) or (f"substring_index(__f.{key}, '|', 1)" if rule == "service" else f"__f.{key}")

    names = lambda rule: "array(" + ", ".join(f"'{key}'" for _, key in typed[rule]) + ")"
    failed = [f"filter({names(rule)}, (k, i) -> __{rule}[i] IS NULL AND __raw_{rule}[i] IS NOT NULL)" for rule in typed]
    prefixed = f"transform(concat({', '.join(failed)}), k -> concat({by_kind(lambda prefix: repr(prefix))}, k))"
    return valued.selectExpr(
        "request_id", "site_id", "kind", "requested_at",
        "CASE WHEN __obj THEN 'ok' ELSE 'malformed' END AS parse_status",
        *[f"{value(*field)} AS {field[0]}" for field in BODY_FIELDS],
        f"CASE WHEN __obj THEN sort_array(concat(__other, {prefixed})) ELSE array() END AS bad_fields",
        "received_at",
    )
