"""Deterministic identifiers: the same request always yields the same id,
so a rerun of a batch agrees with the first run."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_uuid(namespace: str, *parts: Column) -> Column:
    """A uuid-shaped id from the md5 of a namespace and the given columns."""
    h = F.md5(F.concat_ws("|", F.lit(namespace), *[p.cast("string") for p in parts]))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )


def placeholder_phone(prefix: str, request_id: Column) -> Column:
    """Placeholder phone of a walk-in without a number: prefix + 32 hex."""
    return F.concat(F.lit(prefix), F.md5(F.concat(F.lit("walk-in|"), request_id.cast("string"))))
