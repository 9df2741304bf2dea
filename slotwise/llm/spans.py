"""Matches of regular expressions with their places in a text, as columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,stop:int,value:string>>"


def with_matches(rows: DataFrame, text: str, patterns: dict[str, str]) -> DataFrame:
    """Adds a column for each pattern: its matches from the left, none inside
    another, and ``<name>_gaps``, the text around them (null without matches)."""
    found = rows.select("*", *[F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(name) for name, p in patterns.items()])
    return found.select("*", *[F.when(F.size(name) > 0, F.split(text, p, -1)).alias(f"{name}_gaps") for name, p in patterns.items()])


def located(matches: str, gaps: str) -> Column:
    """``SPAN`` of the matches, counted in code points, ends exclusive."""
    steps = F.zip_with(F.slice(gaps, 1, F.size(matches)), matches,
                       lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))

    def place(state: Column, step: Column) -> Column:
        first = state["at"] + step["gap"]
        stop = first + F.length(step["value"])
        return F.struct(stop.alias("at"), F.concat(state["found"], F.array(F.struct(
            first.alias("start"), stop.alias("stop"), step["value"].alias("value"))).cast(SPAN)).alias("found"))

    return F.when(F.col(gaps).isNull(), F.array().cast(SPAN)).otherwise(F.aggregate(steps, start, place)["found"])


def filled(gaps: str, values: Column) -> Column:
    """The text again, with ``values`` in the places of the matches."""
    return F.array_join(F.zip_with(gaps, F.concat(values, F.array(F.lit(""))), lambda gap, value: F.concat(gap, value)), "")
