"""Secrets in texts: known forms, and other strings that look random.

Assignments to password-like names, access key ids and long hexadecimal
strings are found by their form.  Any other long run of letters and digits gets
four tests of randomness in the encoding it seems to use: chi-squared for
equally frequent symbols, runs above and below the middle of the alphabet,
correlation of neighbouring symbols, and pairs of characters that are no more
usual in words than chance makes them.  Random strings have evenly spread
p-values and ordinary ones have values near 0.  For each encoding and length
the counts of the whole corpus, held against strings made of its own pairs of
characters, tell how small a p-value can be accepted with at most
``FALSE_SHARE`` ordinary strings among the findings.

All work is done with built-in column functions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.ordinary import SYMBOLS, ordinary_strings, pair_chances, random_moments, scores_of
from slotwise.llm.spans import located, with_matches

ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {"assign": ASSIGNED, "access": r"AKIA[A-Z0-9]{12,}", "hex": r"[0-9a-f]{32,}", "random": r"[A-Za-z0-9+/_-]{20,}"}
KINDS = tuple(PATTERNS)

UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
# The narrowest alphabet that holds all symbols of a string is the encoding it seems to use.
ALPHABETS = {"base16": DIGITS + "abcdef", "base16u": DIGITS + "ABCDEF", "base32": UPPER + "234567", "base36": DIGITS + LOWER,
             "base62": UPPER + LOWER + DIGITS, "base64": UPPER + LOWER + DIGITS + "+/", "base64url": UPPER + LOWER + DIGITS + "-_"}
STEPS = 500
FALSE_SHARE = 0.05
SAMPLES = 2000  # ordinary strings made for each encoding and length
LONGEST_FAMILY = 6  # longer ordinary strings than 64 symbols look even less random


def upper_tail(z: Column) -> Column:
    """Chance that a standard normal value is above ``z`` (to 7 digits)."""
    x = F.abs(z) / 2**0.5
    t = 1 / (1 + 0.3275911 * x)
    tail = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429)))) * F.exp(-x * x) / 2
    return F.when(z < 0, 1 - tail).otherwise(tail)


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda x, y: x + y)


def encoding_of(token: Column) -> Column:
    """The narrowest alphabet that fits.  Strings without a digit or without a
    letter are words or numbers, and strings with unusual marks are names or
    paths: they have no encoding (null) and aren't tested."""
    found = F.when(~(token.rlike("[0-9]") & token.rlike("[A-Za-z]")), F.lit(None).cast("string"))
    for name, symbols in ALPHABETS.items():
        found = found.when(F.translate(token, symbols, "") == "", name)
    return found


def chi_squared(c: Column) -> Column:
    """Uniformity, with the Wilson-Hilferty approximation of the tail."""
    free = c["k"] - 1
    often = lambda p: c["n"] - F.length(F.replace(c["value"], F.substring(c["alphabet"], p.cast("int"), F.lit(1)), F.lit("")))
    squares = total(F.transform(F.array_distinct(c["places"]), lambda p: often(p) * often(p)))
    ratio = (c["k"] / c["n"] * squares - c["n"]) / free
    return (F.pow(F.greatest(ratio, F.lit(0.0)), F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))


def runs(c: Column) -> Column:
    """Runs above and below the middle of the alphabet, in both directions."""
    high = F.length(F.regexp_replace(c["halves"], "L", "")).cast("double")
    expected = 1 + 2 * high * (c["n"] - high) / c["n"]
    spread = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (c["n"] - 1), F.lit(1e-6)))
    return F.abs(F.length(F.regexp_replace(c["halves"], "L+|H+", ".")) - expected) / spread


def serial_correlation(c: Column) -> Column:
    """Correlation of neighbouring symbols' places in the alphabet, in both directions."""
    last = F.size(c["off"]) - 1
    products = total(F.zip_with(F.slice(c["off"], 1, last), F.slice(c["off"], 2, last), lambda a, b: a * b))
    squares = F.greatest(total(F.transform(c["off"], lambda a: a * a)), F.lit(1e-6))
    return F.abs(products / squares * F.sqrt(c["n"]))


def by_encoding(values: dict[str, object], c: Column) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), c["encoding"])


def unfamiliar(chances: np.ndarray) -> Callable[[Column], Column]:
    """Pairs of characters: near 0 if they are those of words, by ``chances``."""
    scores = F.lit(scores_of(chances).ravel())
    moments = {name: random_moments(chances, symbols) for name, symbols in ALPHABETS.items()}

    def test(c: Column) -> Column:
        last = F.size(c["folded"]) - 1
        seen = total(F.zip_with(F.slice(c["folded"], 1, last), F.slice(c["folded"], 2, last), lambda a, b: F.element_at(scores, a * len(SYMBOLS) + b + 1)))
        mean, spread = (by_encoding({name: m[i] for name, m in moments.items()}, c) for i in (0, 1))
        return (seen - last * mean) / F.sqrt(last * spread)

    return test


def surprise(c: Column) -> Column:
    """Minus the logarithms of the four p-values.  Runs and correlation count in both directions."""
    tails = {"uniform": 1, "runs": 2, "serial": 2, "pairs": 1}
    return -sum(F.log(F.greatest(sides * upper_tail(c[name]), F.lit(1e-99))) for name, sides in tails.items())


def fisher(c: Column) -> Column:
    """One p-value of the four tests together (chi-squared with eight degrees of freedom)."""
    half = c["surprise"]
    return F.exp(-half) * (1 + half + half * half / 2 + half * half * half / 6)


# What the tests need of a candidate, in order: each step may use the ones before.
# The four tests give standard normal values; "pairs" is the one that ``unfamiliar`` makes for a corpus.
BATTERY: dict[str, Callable[[Column], Column] | None] = {
    "alphabet": lambda c: by_encoding(ALPHABETS, c),
    "places": lambda c: F.transform(F.filter(F.split(c["value"], ""), lambda x: x != ""), lambda x: F.instr(c["alphabet"], x).cast("double")),
    "n": lambda c: F.size(c["places"]).cast("double"),
    "k": lambda c: F.length(c["alphabet"]).cast("double"),
    "halves": lambda c: F.array_join(F.transform(c["places"], lambda p: F.when(p > c["k"] / 2, "H").otherwise("L")), ""),
    "mean": lambda c: total(c["places"]) / c["n"],
    "off": lambda c: F.transform(c["places"], lambda p: p - c["mean"]),
    "folded": lambda c: F.transform(F.filter(F.split(F.lower(c["value"]), ""), lambda x: x != ""), lambda x: F.greatest(F.instr(F.lit(SYMBOLS), x) - 1, F.lit(0))),
    "uniform": chi_squared, "runs": runs, "serial": serial_correlation, "pairs": None, "surprise": surprise, "p": fisher,
    # strings of similar length are judged together: 20 to 31 symbols, 32 to 63, and so on
    "family": lambda c: F.concat_ws(":", c["encoding"], F.floor(F.log2(c["n"])).cast("string")),
    "step": lambda c: F.least(F.lit(STEPS - 1), F.floor(c["p"] * STEPS)).cast("int"),
    "key": lambda c: F.xxhash64(c["value"]),
}


def tested(rows: DataFrame, name: str, chances: np.ndarray) -> DataFrame:
    """Replaces an array of spans by those with an encoding, with their test results."""
    found = F.filter(F.transform(name, lambda c: c.withField("encoding", encoding_of(c["value"]))), lambda c: c["encoding"].isNotNull())
    for field, make in (BATTERY | {"pairs": unfamiliar(chances)}).items():
        found = F.transform(found, lambda c: c.withField(field, make(c)))
    return rows.withColumn(name, F.transform(found, lambda c: F.struct(*[c[f].alias(f) for f in ("start", "stop", "family", "step", "key")])))


def of_kind(spans: Column, kind: int) -> Column:
    return F.transform(spans, lambda c: F.struct(c["start"].alias("start"), F.lit(kind).alias("kind"), c["stop"].alias("stop")))


def candidates(docs: DataFrame, chances: np.ndarray) -> DataFrame:
    """``(row, known, random)``: the whole row of ``docs``, spans of known forms,
    ordered, and tested spans of other strings that overlap none of those."""
    rows = with_matches(docs.select(F.struct(*docs.columns).alias("row"), F.coalesce("text", F.lit("")).alias("text")), "text", PATTERNS)
    rows = rows.select("row", *[located(k, f"{k}_gaps").alias(k) for k in KINDS])
    value = lambda c: F.length(F.regexp_extract(c["value"], ASSIGNED, 2))
    rows = rows.withColumn("assign", F.filter("assign", lambda c: value(c) >= 8))
    rows = rows.select("row", F.array_sort(F.concat(*[of_kind(F.col(k), i) for i, k in enumerate(KINDS[:3])])).alias("known"), "random")
    apart = lambda c: ~F.exists("known", lambda b: (b["start"] < c["stop"]) & (c["start"] < b["stop"]))
    return tested(rows.withColumn("random", F.filter("random", apart)), "random", chances)


def steps_of(rows: DataFrame) -> dict[str, dict[int, int]]:
    """For each family the number of different strings at each step of p-values:
    some thousands of rows at most, however large the corpus."""
    counts: dict[str, dict[int, int]] = defaultdict(dict)
    # a string that is copied often says no more than one that occurs once
    strings = rows.select(F.explode("random").alias("c")).select("c.family", "c.step", "c.key").distinct()
    for r in strings.groupBy("family", "step").count().collect():
        counts[r["family"]][r["step"]] = r["count"]
    return counts


def like(family: str) -> tuple[str, int]:
    """Encoding and length class of the sample strings that stand for a family."""
    encoding, size = family.split(":")
    return encoding, min(int(size), LONGEST_FAMILY)


def ordinary_steps(docs: DataFrame, chances: np.ndarray, families: list[str]) -> dict[str, dict[int, int]]:
    """The steps that ordinary strings of each family reach."""
    kinds = sorted({like(f) for f in families})
    if not kinds:
        return {}
    made = [(s,) for encoding, size in kinds for s in ordinary_strings(chances, ALPHABETS[encoding], max(20, 2**size), SAMPLES)]
    spans = F.array(F.struct(F.lit(0).alias("start"), F.length("value").alias("stop"), "value"))
    found = steps_of(tested(docs.sparkSession.createDataFrame(made, "value string").select(spans.alias("random")), "random", chances))
    return {f: found.get("{}:{}".format(*like(f)), {}) for f in families}


def accepted_steps(counts: dict[str, dict[int, int]], ordinary: dict[str, dict[int, int]]) -> dict[str, int]:
    """For each family the lowest step of p-values to accept.  Two estimates of
    the ordinary strings from a step on must both be small: as many as there
    would be if all strings of the family were like the ``ordinary`` samples, and
    those beyond an even spread over all steps, which random strings have and
    whose height the upper half of the steps tells (one more, for small counts).
    The lowest step is never accepted: there the tests speak against randomness."""
    found = {}
    for family, steps in counts.items():
        samples = ordinary.get(family, {})
        per_step = 2 * (1 + sum(n for k, n in steps.items() if k >= STEPS // 2)) / STEPS
        for low in range(1, STEPS):
            above = sum(n for k, n in steps.items() if k >= low)
            share = (1 + sum(n for k, n in samples.items() if k >= low)) / (1 + sum(samples.values()))
            if above and max(share * sum(steps.values()), above - per_step * (STEPS - low)) <= FALSE_SHARE * above:
                found[family] = low
                break
    return found


def with_secrets(docs: DataFrame) -> DataFrame:
    """``(row, spans)``: each whole row of ``docs`` and the secrets in its text."""
    chances = pair_chances(docs)
    rows = candidates(docs, chances)
    counts = steps_of(rows)
    accepted = accepted_steps(counts, ordinary_steps(docs, chances, list(counts)))
    lowest = F.create_map(*[F.lit(x) for pair in {"": STEPS, **accepted}.items() for x in pair])
    random = F.filter("random", lambda c: c["step"] >= F.coalesce(F.element_at(lowest, c["family"]), F.lit(STEPS)))
    spans = F.concat("known", of_kind(random, KINDS.index("random")))
    return rows.select("row", F.array_sort(spans).alias("spans"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs``: an array of ``(start, kind,
    stop)`` in order, where ``kind`` is a place in ``KINDS`` and places in the
    text are code points, ends exclusive.  Null texts have no spans."""
    return with_secrets(docs.select("doc_id", "text")).select("row.doc_id", "spans")


def hide_secrets(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with a mark such as ``<secret-hex>`` in the place of
    each secret.  Of an assignment only the value is replaced, and secrets that
    overlap get one mark."""
    # four bytes a code point, so that a part is cut out without reading what is before it
    rows = with_secrets(docs).withColumn("wide", F.when(F.size("spans") > 0, F.encode("row.text", "UTF-32")))
    order = F.unhex(F.lit("0000FEFF"))  # a byte order mark, which decoding takes off

    def part(start: Column, stop: Column) -> Column:
        return F.decode(F.concat(order, F.substring("wide", start * 4 + 1, (stop - start) * 4)), "UTF-32")

    def hidden(c: Column) -> Column:
        value = F.length(F.regexp_extract(part(c["start"], c["stop"]), ASSIGNED, 2))
        start = F.when(c["kind"] == KINDS.index("assign"), c["stop"] - value).otherwise(c["start"])
        return F.struct(start.alias("start"), c["stop"].alias("stop"), c["kind"].alias("kind"))

    kept = "array<struct<start:int,stop:int,kind:int>>"

    def after(state: Column, c: Column) -> Column:
        before = F.array(F.struct(state["at"].alias("start"), c["start"].alias("stop"), c["kind"].alias("kind"))).cast(kept)
        return F.struct(F.greatest(state["at"], c["stop"]).alias("at"),
                        F.when(c["start"] >= state["at"], F.concat(state["kept"], before)).otherwise(state["kept"]).alias("kept"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(kept).alias("kept"))
    rows = rows.withColumn("cut", F.when(F.size("spans") > 0, F.aggregate(F.array_sort(F.transform("spans", hidden)), start, after)))
    marks = F.array(*[F.lit(f"<secret-{k}>") for k in KINDS])
    parts = F.transform("cut.kept", lambda c: F.concat(part(c["start"], c["stop"]), F.element_at(marks, c["kind"] + 1)))
    text = F.when(F.size("spans") > 0, F.concat(F.array_join(parts, ""), part(F.col("cut.at"), F.length("row.text")))).otherwise(F.col("row.text"))
    return rows.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
