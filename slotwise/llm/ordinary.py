"""Ordinary strings: names, paths and codes made of words.

They are told from random ones by their pairs of characters, which follow each
other as in the words of the corpus.  The same pairs make up sample strings, which
show how often an ordinary string passes a test of randomness.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = " abcdefghijklmnopqrstuvwxyz0123456789"  # the blank stands for the edge of a word and for every mark
PLACE = {s: i for i, s in enumerate(SYMBOLS)}
LONG = "[A-Za-z0-9+/_-]{20,}"
# Enough for a corpus too small to tell its own pairs.
COMMON = """the of and to in is that for it was on are as with his they at be this from have or by one had not but what all were when we
there can an your which their said if do will each about how up out them then she many some so these would other into has more her two like
him see time could no make than first been its who now people my made over did down only way find use may water long little very after words
called just where most know get set user name file data value list index count string number object class function return type error test
config server client request response session account service update create delete select group order table column filter stream report
account analytics setup google java android windows version release build internal external default manager handler factory controller
message event queue cache key image video button style script page link think carbon generation grouping production development international
1 2 3 4 5 8 10 12 16 20 24 32 64 100 256 1000 2019 2020 2021 2022 2023 2024 2025 v1 v2 v3 x1 x2 utf8 sha256 base64 mp3 h264 i18n 3d 4k 2nd 1st"""


def pair_chances(docs: DataFrame) -> np.ndarray:
    """How likely each of ``SYMBOLS`` follows each other one in the words of all
    texts.  Long strings are left out, as they may be random.  A word counts as
    often as its number of occurrences has binary digits, so that text copied many
    times doesn't outweigh the rest.  The driver gets one row a pair."""
    words = F.split(F.lower(F.regexp_replace("text", LONG, " ")), "[^a-z0-9]+")
    known = docs.select(F.explode(words).alias("word")).unionAll(
        docs.sparkSession.createDataFrame([(w,) for w in COMMON.split()], "word string")).where("word <> ''").groupBy("word").count()
    edged = F.concat(F.lit(" "), F.col("word"), F.lit(" "))
    pairs = known.select(F.length(F.bin("count")).alias("n"), F.explode(F.transform(
        F.sequence(F.lit(1), F.length("word") + 1), lambda i: F.substring(edged, i, F.lit(2)))).alias("pair"))
    counts = np.full((len(SYMBOLS), len(SYMBOLS)), 0.2)
    counts[0, 0] = 0
    for r in pairs.groupBy("pair").agg(F.sum("n").alias("n")).collect():
        counts[PLACE[r["pair"][0]], PLACE[r["pair"][1]]] += r["n"]
    return counts / counts.sum(axis=1, keepdims=True)


def scores_of(chances: np.ndarray) -> np.ndarray:
    """Logarithms of the chances; two marks in a row count as rare."""
    return np.log(np.maximum(chances, 1e-4))


def random_moments(chances: np.ndarray, alphabet: str) -> tuple[float, float]:
    """Mean and variance, for each pair, of the logarithms of ``chances`` summed
    over a random string in ``alphabet``."""
    share = np.bincount([PLACE.get(s.lower(), 0) for s in alphabet], minlength=len(SYMBOLS)) / len(alphabet)
    score = scores_of(chances)
    mean = share @ score @ share
    # neighbouring pairs share a symbol
    return float(mean), float(share @ score**2 @ share - mean**2 + 2 * (share @ ((share @ score) * (score @ share)) - mean**2))


def ordinary_strings(chances: np.ndarray, alphabet: str, shortest: int, count: int) -> list[str]:
    """``count`` strings of words in ``alphabet``, from ``shortest`` to half as
    many symbols more, each with a digit.  Words are set apart by marks if the
    alphabet has some, or by a capital letter if it has both cases."""
    rng = np.random.default_rng(5)
    marks = [s for s in alphabet if not s.isalnum()]
    capital, small = any(s.isupper() for s in alphabet), any(s.islower() for s in alphabet)
    fits = np.isin(list(SYMBOLS), [s.lower() for s in alphabet] + [" "] * bool(marks))
    edge = np.outer(chances[:, 0], chances[0])
    follow = (chances if marks else chances + edge) * fits
    sums = (follow / follow.sum(axis=1, keepdims=True)).cumsum(axis=1)
    longest = shortest + shortest // 2
    places = np.zeros((count, longest + 1), int)
    for k in range(longest):
        places[:, k + 1] = np.minimum((sums[places[:, k]] < rng.random((count, 1))).sum(axis=1), np.flatnonzero(fits)[-1])
    begins = (places[:, :-1] == 0) | (not marks and rng.random((count, longest)) < (edge / (chances + edge + 1e-12))[places[:, :-1], places[:, 1:]])
    digits, out = [s for s in alphabet if s.isdigit()], []
    for row, begin, n in zip(places[:, 1:], begins, rng.integers(shortest, longest + 1, count)):
        upper = [capital and (not small or b) for b in begin]
        text = [rng.choice(marks) if p == 0 else SYMBOLS[p].upper() if u else SYMBOLS[p] for p, u in zip(row[:n], upper)]
        if not any(s.isdigit() for s in text):
            text[rng.integers(n)] = rng.choice(digits)
        out.append("".join(text))
    return out
