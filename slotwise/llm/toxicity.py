"""Toxicity: gradient-boosted trees over a few dense features of a text, with
isotonic calibration.

The lexicon is learned from labelled documents: words and word stems that are
much more frequent in toxic ones.  Features are densities per word: lexicon
hits, hits near a second-person pronoun, capitals, punctuation, and words
disguised with symbols or digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.training import labelled_sample, with_ids_of, with_text_ids
from slotwise.session import materialize

# Second-person words of English, German, French, Spanish, Italian and Portuguese.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos "
    "tú ti usted ustedes vosotros vuestro você vocês voi".split())
# Symbols and digits that stand for letters in disguised words.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i",
                           "*": "", "-": "", ".": "", "_": ""})
EDGES = "\"'`.,;:!?()[]{}<>«»„“”‚‘’…*#%&$~_-"
STEMS = (4, 5, 6)
NEAR = 5

INSULT, PERSON, CAPITALS, DISGUISED, SYMBOLS, STRETCHED = 1, 2, 4, 8, 16, 32
FEATURES = ("insults", "insult_count", "insult_weight", "heaviest", "aimed", "persons", "capitals", "punctuation",
            "exclamations", "disguised", "symbols", "stretched", "words")


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: dict[str, float]
    trees: object | None
    calibration: object | None
    prior: float


class TokenMarks(dict):
    """What a token shows, packed into one integer and worked out once per
    distinct token: flags in the low bits, punctuation marks above them, the
    lexicon weight (in sixteenths) on top."""

    def __init__(self, lexicon: dict[str, float], most: int = 100_000):
        super().__init__()
        self.lexicon, self.most = lexicon, most

    def weight(self, word: str) -> float:
        return max([self.lexicon.get(word, 0.0), *(self.lexicon.get(word[:k] + "…", 0.0) for k in STEMS if len(word) >= k)])

    def __missing__(self, token: str) -> int:
        if len(self) >= self.most:
            self.clear()
        bare = token.strip(EDGES)
        word = bare.lower()
        mark, weight = 0, self.weight(word)
        if word and not word.isalpha():
            plain = word.translate(DISGUISES)
            if any(c.isalpha() for c in word):
                mark |= SYMBOLS
            if not weight and plain != word and plain.isalpha() and (weight := self.weight(plain)):
                mark |= DISGUISED
        if weight:
            mark |= INSULT
        if word in SECOND_PERSON:
            mark |= PERSON
        if len(bare) > 1 and bare.isupper():
            mark |= CAPITALS
        if any(a == b == c for a, b, c in zip(word, word[1:], word[2:])):
            mark |= STRETCHED
        marks = min(255, sum(not c.isalnum() for c in token)) if len(word) < len(token) or mark & SYMBOLS else 0
        self[token] = mark = mark | marks << 8 | min(1023, round(16 * weight)) << 16
        return mark


def dense_features(text: str | None, marks: TokenMarks) -> list[float]:
    """The features of one text; a text without words has zeros."""
    tokens = (text or "").split()
    n = len(tokens)
    if not n:
        return [0.0] * len(FEATURES)
    m = np.fromiter(map(marks.__getitem__, tokens), np.int64, n)
    has = lambda flag: np.count_nonzero(m & flag)
    weights, at, persons = m >> 16, np.flatnonzero(m & INSULT), np.flatnonzero(m & PERSON)
    aimed = 0
    if len(at) and len(persons):
        k = np.searchsorted(persons, at)
        gap = np.minimum(np.abs(persons[np.minimum(k, len(persons) - 1)] - at), np.abs(at - persons[np.maximum(k - 1, 0)]))
        aimed = np.count_nonzero(gap <= NEAR)
    return [float(x) for x in (
        len(at) / n, np.log1p(len(at)), weights.sum() / 16 / n, weights.max() / 16, aimed / n, len(persons) / n,
        has(CAPITALS) / n, ((m >> 8) & 255).sum() / n, text.count("!") / n, has(DISGUISED) / n, has(SYMBOLS) / n,
        has(STRETCHED) / n, np.log1p(n))]


def with_features(texts: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """``texts`` without its text column, with ``features``."""
    kept = [c for c in texts.columns if c != "text"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marks = TokenMarks(lexicon)
        for batch in batches:
            yield batch[kept].assign(features=[dense_features(t, marks) for t in batch["text"]])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema if f.name != "text")
    return texts.mapInPandas(read, f"{fields}, features array<double>")


def learn_lexicon(sample: DataFrame, size: int = 3000, least: int = 6, odds: float = 2.0) -> dict[str, float]:
    """Words, and stems marked with "…", that occur in at least ``least``
    toxic texts and are at least e^``odds`` times likelier there: the ``size``
    heaviest, with their log odds."""
    words = F.array_distinct(F.filter(F.split(F.regexp_replace(F.lower("text"), r"[^\p{L}\s]", ""), r"\s+"),
                                      lambda w: F.length(w) > 2))
    stems = [F.transform(F.filter("words", lambda w: F.length(w) >= k), lambda w: F.concat(F.substring(w, 1, k), F.lit("…"))) for k in STEMS]
    terms = (sample.select("label", words.alias("words"))
             .select("label", F.explode(F.array_distinct(F.concat("words", *stems))).alias("term"))
             .groupBy("term").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")))
    toxic, clean = sample.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.coalesce(F.sum(1 - F.col("label")), F.lit(0.0))).first()
    # one clean text more than seen, so that a rare term isn't taken for a sure sign
    weight = F.log((F.col("toxic") / (toxic + 1)) / ((F.col("clean") + 1) / (clean + 1)))
    found = (terms.where(F.col("toxic") >= least).select("term", "toxic", weight.alias("weight"))
             .where(F.col("weight") >= odds).orderBy(F.desc(F.col("weight") * F.log("toxic")), "term").limit(size).collect())
    return {r["term"]: float(r["weight"]) for r in found}


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 24_000, trees: int = 20, depth: int = 3) -> ToxicityModel:
    """Learn from at most ``rows`` labelled documents: the lexicon from half
    of them, the trees from three eighths, the calibration from the rest.
    Without both labels in each part, every score is the share of toxic rows."""
    sample = materialize(labelled_sample(docs, labels, "toxic", rows), "toxicity-sample")
    lexicon = learn_lexicon(sample.where("fold < 4"))
    known = materialize(with_features(sample.where("fold >= 4").select("text", "label", "fold"), lexicon)
                        .select("label", "fold", array_to_vector("features").alias("features")).coalesce(4), "toxicity-features")
    seen = {r["last"]: r for r in known.groupBy((F.col("fold") == 7).alias("last"))
            .agg(F.countDistinct("label").alias("kinds"), F.avg("label").alias("share")).collect()}
    if len(seen) < 2 or min(r["kinds"] for r in seen.values()) < 2:
        return ToxicityModel(lexicon, None, None, sample.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0])
    forest = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=7, maxMemoryInMB=64).fit(known.where("fold < 7"))
    raw = forest.transform(known.where("fold = 7")).select("label", vector_to_array("probability")[1].alias("raw"))
    return ToxicityModel(lexicon, forest, IsotonicRegression(featuresCol="raw").fit(raw), seen[True]["share"])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``, read from its whole text
    alone.  Null and empty texts are scored too, as texts without words."""
    rows = with_ids_of(with_features(with_text_ids(docs.select("doc_id", "text")), model.lexicon), docs)
    if model.trees is None:
        return rows.select("doc_id", F.lit(float(model.prior)).alias("score"))
    raw = (model.trees.transform(rows.select("doc_id", array_to_vector("features").alias("features")))
           .select("doc_id", vector_to_array("probability")[1].alias("raw")))
    # the calibrated value, with the raw one to order texts inside a step of the calibration
    return (model.calibration.transform(raw)
            .select("doc_id", F.least(F.lit(1.0), F.greatest(F.lit(0.0), 0.98 * F.col("prediction") + 0.02 * F.col("raw"))).alias("score")))
