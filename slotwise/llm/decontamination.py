"""Benchmark passages in training documents, found with a positional inverted
index.

The index holds postings (term, text, position) of training tokens.  Only the
terms by which a benchmark passage is looked up are needed: the rarest terms of
each window of words, by their counts in the whole corpus, so common words cost
little.  There is one more of them than a proximity match may lack, so a changed
copy still has one.  Each posting carries the terms around it.  Shifting a posting by its
term's place in the benchmark item aligns both, and the terms that agree in
place without a gap are an exact phrase; terms that are merely close by make a
proximity match.

All work is done with built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.session import materialize

# Words are runs of ASCII letters and digits and of characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BROADCAST_ROWS = 200_000


def words_of(text: Column) -> Column:
    """The words of a text in order, A-Z lower-cased; none for null."""
    lower = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.coalesce(F.array_remove(F.split(lower, BETWEEN_WORDS, -1), ""), F.array().cast("array<string>"))


def is_small(df: DataFrame) -> bool:
    """Whether a written table has few enough rows to be broadcast."""
    return df.count() <= BROADCAST_ROWS


def sent_if_small(df: DataFrame) -> DataFrame:
    """Marks a written table for broadcasting if it has few rows; a larger one
    is joined by a shuffle."""
    return F.broadcast(df) if is_small(df) else df


def placed(rows: DataFrame, reach: int, beyond: str) -> DataFrame:
    """A row for each word of ``rows.words``: its place ``at``, the ``term``,
    and the text ``padded`` by ``reach`` times ``beyond`` on both sides.
    ``with_around`` must follow before rows are moved or written."""
    edge = F.array_repeat(F.lit(beyond), reach)
    padded = rows.withColumn("padded", F.concat(edge, "words", edge)).withColumn("n_words", F.size("words"))
    return padded.select(*[c for c in padded.columns if c != "words"], F.posexplode("words").alias("at", "term"))


def with_around(places: DataFrame, reach: int) -> DataFrame:
    """Replaces ``padded`` by ``around``: the ``reach`` terms before a word,
    itself and those after it.  Only these few terms travel with a posting, not
    the whole text."""
    return places.withColumn("around", F.slice("padded", F.col("at") + 1, 2 * reach + 1)).drop("padded")


def tokenized(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_key, words)``, written once and read by every later step."""
    return materialize(docs.select("doc_id", F.md5("text").alias("text_key"), words_of(F.col("text")).alias("words")), "tokens")


def rarest_terms(items: DataFrame, tokens: DataFrame, window: int, near_share: float) -> DataFrame:
    """``(term, item_id, least, item_around)``: for each window of each item
    its rarest terms, one more than a copy with ``near_share`` of the terms may
    lack.  Those that the corpus lacks count among them, but can't be looked up.
    ``least`` words must agree in a row."""
    words = items.select("item_id", words_of(F.col("text")).alias("words")).withColumn("item", F.xxhash64("item_id", "words")).dropDuplicates(["item"])
    places = materialize(with_around(placed(words, window - 1, " "), window - 1), "benchmark-terms")
    terms = sent_if_small(materialize(places.select("term").distinct(), "benchmark-vocabulary"))
    counts = tokens.select(F.explode("words").alias("term")).join(terms, "term").groupBy("term").count()
    rank = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "term", "at", "around")
    ahead = Window.partitionBy("item").orderBy("at").rowsBetween(0, window - 1)
    least = F.least(F.lit(window), F.col("n_words"))
    ranked = (places.join(counts, "term", "left").select("item_id", "at", "n_words", least.alias("least"), F.array_sort(F.collect_list(rank).over(ahead)).alias("ranked"))
              .where("at <= n_words - least"))
    # a term that repeats in the window is taken once
    once = F.filter("ranked", lambda x, i: (i == 0) | (F.element_at("ranked", F.greatest(i, F.lit(1)))["term"] != x["term"]))
    lookups = F.size(once) - F.ceil(near_share * F.size(once) - 1e-9).cast("int") + 1
    picked = ranked.select("item_id", "least", F.explode(F.slice(once, 1, lookups)).alias("rarest")).where("rarest.count > 0")
    # a passage that repeats inside an item is looked up once
    return picked.select("rarest.term", "item_id", "least", F.col("rarest.around").alias("item_around")).distinct()


def benchmark_matches(tokens: DataFrame, items: DataFrame, window: int = 13, near_share: float = 0.7) -> DataFrame:
    """``(text_key, item_id, exact, first, last)``, a row for each aligned
    posting: words ``first`` to ``last`` of the text with that md5 are an exact
    phrase of at least ``window`` words of the item (all of it, if it is
    shorter), or, where ``exact`` is false, hold at least ``near_share`` of a
    window's terms close to one of its rarest.  Items without words match nothing."""
    keys = materialize(rarest_terms(items, tokens, window, near_share), "rarest-terms")
    reach = window - 1
    places = placed(tokens.select("text_key", "words"), reach, "")
    # a broadcast join moves no rows, so the terms around a word are cut out for the looked-up ones alone
    postings = with_around(places.join(F.broadcast(keys), "term"), reach) if is_small(keys) else with_around(places, reach).join(keys, "term")
    agree = F.array_join(F.zip_with("around", "item_around", lambda a, b: F.when(a == b, "1").otherwise("0")), "")
    close = F.size(F.array_intersect("around", "item_around"))
    found = materialize(
        postings.select("text_key", "term", "item_id", "least", "at", agree.alias("agree"), close.alias("close"),
                        (F.size(F.array_distinct("item_around")) - F.array_contains("item_around", " ").cast("int")).alias("terms")), "postings")
    before = F.length(F.regexp_extract(F.substring("agree", 1, reach), "1*$", 0))
    after = F.length(F.regexp_extract(F.substring("agree", reach + 2, reach), "^1*", 0))
    found = found.select("*", before.alias("before"), after.alias("after"))
    exact = F.col("before") + 1 + F.col("after") >= F.col("least")
    return (found.where(exact | (F.col("close") >= near_share * F.least("terms", "least")))
            .select("text_key", "item_id", exact.alias("exact"),
                    (F.col("at") - F.when(exact, F.col("before")).otherwise(0)).alias("first"),
                    (F.col("at") + F.when(exact, F.col("after")).otherwise(0)).alias("last")))


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, least_share: float = 0.05) -> DataFrame:
    """``(doc_id, n_words, n_hit, items, near_items, contaminated)`` for every
    row of ``docs``.  ``n_hit`` words lie in exact phrases of the benchmark;
    ``items`` are the ids of their items, ``near_items`` those with proximity
    matches only.  A document is contaminated if at least ``least_share`` of its
    words are hit.  Null and empty texts have no words and aren't."""
    tokens = tokenized(docs)
    found = benchmark_matches(tokens, items, window)
    ids = lambda exact: F.array_compact(F.collect_set(F.when(F.col("exact") == exact, F.coalesce(F.col("item_id").cast("string"), F.lit("")))))
    by_text = found.groupBy("text_key").agg(
        F.collect_set(F.when(F.col("exact"), F.sequence("first", "last"))).alias("runs"), ids(True).alias("items"), ids(False).alias("near"))
    # written first, so that the join below can broadcast it or split a text that has very many copies
    by_text = materialize(by_text.select(
        "text_key", F.size(F.array_distinct(F.flatten("runs"))).cast("long").alias("n_hit"), F.array_sort("items").alias("items"),
        F.array_sort(F.array_except("near", "items")).alias("near_items")), "passages")
    words = tokens.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    return (words.join(by_text, "text_key", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", none).alias("items"),
                    F.coalesce("near_items", none).alias("near_items"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= least_share * F.col("n_words") - 1e-9)))
