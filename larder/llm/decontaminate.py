"""Benchmark decontamination with a positional inverted index of the corpus.

Benchmark texts are cut into windows of consecutive words.  Of each window
only the rarest words, by their count in the whole corpus, are looked up: the
index lists where they stand, lists are shifted by the word's place in the
window and intersected, and what is left is compared word by word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.tables import read_table, settle

#: ASCII characters that separate words: all but letters and digits.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Words of a window, and how many of its rarest words are looked up.
WINDOW = 10
PROBES = 2


def cut(text: Column) -> Column:
    """Words of a text; an empty string stands first or last where the text begins or ends with a gap."""
    return F.split(F.coalesce(text, F.lit("")), GAP)


def count_words(words: Column) -> Column:
    return (F.size(words) - F.when(F.get(words, F.lit(0)) == "", 1).otherwise(0)
            - F.when((F.size(words) > 1) & (F.element_at(words, -1) == ""), 1).otherwise(0))


def fold(text: Column) -> Column:
    """The text with A-Z lower-cased; other scripts stay, as their lower case may depend on what follows."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def plain(words: Column) -> Column:
    return F.transform(words, fold)


def phrases_of(items: DataFrame, item: str, text: str, window: int) -> DataFrame:
    """Distinct (phrase, item, terms): every window of each item, or all of a shorter one, and its hash."""
    words = items.select(F.col(item).alias("item"), F.filter(plain(cut(F.col(text))), lambda w: w != "").alias("w")).where("size(w) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - (window - 1)))
    return words.select("item", F.explode(F.transform(starts, lambda i: F.slice("w", i, window))).alias("terms")).select(
        F.xxhash64("terms").alias("phrase"), "item", "terms").distinct()


def index_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (term, doc, place) of the given terms over whole texts."""
    placed = docs.select("doc", F.posexplode(cut(fold(F.col("text")))).alias("place", "term"))
    return placed.join(terms, "term")


def choose_probes(phrases: DataFrame, docs: DataFrame, probes: int) -> DataFrame:
    """(phrase, term, offset, bit, all_bits): the rarest different words of each phrase, by their count over all documents."""
    placed = phrases.select("phrase", F.posexplode("terms").alias("offset", "term")).groupBy("phrase", "term").agg(F.min("offset").alias("offset"))
    terms = settle(placed.select("term").distinct(), "benchmark-terms")
    counts = index_terms(docs, terms).groupBy("term").agg(F.count("*").alias("count"))
    rank = Window.partitionBy("phrase").orderBy(F.coalesce("count", F.lit(0)), "offset")
    ranked = placed.join(counts, "term", "left").withColumn("r", F.row_number().over(rank)).where(F.col("r") <= probes)
    every = F.sum(F.expr("shiftleft(1, r)")).over(Window.partitionBy("phrase"))
    return ranked.select("phrase", "term", "offset", F.expr("shiftleft(1, r)").alias("bit"), every.cast("int").alias("all_bits"))


def covered(spans: Column) -> Column:
    """Number of words in the union of (start, end) spans sorted by start."""
    return F.aggregate(
        spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda a, s: F.struct((a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], a["upto"]))).alias("n"),
                              F.greatest(a["upto"], s["end"]).alias("upto")),
        lambda a: a["n"])


def find_overlap(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                 item_text: str = "text", window: int = WINDOW, probes: int = PROBES) -> DataFrame:
    """One row per document: key, n_words, n_hit, items, near_items.

    ``items`` are those with a window that occurs in the document word for
    word (A-Z and a-z alike), ``n_hit`` counts the document's words inside
    such occurrences, and ``near_items`` are those whose rarest words stand
    within two windows' length of each other, in any order.  Null and empty
    texts have no words and match nothing; repeated items count once.
    """
    held = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    phrases = settle(phrases_of(items, item, item_text, window), "benchmark-phrases")
    chosen = settle(choose_probes(phrases, held, probes), "benchmark-probes")
    postings = settle(index_terms(held, settle(chosen.select("term").distinct(), "probe-terms")), "postings")
    found = postings.join(chosen, "term")
    complete = F.bit_or("bit") == F.first("all_bits")
    exact = found.groupBy("phrase", "doc", (F.col("place") - F.col("offset")).alias("start")).agg(
        complete.alias("complete")).where("complete and start >= 0")
    stretch = F.floor(F.col("place") / window)
    near = found.select("phrase", "doc", "bit", "all_bits", F.explode(F.array(stretch, stretch + 1)).alias("stretch")).groupBy(
        "phrase", "doc", "stretch").agg(complete.alias("complete")).where("complete")
    members = phrases.groupBy("phrase").agg(
        F.first("terms").alias("terms"), F.collect_set("item").alias("items"))
    to_check = settle(exact.join(members, "phrase").groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct("start", "terms", "items"))).alias("spans")), "phrase-candidates")
    near_items = near.join(phrases, "phrase").groupBy("doc").agg(F.collect_set("item").alias("near_items"))

    same = F.filter("spans", lambda s: plain(F.slice("words", s["start"] + 1, F.size(s["terms"]))) == s["terms"])
    words = held.join(to_check, "doc", "left").select("doc", cut(F.col("text")).alias("words"), "spans")
    checked = words.select("doc", count_words(F.col("words")).alias("n_words"), same.alias("spans"))
    none = F.array().cast(f"array<{items.schema[item].dataType.simpleString()}>")
    hits = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), (s["start"] + F.size(s["terms"])).alias("end")))
    return checked.join(near_items, "doc", "left").select(
        F.col("doc").alias(key), F.col("n_words").cast("long").alias("n_words"),
        F.coalesce(covered(hits), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.array_distinct(F.flatten(F.transform("spans", lambda s: s["items"]))), none).alias("items"),
        F.coalesce("near_items", none).alias("near_items"))


def check_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in every document."""
    found = find_overlap(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    names = F.array_join(F.sort_array(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near_items").cast("long").alias("n_near_items"))
