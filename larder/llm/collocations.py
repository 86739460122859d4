"""Phrase collocations: phrases whose words stand together far more often than chance would have it.

Phrases are counted in three passes: words, then pairs of frequent words, by buckets of short rows only,
then all phrases made of frequent pairs.  What is frequent reaches the workers as bitmaps of
fixed size.  They may let a rare phrase pass, which is then counted too, but they never stop a frequent one.

The counts are then kept as sorted streams, one by a phrase's beginning and one
by its end, and merged in lockstep (sort-merge joins).  That gives, for each phrase,
the counts of its parts and of its extensions by one word.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.tables import read_table, settle

#: Occurrences that a phrase must have, its most words, and phrases reported for each language.
MIN_COUNT, MAX_WORDS, TOP = 100, 5, 2000
#: Bytes of text counted at once, which bounds a worker's memory.
SPAN = 1 << 22
#: Bits of the bitmap of frequent phrases (8 MB).
BITS = 1 << 26
STOP = b"."
#: A-Z in lower case; what ends a piece as a full stop; tabs as spaces.
FOLD = bytes.maketrans(bytes(range(65, 91)) + b",;:!?\n\x0b\x0c\r\t", bytes(range(97, 123)) + STOP * 9 + b" ")


def spans(texts: list[bytes], size: int = SPAN) -> Iterator[bytes]:
    """The folded texts in stretches of about ``size`` bytes, each of which ends where a piece ends."""
    raw, at = STOP.join(texts).translate(FOLD), 0
    while at < len(raw):
        end = raw.find(STOP, at + size)
        end = len(raw) if end < 0 else end
        yield raw[at:end]
        at = end + 1


def word_keys(words: list[bytes], lang: str) -> np.ndarray:
    """A 64-bit key of each word in its language."""
    seed = zlib.crc32(lang.encode())
    return np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in words), np.uint64, len(words))


def pair_buckets(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One of 2^32 buckets for each pair of word keys."""
    return ((left * np.uint64(3) ^ right) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)


def marked(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return (bitmap[(keys % np.uint64(BITS)) >> np.uint64(6)] >> (keys & np.uint64(63))) & np.uint64(1) == 1


class Span:
    """A stretch of text as numbered words; full stops between pieces have a number too."""

    def __init__(self, text: bytes, lang: str):
        coded = pa.array(text.replace(STOP, b" . ").split(), pa.binary()).dictionary_encode()
        self.lang, self.words, self.codes = lang, coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        self.spoken = np.arange(len(self.words)) != pc.index(self.words, pa.scalar(STOP, pa.binary())).as_py()

    def count_words(self) -> tuple[pa.Array, np.ndarray]:
        return self.words.filter(pa.array(self.spoken)), np.bincount(self.codes, minlength=len(self.words))[self.spoken]

    def pairs(self, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(places, buckets) of neighbours within a piece that are both frequent."""
        keys = word_keys(self.words.to_pylist(), self.lang)
        usable = self.spoken & marked(frequent, keys)
        at = np.flatnonzero(usable[self.codes[:-1]] & usable[self.codes[1:]])
        return at, pair_buckets(keys[self.codes[at]], keys[self.codes[at + 1]])

    def count_phrases(self, frequent: np.ndarray, frequent_pairs: np.ndarray, longest: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Phrases of two words and more, all of whose pairs may be frequent, with their counts."""
        at, buckets = self.pairs(frequent)
        linked = np.zeros(len(self.codes) + longest, bool)
        linked[at[marked(frequent_pairs, buckets)]] = True
        starts, names, phrases = np.arange(len(self.codes)), self.codes, self.words
        for n in range(2, longest + 1):
            longer = linked[starts + n - 2]
            starts, names = starts[longer], names[longer]
            pairs, names, counts = np.unique(names << 32 | self.codes[starts + n - 1], return_inverse=True, return_counts=True)
            phrases = pc.binary_join_element_wise(phrases.take(pa.array(pairs >> 32)), self.words.take(pa.array(pairs & 0xFFFFFFFF)), b" ")
            yield phrases, counts


def each_span(texts: DataFrame, count: Callable[[Span], Iterator[dict]], schema: str) -> DataFrame:
    """The columns that ``count`` yields for every stretch of text, one language at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                for text in spans(batch.column("text").filter(pc.equal(batch.column("lang"), lang)).to_pylist()):
                    yield from map(pa.RecordBatch.from_pydict, count(Span(text, lang)))

    return texts.mapInArrow(run, schema)


def phrase_rows(span: Span, found: Iterator[tuple[pa.Array, np.ndarray]]) -> Iterator[dict]:
    for phrases, counts in found:
        yield {"lang": pa.repeat(span.lang, len(counts)), "phrase": phrases.cast(pa.string()), "n": pa.array(counts, pa.int64())}


def bucket_rows(span: Span, frequent: np.ndarray) -> Iterator[dict]:
    buckets, counts = np.unique(span.pairs(frequent)[1], return_counts=True)
    yield {"place": pa.array(buckets.astype(np.uint32).view(np.int32)), "n": pa.array(counts, pa.int64())}


def word_places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, own in batch.groupby("lang")["phrase"]:
            yield pd.DataFrame({"place": (word_keys([w.encode() for w in own], lang) % np.uint64(BITS)).astype(np.int32)})


def bitmap_of(places: DataFrame) -> Broadcast:
    """A bitmap on all workers with the bits ``place`` set, counted from 0 and around its end."""
    bit = F.expr(f"cast(pmod(place, {BITS}) as int)")
    slots = places.select(bit.alias("bit")).groupBy(F.expr("shiftright(bit, 6)").alias("slot")).agg(F.expr("bit_or(shiftleft(1L, bit & 63))").alias("bits")).toPandas()
    bitmap = np.zeros(BITS // 64, np.uint64)
    bitmap[slots["slot"].to_numpy(np.int64)] = slots["bits"].to_numpy(np.int64).view(np.uint64)
    return places.sparkSession.sparkContext.broadcast(bitmap)


def frequent_phrases(texts: DataFrame, min_count: int, max_words: int) -> tuple[DataFrame, DataFrame]:
    """((lang, phrase, n) with at least ``min_count`` occurrences, (lang, total) words of each language)."""
    phrases, enough = "lang string, phrase string, n long", F.col("n") >= min_count
    every = settle(each_span(texts, lambda s: phrase_rows(s, [s.count_words()]), phrases).groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "words")
    words = every.where(enough)
    known = bitmap_of(words.mapInPandas(word_places, "place int"))
    buckets = each_span(texts, lambda s: bucket_rows(s, known.value), "place int, n long").groupBy("place").agg(F.sum("n").alias("n"))
    pairs = bitmap_of(buckets.where(enough))
    longer = each_span(texts, lambda s: phrase_rows(s, s.count_phrases(known.value, pairs.value, max_words)), phrases).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return words.unionByName(settle(longer.where(enough), "phrases")), every.groupBy("lang").agg(F.sum("n").alias("total"))


def merge_parts(counts: DataFrame) -> DataFrame:
    """(lang, phrase, a, words, k, first, rest, l, r): each phrase cut after its first k words, with the parts' counts."""
    cuts = (counts.withColumn("words", F.size(F.split("phrase", " "))).where("words > 1")
            .select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
            .withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("rest", F.expr("substring_index(phrase, ' ', k - words)")))
    by_start = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    by_end = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    return cuts.join(by_start.hint("merge"), ["lang", "first"]).join(by_end.hint("merge"), ["lang", "rest"])


def covered(parts: DataFrame) -> DataFrame:
    """(lang, phrase) of phrases that always have the same word before or behind them.

    A phrase that stands only inside a longer one, however much longer, has such a word.
    """
    shorter = parts.select("lang", F.explode(F.array(
        F.when((F.col("k") == F.col("words") - 1) & (F.col("a") == F.col("l")), F.col("first")),
        F.when((F.col("k") == 1) & (F.col("a") == F.col("r")), F.col("rest")))).alias("phrase"))
    return shorter.where("phrase is not null").distinct()


def score_cuts(parts: DataFrame, totals: DataFrame) -> DataFrame:
    """``parts`` with the language's ``total`` and ``score``, exact beyond 64 bits."""
    exact = [F.col(c).cast("decimal(20,0)").alias(f"_{c}") for c in ("a", "total", "l", "r")]
    return parts.join(totals, "lang").select("*", *exact).withColumn("score", F.expr("1000 * _a * _total div (_l * _r)"))


def mine_collocations(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT,
                      max_words: int = MAX_WORDS, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their words meet than by chance.

    Columns: lang, rank, phrase, a, l, r, n, score.  Words are lower-cased (A-Z) runs without space or tab
    within pieces that end at ``.,;:!?`` or a line break.  a, l and r count a phrase and its two
    parts at the cut with the least score, floor(1000 a n / (l r)), and n all words of the language.  A
    phrase that stands only inside one longer phrase is left out for that.  Null
    texts have no words, a null language is ``und``, repeated rows count each time, and ties go to
    the more frequent phrase, then to the first in byte order.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    counts, totals = frequent_phrases(texts, min_count, max_words)
    parts = settle(merge_parts(counts), "phrase-parts")
    weakest = score_cuts(parts, totals).groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "total")).alias("cut"))
    left = weakest.join(covered(parts), ["lang", "phrase"], "left_anti")
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    return left.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "cut.a", "cut.l", "cut.r", F.col("cut.total").alias("n"), "cut.score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collocations of every language among the documents."""
    return mine_collocations(read_table(spark, sf_dir, "documents"))
