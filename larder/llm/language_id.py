"""Language identification: multinomial naive Bayes over hashed character trigrams.

Training counts trigrams per language on Spark; the matrix of log
probabilities travels to the workers, which gather and sum its rows for many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.stretches import append_columns
from larder.llm.tables import read_table, settle

#: Trigram buckets of the model, which takes 128 KB for each language.
BUCKETS = 1 << 15
#: Expected number of training texts drawn per language; the rest is not needed for stable counts.
TEXTS_PER_LANGUAGE = 5_000
#: Languages whose counts are fetched, and whose probabilities are summed, at once.
FETCHED, SUMMED = 64, 16
#: Bytes or characters handled at once, which bounds a worker's memory for texts of any length.
CHUNK = 1 << 20


def trigram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(buckets of the character trigrams of all texts in a row, how many each text has); texts are lower-cased and framed by spaces."""
    framed = [f" {t.lower()} " for t in texts]
    codes = np.frombuffer("".join(framed).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    sizes = np.array([len(t) for t in framed])
    inside = np.ones(len(codes), bool)
    inside[np.concatenate([sizes.cumsum() - 1, sizes.cumsum() - 2])] = False  # these would reach into the next text
    at = np.flatnonzero(inside)
    mixed = (codes[at] * np.uint32(0x9E3779B1)) ^ (codes[at + 1] * np.uint32(0x85EBCA6B)) ^ (codes[at + 2] * np.uint32(0xC2B2AE35))
    return (mixed ^ (mixed >> np.uint32(15))) % np.uint32(BUCKETS), sizes - 2


def chunks(text: str) -> Iterator[str]:
    """The text in pieces that overlap by two characters, so that each trigram occurs once."""
    for at in range(0, max(len(text), 1), CHUNK):
        yield text[max(at - 2, 0):at + CHUNK]


def count_trigrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Trigram counts per language of one batch."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            counts = np.zeros(BUCKETS, np.int64)
            for text in texts:
                for part in chunks(text):
                    counts += np.bincount(trigram_buckets([part])[0], minlength=BUCKETS)
            hit = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "bucket": hit.astype(np.int32), "n": counts[hit]})


def train(labelled: DataFrame, text: str = "text", lang: str = "lang",
          texts_per_language: int = TEXTS_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """(languages, log-probability matrix of buckets x languages) from labelled texts, for every label.

    Rows without text or language are ignored.  Texts are drawn by a hash of
    their content at a rate per language that gives ``texts_per_language``
    on average.  Without any label the list is empty.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return [], np.zeros((BUCKETS, 0), np.float32)
    rates = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, texts_per_language / sizes[name]))])
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.element_at(rates, F.col("lang")) * (1 << 20))
    counted = settle(drawn.mapInPandas(count_trigrams, "lang string, bucket int, n long")
                     .groupBy("lang", "bucket").agg(F.sum("n").alias("n")), "trigrams")
    matrix = np.empty((BUCKETS, len(languages)), np.float32)
    for first in range(0, len(languages), FETCHED):
        names = languages[first:first + FETCHED]
        some = counted.where(F.col("lang").isin(names)).toPandas()
        counts, column = np.full((BUCKETS, len(names)), 0.1), {name: i for i, name in enumerate(names)}
        counts[some["bucket"].to_numpy(int), some["lang"].map(column).to_numpy(int)] += some["n"].to_numpy(float)
        matrix[:, first:first + FETCHED] = np.log(counts / counts.sum(axis=0))
    return languages, matrix


def score_texts(texts: list[str], matrix: np.ndarray) -> np.ndarray:
    """Probability of each language for texts that aren't empty, all at once; a long text comes alone, in chunks.

    The evidence of n trigrams is weighted as that of sqrt(n) independent
    ones, which keeps the probabilities of long texts from all being 1.
    """
    totals, n = np.zeros((len(texts), matrix.shape[1])), np.zeros(len(texts))
    for part in ([p] for p in chunks(texts[0])) if len(texts) == 1 else [texts]:
        buckets, sizes = trigram_buckets(part)
        n += sizes
        for a in range(0, matrix.shape[1], SUMMED):
            totals[:, a:a + SUMMED] += np.add.reduceat(matrix[buckets, a:a + SUMMED], sizes.cumsum() - sizes, axis=0, dtype=np.float64)
    odds = np.exp((totals - totals.max(axis=1, keepdims=True)) / np.sqrt(n)[:, None])
    return odds / odds.sum(axis=1, keepdims=True)


def identify(docs: DataFrame, languages: list[str], matrix: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, which replace columns of these names.

    ``und`` with score 0 marks null texts, texts without a letter (the empty
    one included), and every text if the model knows no language.  Ties go to
    the language first in the alphabet.  Repeated rows get the same result.
    """
    model = docs.sparkSession.sparkContext.broadcast(matrix)

    def compute(raw: list) -> list[list]:
        texts = [(t or b"").decode("utf-8", "surrogatepass") for t in raw]
        told = [i for i, t in enumerate(texts) if languages and any(map(str.isalpha, t))]
        found, scores = ["und"] * len(texts), [0.0] * len(texts)
        if told:
            for i, p in zip(told, score_texts([texts[i] for i in told], model.value), strict=True):
                found[i], scores[i] = languages[int(p.argmax())], float(p.max())
        return [found, scores]

    return append_columns(docs, F.col(text), [], "lang_pred string, score double", compute, CHUNK)


def held_out(key: Column) -> Column:
    """True for the fifth of the documents that training never sees."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def identify_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; the model learns from those not held out."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    languages, matrix = train(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs, languages, matrix).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
