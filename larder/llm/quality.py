"""Quality rules, line first: remove bad lines, then reject documents that lose too much.

Everything is a column expression.  Each line is judged alone: navigation
bars, shouted or symbol-ridden lines, stuttering lines and boilerplate
phrases fail.  What remains of the text decides about the document, next to
a few counts over the whole text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.tables import GAP_CHARACTERS, WORD_GAP, read_table, words_of

#: Phrases of notices and page furniture.
BOILERPLATE = (
    "all rights reserved", "accept cookies", "cookie policy", "enable javascript", "licensed under",
    "lorem ipsum", "privacy policy", "terms of use",
)
#: A word that ends in stacked marks, or a bar between menu items.
NOISY_WORD = r"[#*$%&|<>!](?:[#*$%&|<>!](?=\s|$)|(?<=\s\|)(?=\s|$))"
#: A word that the next one repeats.
STUTTER = r"(?<!\S)(\S++)(?=\s\1(?!\S))"
WORD = r"[^\x20\x09-\x0D]"
NO_SYMBOLS = r"[^#*$%&|<>]+"
PHRASE = f"(?i)(?=[{''.join(sorted({p[0] for p in BOILERPLATE}))}])(?:{'|'.join(BOILERPLATE)})"
#: Words of a window when repeated passages are counted; ``window_hashes`` is built for it.
WINDOW = 8


def judged_lines(text: Column, max_noisy: int, max_stutter: int) -> Column:
    """Array of (hash, n words, bad) for each line; a line without words is never bad."""
    def measure(line: Column) -> Column:
        return F.struct(
            F.xxhash64(line).alias("h"),
            F.when(line.rlike(WORD), F.size(F.split(F.btrim(line, F.lit(GAP_CHARACTERS)), WORD_GAP))).otherwise(0).alias("n"),
            F.regexp_count(line, F.lit(NOISY_WORD)).alias("noisy"),
            F.regexp_count(line, F.lit(STUTTER)).alias("stutter"),
            line.rlike(PHRASE).alias("phrase"))

    def judge(x: Column) -> Column:
        bad = (x["noisy"] * 100 > x["n"] * max_noisy) | (x["stutter"] * 100 > x["n"] * max_stutter) | x["phrase"]
        return F.struct(x["h"].alias("h"), x["n"].alias("n"), ((x["n"] > 0) & bad).alias("bad"))

    return F.transform(F.transform(F.split(text, "\n"), measure), judge)


def window_hashes(df: DataFrame, hashes: str) -> DataFrame:
    """Replace the word hashes by hashes of ``WINDOW`` words, doubling the reach three times."""
    def longer(reach: int) -> Column:
        return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + reach)))

    for reach in (1, 2, 4):
        df = df.withColumn(hashes, longer(reach))
    return df


def words_in_repeats(ranked: Column) -> Column:
    """Words covered by windows that occur twice; ``ranked`` holds (hash, start) in order."""
    starts = F.sort_array(F.filter(
        F.transform(ranked, lambda x, j: F.when(
            (F.get(ranked, j - 1)["h"] == x["h"]) | (F.get(ranked, j + 1)["h"] == x["h"]), x["i"])),
        lambda i: i.isNotNull()))
    return F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"])


def assess(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 20,
           max_repeated: int = 30, max_noisy: int = 30, max_stutter: int = 30,
           min_left: int = 33) -> DataFrame:
    """One row per document: key, counts, ``base_failed``, ``kept``, ``n_left``, ``clean_text``.

    ``base_failed`` marks texts under ``min_words`` words or with more than
    ``max_repeated`` percent of their words in repeated 8-word windows.
    ``kept`` also asks that ``min_left`` percent of the words survive the
    line rules.  Null and empty texts have no words, so they fail; a null
    text has a null ``clean_text``.  Repeated rows are judged alike.
    """
    whole = F.coalesce(F.col("_text"), F.lit(""))
    read = docs.select(F.col(key), F.col(text).alias("_text")).select(
        key, "_text", words_of(F.col("_text")).alias("_words"),
        judged_lines(whole, max_noisy, max_stutter).alias("_lines"))
    hashed = read.select(
        key, "_text", "_lines", F.size("_words").alias("_n"),
        F.aggregate("_words", F.lit(0), lambda a, w: a + F.length(w)).alias("word_chars"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"))
    windows = window_hashes(hashed, "_hashes").withColumn(
        "_windows", F.slice("_hashes", 1, F.greatest(F.lit(0), F.col("_n") - (WINDOW - 1))))
    # Most texts repeat no window, which a hash set tells without sorting.
    ranked = windows.withColumn("_ranked", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    full = F.transform(F.filter("_lines", lambda x: x["n"] > 0), lambda x: x["h"])
    clean = F.filter(F.split("_text", "\n"), lambda line, i: ~F.get("_lines", i)["bad"])
    counted = ranked.select(
        key, "_text", F.col("_n").cast("long").alias("n_words"), F.col("word_chars").cast("long").alias("word_chars"),
        F.length(F.regexp_replace(whole, NO_SYMBOLS, "")).cast("long").alias("n_symbols"),
        (F.size(full) - F.size(F.array_distinct(full))).cast("long").alias("n_dup_lines"),
        F.coalesce(words_in_repeats(F.col("_ranked")), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.aggregate("_lines", F.lit(0), lambda a, x: a + F.when(x["bad"], 0).otherwise(x["n"])).cast("long").alias("n_left"),
        F.array_join(clean, "\n").alias("clean_text"))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeated)
    return counted.select(
        key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("n_left") * 100 >= F.col("n_words") * min_left)).alias("kept"), "n_left", "clean_text")


def assess_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    return assess(read_table(spark, sf_dir, "documents")).drop("clean_text")
