"""Line dedup: delete later copies of runs of lines, found with a suffix array.

Each document is a sequence of line ids.  Only lines that occur more than
once can be part of a repeated run, so sequences are cut at all others, and
stretches with too few words are left out.  The suffixes of what remains are
ranked by distributed prefix doubling.  Equal ranks are intervals of the
suffix array whose members share a prefix; the first member of an interval in
corpus order stays, and the lines that the others share with it are deleted.

A run needs ``min_words`` words.  Every line of a repeated run either starts a
shortest stretch with that many words inside the run, or lies in the shortest one
that ends where the run ends.  Ranks are therefore needed for short prefixes only, and the number of
doublings doesn't depend on the length of runs or documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.tables import GAP_CHARACTERS, WORD_GAP, lookup, read_table, settle

#: Words that a repeated run must have to be deleted.
MIN_WORDS = 50


def count_words(line: Column) -> Column:
    return F.when(line.rlike(r"[^\x20\x09-\x0D]"), F.size(F.split(F.btrim(line, F.lit(GAP_CHARACTERS)), WORD_GAP))).otherwise(0)


def line_table(docs: DataFrame) -> DataFrame:
    """One row per line with a word: doc, place among those lines, two hashes as its id, n words."""
    lines = F.transform(F.split("text", "\n"), lambda x, i: F.struct(
        i.alias("line"), F.xxhash64(x).alias("a"), F.xxhash64(F.lit(1), x).alias("b"), count_words(x).alias("n")))
    worded = F.filter(lines, lambda x: x["n"] > 0)
    return docs.select("doc", F.posexplode(worded).alias("place", "x")).select("doc", "place", "x.*")


def repeated_stretches(lines: DataFrame, min_words: int) -> DataFrame:
    """Lines that occur more than once, in stretches of neighbours with ``min_words`` words or more."""
    common = lines.groupBy("a", "b").agg(F.count("*").alias("times")).where("times > 1").select("a", "b")
    kept = lines.join(common, ["a", "b"]).dropDuplicates(["doc", "place"])
    by_place = Window.partitionBy("doc").orderBy("place")
    marked = kept.withColumn("stretch", F.col("place") - F.row_number().over(by_place))
    total = F.sum("n").over(Window.partitionBy("doc", "stretch"))
    return marked.withColumn("total", total).where(F.col("total") >= min_words).drop("total")


def prefix_ranks(lines: DataFrame, depth: int) -> DataFrame:
    """Ranks of the suffixes by their first 1, 2, 4, ... lines, as array ``ranks``, up to ``depth`` lines.

    One doubling sorts the distinct pairs of a rank and the rank that many
    lines further on; a pair's place in that order is the new rank.  Places
    have gaps between partitions, which does no harm.
    """
    ordered = Window.partitionBy("doc", "stretch").orderBy("place")
    state, reach = lines.withColumn("ranks", F.array().cast("array<bigint>")), 0
    while reach < depth:
        if reach:
            further = F.lead(F.element_at("ranks", -1), reach).over(ordered)
            pair = [F.element_at("ranks", -1), F.coalesce(further, F.lit(-1))]
        else:
            pair = [F.col("a"), F.col("b")]
        state = state.withColumn("_x", pair[0]).withColumn("_y", pair[1])
        ranked = settle(state.select("_x", "_y").distinct().orderBy("_x", "_y")
                        .withColumn("_r", F.monotonically_increasing_id()), "prefix-ranks")
        state = settle(state.join(ranked, ["_x", "_y"]).withColumn("ranks", F.array_append("ranks", F.col("_r")))
                       .drop("_x", "_y", "_r"), "suffixes")
        reach = max(1, 2 * reach)
    return state


def run_prefixes(lines: DataFrame, min_words: int) -> DataFrame:
    """Array ``lengths`` per suffix: every n whose first n lines have ``min_words`` words, but not without the first or the last."""
    ordered = Window.partitionBy("doc", "stretch").orderBy("place")
    ahead = lines.withColumn("_next", F.collect_list("n").over(ordered.rowsBetween(0, min_words - 1)))
    sums = F.aggregate(
        "_next", F.struct(F.lit(0).alias("words"), F.lit(0).alias("n"), F.array().cast("array<int>").alias("lengths")),
        lambda a, w: F.struct(
            (a["words"] + w).alias("words"), (a["n"] + 1).alias("n"),
            F.when((a["words"] + w >= min_words) & (F.least(a["words"], a["words"] + w - F.col("n")) < min_words),
                   F.array_append(a["lengths"], a["n"] + 1)).otherwise(a["lengths"]).alias("lengths")),
        lambda a: a["lengths"])
    return ahead.withColumn("lengths", sums).drop("_next")


def later_copies(suffixes: DataFrame) -> DataFrame:
    """(doc, start, end) of every prefix whose interval of the suffix array has an earlier member."""
    each = suffixes.select("doc", "stretch", "place", "ranks", F.explode("lengths").alias("length"))
    level = F.floor(F.log2(F.col("length") + 0.5)).cast("int")
    heads = each.withColumn("level", level).withColumn("back", F.expr("place + length - shiftleft(1, level)"))
    tails = suffixes.select("doc", F.col("place").alias("back"), F.col("ranks").alias("back_ranks"))
    keyed = heads.join(tails, ["doc", "back"]).select(
        "doc", "place", "length", F.get("ranks", F.col("level")).alias("x"), F.get("back_ranks", F.col("level")).alias("y"))
    first = keyed.groupBy("length", "x", "y").agg(F.min(F.struct("doc", "place")).alias("first"), F.count("*").alias("times")).where("times > 1")
    later = keyed.join(first, ["length", "x", "y"]).where(F.struct("doc", "place") > F.col("first"))
    # A run that overlaps its own first copy loses only what goes beyond that copy.
    own = F.when(F.col("doc") == F.col("first.doc"), F.col("first.place") + F.col("length")).otherwise(0)
    return later.select("doc", F.greatest("place", own).alias("start"), (F.col("place") + F.col("length")).alias("end"))


def dedup_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """All rows and columns of ``docs``, the text without later copies of repeated runs, and ``n_removed`` lines.

    A run is a stretch of lines, at least ``min_words`` words together, that
    stands earlier in the corpus too: in a document with a smaller key, or
    further up in the same one.  Lines without a word neither break nor form
    runs and are kept, unless all other lines go: then the text is empty.
    Null and empty texts stay as they are.  Rows with equal key and text
    count as one document and get the same result.
    """
    held = docs.withColumn("_doc", F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text")))
    lines = settle(line_table(held.select(F.col("_doc").alias("doc"), F.col(text).alias("text"))), "lines")
    stretches = run_prefixes(settle(repeated_stretches(lines, min_words), "repeated-lines"), min_words)
    suffixes = settle(stretches, "stretches")
    depth = suffixes.agg(F.max(F.array_max("lengths"))).first()[0] or 0
    cuts = later_copies(prefix_ranks(suffixes, depth)).groupBy("doc", "start").agg(F.max("end").alias("end"))
    upto = F.max("end").over(Window.partitionBy("doc").orderBy("place"))
    dead = (suffixes.select("doc", "place", "line").join(cuts.withColumnRenamed("start", "place"), ["doc", "place"], "left")
            .withColumn("upto", upto).where("upto > place").groupBy("doc").agg(F.collect_set("line").alias("_dead")))
    every = F.split(text, "\n")
    left = F.transform(F.array_except(F.sequence(F.lit(0), F.size(every) - 1), F.col("_dead")), lambda i: F.get(every, i))
    worded = F.exists(left, lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    cleaned = F.when(F.col("_dead").isNull(), F.col(text)).when(worded, F.array_join(left, "\n")).otherwise("")
    joined = held.join(lookup(settle(dead.withColumnRenamed("doc", "_doc"), "removed-lines"), 64 + 8 * F.size("_dead")), "_doc", "left")
    return joined.select(*[cleaned.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns if c != "n_removed"],
                         F.coalesce(F.size("_dead"), F.lit(0)).alias("n_removed"))


def dedup_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with later copies of repeated passages removed."""
    return dedup_lines(read_table(spark, sf_dir, "documents"))
