"""Secret scan with a ledger of text versions that were scanned before.

A text is addressed by the hash of its content, however many documents or
versions hold it.  The ledger notes which hashes each version of the rules
has seen; only the others are scanned, and findings are joined back to every
document with that content.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.tables import read_table
from larder.session import scratch_path


class Rule(NamedTuple):
    """A kind of secret.  ``hints`` are cheap strings of which a lower-cased text must hold one;
    the secret itself is ``group`` of the pattern and has at least ``least`` characters."""

    kind: str
    pattern: str
    hints: tuple[str, ...] = ()
    group: int = 0
    least: int = 0


#: In the order that breaks ties between findings that start together.
RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         ("passw", "secret", "token", "apikey", "api_key"), group=1, least=6),
    Rule("access", "AKIA[A-Z0-9]+", ("akia",), least=20),
    Rule("hex", "[0-9a-f]{24,}"),
    Rule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", ("private key-----",)),
    Rule("host_token", "gh[opsu]_[A-Za-z0-9]+", ("gh",), least=40),
)
FINDINGS = "blob binary, spans array<struct<start:int,rank:int,end:int,kind:string>>"


def rules_version(rules: tuple[Rule, ...]) -> str:
    """Changes whenever a rule does, so that changed rules see every text again."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def pieces(text: Column, rule: Rule) -> Column:
    r"""The text cut after each match of the rule: \G ties every piece to the end of the one before."""
    found = F.regexp_extract_all(text, F.lit(rf"\G(?s:.*?)(?:{rule.pattern})"), F.lit(0))
    if not rule.hints:
        return found
    hinted = F.lit(False)
    for hint in rule.hints:
        hinted = hinted | F.col("_lower").contains(hint)
    return F.when(hinted, found)


def find_secrets(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings per blob that has any: blob, spans in order of start and rule.

    ``blobs`` has blob and text.  Matches of a rule are the leftmost ones
    without overlap; those with too short a secret are dropped afterwards.
    Offsets count code points, ends are exclusive.
    """
    cut = blobs.withColumn("_lower", F.lower("text")).select("blob", F.explode(F.array(*[
        F.struct(F.lit(i).alias("rank"), pieces(F.col("text"), r).alias("pieces")) for i, r in enumerate(rules)])).alias("_r"))
    each = cut.select("blob", "_r.rank", F.posexplode("_r.pieces").alias("i", "piece"))
    match, secret, kind, least = F.lit(""), F.lit(""), F.lit(""), F.lit(0)
    for i, r in enumerate(rules):
        whole = rf"^(?s:.*?)({r.pattern})\z"
        here = F.col("rank") == i
        match = F.when(here, F.regexp_extract("piece", whole, 1)).otherwise(match)
        secret = F.when(here, F.regexp_extract("piece", whole, 1 + r.group)).otherwise(secret)
        kind, least = F.when(here, r.kind).otherwise(kind), F.when(here, r.least).otherwise(least)
    so_far = Window.partitionBy("blob", "rank").orderBy("i")
    placed = each.select("blob", "rank", F.sum(F.length("piece")).over(so_far).cast("int").alias("end"),
                         F.length(match).alias("n"), (F.length(secret) >= least).alias("ok"), kind.alias("kind"))
    span = F.struct((F.col("end") - F.col("n")).alias("start"), "rank", "end", "kind")
    return placed.where("ok").groupBy("blob").agg(F.sort_array(F.collect_list(span)).alias("spans"))


def read_ledger(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A part of the ledger, empty before anything has been written there."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def scan_documents(docs: DataFrame, ledger: str, key: str = "doc_id", text: str = "text",
                   rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: key, blob, spans; scans only content the ledger lacks.

    Findings are written before the content is noted as seen: after a failure
    in between, the content is scanned again and findings stay the same.  A
    null text has a null blob and no spans.
    """
    spark, at = docs.sparkSession, f"{ledger.rstrip('/')}/rules={rules_version(rules)}"
    held = docs.select(F.col(key), F.col(text).alias("text"), F.unhex(F.sha2(text, 256)).alias("blob"))
    first = held.where("blob is not null").groupBy("blob").agg(F.min(key).alias(key))
    seen = read_ledger(spark, f"{at}/seen", "blob binary")
    unseen = first.join(seen, "blob", "left_anti")
    # A key may be repeated, with another text or the same, so the hash is compared as well and one row kept.
    texts = held.join(unseen, [key, "blob"], "left_semi").dropDuplicates([key, "blob"]).select("blob", "text")
    find_secrets(texts, rules).write.mode("append").parquet(f"{at}/findings")
    unseen.select("blob").write.mode("append").parquet(f"{at}/seen")
    findings = read_ledger(spark, f"{at}/findings", FINDINGS).groupBy("blob").agg(F.first("spans").alias("spans"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    return held.select(key, "blob").join(findings, "blob", "left").select(key, "blob", F.coalesce("spans", none).alias("spans"))


def count_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def joined(spans: Column) -> Column:
    """``kind:start:end`` of the spans with commas between."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document, from a ledger that starts empty."""
    found = scan_documents(read_table(spark, sf_dir, "documents"), scratch_path(spark, "secret-ledger"))
    strict = RULES[:3]
    base = F.filter("spans", lambda s: s["rank"] < len(strict))
    return found.select("doc_id", *[count_of(r.kind) for r in strict], F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
