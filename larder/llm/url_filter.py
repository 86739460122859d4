"""URL filter: host and path rules first, then a weighted vocabulary of suspect terms.

An Aho-Corasick automaton finds every term of the vocabulary in one pass over
the URL.  A hit counts only when no letter or digit touches it, so ``sussex``
is no hit for ``sex``.  One strict term, or several different soft ones,
blocks the URL.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.tables import read_table

#: Terms that block a URL alone.
STRICT_TERMS = (
    "adult", "camgirl", "camgirls", "casino", "casinos", "escort", "escorts", "hentai", "malware",
    "phishing", "porn", "porno", "sex", "viagra", "warez", "xxx",
)
#: Terms that block a URL when ``min_soft`` different ones occur.
SOFT_TERMS = (
    "ads", "bet", "bets", "betting", "bonus", "cheap", "click", "crack", "dating", "deal", "farm",
    "free", "jackpot", "keygen", "loan", "loans", "pills", "poker", "prize", "promo", "spam",
    "torrent", "track", "win",
)
#: (host, path prefix, verdict); a rule also covers the host's subdomains.
PRODUCTION_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def count_terms(urls: pd.Series, automaton) -> pd.DataFrame:
    """Different strict and soft terms per URL, each bounded by non-alphanumerics."""
    strict, soft = [], []
    for url in urls:
        text = (url or "").lower()
        found: dict[str, set[str]] = {"strict": set(), "soft": set()}
        for end, (term, kind) in automaton.iter(text):
            start = end - len(term) + 1
            if (start == 0 or not text[start - 1].isalnum()) and not text[end + 1:end + 2].isalnum():
                found[kind].add(term)
        strict.append(len(found["strict"]))
        soft.append(len(found["soft"]))
    return pd.DataFrame({"n_strict": strict, "n_soft": soft}, dtype="int32")


def term_counter(strict_terms, soft_terms):
    """A vectorised UDF url -> (n_strict, n_soft); each worker builds the automaton once."""
    vocabulary = {**dict.fromkeys(soft_terms, "soft"), **dict.fromkeys(strict_terms, "strict")}

    @F.pandas_udf("n_strict int, n_soft int")
    def counter(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for term, kind in vocabulary.items():
            automaton.add_word(term, (term, kind))
        automaton.make_automaton()
        for urls in batches:
            yield count_terms(urls, automaton)

    return counter


def judge_urls(pages: DataFrame, key: str = "page_id", url: str = "url", rules=PRODUCTION_RULES,
               strict_terms=STRICT_TERMS, soft_terms=SOFT_TERMS, min_soft: int = 2) -> DataFrame:
    """One verdict per row: key, host, path, rule, verdict, n_strict, n_soft.

    The host lies between the first ``://`` and the next ``/``, ``?`` or ``#``
    (A-Z lower-cased), the path between it and ``?`` or ``#``.  The longest
    fitting rule decides; without one, the vocabulary does.  A null URL or one
    without ``://`` has an empty host and path and fits no rule; null is
    allowed, as no term speaks against it.  Repeated rows keep a verdict each,
    and other columns of the input are ignored.
    """
    lower = F.translate(F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)", 1),
                        string.ascii_uppercase, string.ascii_lowercase)
    parts = pages.select(
        F.col(key), F.col(url).alias("_url"), F.coalesce(lower, F.lit("")).alias("host"),
        F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit("")).alias("path"))
    rule, decision = F.lit(None).cast("string"), F.lit(None).cast("string")
    for host, prefix, verdict in sorted(rules, key=lambda r: len(r[0]) + len(r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(prefix)
        rule, decision = F.when(fits, f"{host}{prefix}").otherwise(rule), F.when(fits, verdict).otherwise(decision)
    counted = parts.withColumn("_terms", term_counter(strict_terms, soft_terms)("_url"))
    suspect = (F.col("_terms.n_strict") > 0) | (F.col("_terms.n_soft") >= min_soft)
    return counted.select(
        key, "host", "path", rule.alias("rule"),
        F.coalesce(decision, F.when(suspect, "block").otherwise("allow")).alias("verdict"),
        "_terms.n_strict", "_terms.n_soft")


def judge_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdicts for every crawled page."""
    return judge_urls(read_table(spark, sf_dir, "pages"))
