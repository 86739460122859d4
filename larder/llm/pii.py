"""Personal data: strict patterns, then candidates that boosted trees accept.

Strict formats (e-mail, IP address, payment card, international phone) are
always reported.  Beside them a looser generator proposes overlapping
candidates: every run of digit groups that could be a phone or card number,
and addresses with a spelt-out "at".  Boosted trees score them from format and
context, and a calibrated threshold selects what is reported too.

The trees learn from values of known kind, planted in passages of the corpus:
personal data in many spellings, and plain numbers that look alike.
"""

from __future__ import annotations

import random
import re
from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.tables import read_table

#: Kinds of personal data, in the order that breaks ties between spans.
KINDS = ("email", "ip", "card", "phone")
#: Passages of the corpus that values are planted in for training, and how many values.
TRAINING_PASSAGES = 1_000
TRAINING_VALUES = 6_000
#: Candidates that are scored at a time.
BLOCK = 20_000

#: Spellings of personal data: ``#`` is a digit, ``@`` a lower-case letter.
PHONES = (
    "(###) ###-####", "###-###-####", "###.###.####", "### ### ####", "+# (###) ###-####", "+## ### ### ####",
    "0## #### ####", "0### ######", "0###/#######", "0# ## ## ## ##", "00## ### #######",
)
CARDS = ("################", "#### #### #### ####", "####-####-####-####", "####.####.####.####", "#### ###### #####")
ADDRESSES = ("@@@@@ (at) @@@@@@.com", "@@@.@@@@ [at] @@@@@ [dot] org", "@@@@##(at)@@@@@@@.net", "@@@@@@ (at) @@@@.@@@@@.de")
#: Plain values that look like them: counts, codes, dates, versions, coordinates, hashes and prose.
PLAIN = (
    "########", "#########", "##########", "#############", "################", "#### #### #### ####", "978-#-##-######-#",
    "20##-0#-1# 1#:##", "19##-20##", "1#.0#.20##", "#.###.###", "### ### ###", "##.#### ##.####", "##.#.####.###", "######-####",
    "# ## ### ## #", "@##@########@@#", "#######@@##@", "@@@@@ (at) @@@@@. @@@@@@", "@@@ (at) ##.##",
)
CUES = ("call", "phone:", "tel.", "contact", "Telefon", "mobile", "e-mail", "correo")
PLAIN_CUES = ("order", "no.", "id", "ISBN", "version", "page", "Nummer", "ref")

DIGIT = re.compile(r"[0-9]")
SPELT_AT = re.compile(r"[(\[]at[)\]]", re.IGNORECASE)
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Digits, and what may stand between the groups of one number.
GROUP = re.compile(r"[0-9]++")
GAP = re.compile(r"[ ()./-]{1,3}")
LOOSE_ADDRESS = re.compile(
    r"(?<![\w.])[\w.]{1,40}+ ?[(\[]at[)\]] ?\w{1,40}(?:(?: ?[(\[]dot[)\]] ?|\.)\w{1,20}){1,4}", re.IGNORECASE)
#: Words before a candidate that speak for contact data, and for plain numbers.
CONTACT_WORDS = re.compile(
    r"\b(?:call|cell|contact|correo|courriel|e-?mail|fax|handy|m[oó]vil|mobile?|phone|reach|t[eé]l|t[eé]l[eé]fono?|téléphone|text|whatsapp)\b",
    re.IGNORECASE)
NUMBER_WORDS = re.compile(r"\b(?:id|invoice|isbn|no|num[eé]ro|number|nummer|order|page|ref|version)\b", re.IGNORECASE)


def luhn(digits: str) -> bool:
    """Check sum of payment card numbers."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def digits_of(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses, searched from each ``@`` so that long unbroken texts stay linear."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and LOCAL_PART.match(text[start - 1]):
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        done = found.end() if found else at + 1
        if found:
            yield start, done
        at = text.find("@", done)


def strict_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of everything in a strict format, per kind leftmost and without overlap."""
    spans = [(a, "email", b) for a, b in emails(text)]
    if not DIGIT.search(text):
        return spans
    for m in IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
            spans.append((m.start(), "ip", m.end()))
    for m in CARD.finditer(text):
        if 12 <= len(d := digits_of(m[0])) <= 19 and luhn(d):
            spans.append((m.start(), "card", m.end()))
    for m in PHONE.finditer(text):
        if 9 <= len(digits_of(m[0])) <= 15:
            spans.append((m.start(), "phone", m.end()))
    return spans


def number_runs(text: str) -> Iterator[tuple[int, int]]:
    """Every run of up to seven neighbouring digit groups with 7 to 19 digits, with a plus sign or bracket before it."""
    open_runs: list[tuple[int, int]] = []
    before = 0
    for m in GROUP.finditer(text):
        start, end = m.span()
        if open_runs and not GAP.fullmatch(text, before, start):
            open_runs = []
        before, size = end, end - start
        first = start - (text[start - 1:start] == "(")
        first -= text[first - 1:first] == "+"
        open_runs = [(a, n + size) for a, n in [*open_runs[-6:], (first, 0)] if n + size <= 19]
        yield from ((a, end) for a, n in open_runs if n >= 7)


def candidates(text: str, strict: list[tuple[int, str, int]]) -> Iterator[tuple[int, int]]:
    """Overlapping spans that may be personal data, apart from the strict ones."""
    taken = np.zeros(0, int) if not strict else np.array(sorted((a, b) for a, _, b in strict))
    ends = np.maximum.accumulate(taken[:, 1]) if strict else taken
    found = number_runs(text) if DIGIT.search(text) else iter(())
    spelt = (m.span() for m in LOOSE_ADDRESS.finditer(text)) if SPELT_AT.search(text) else iter(())
    for start, end in chain(found, spelt):
        earlier = np.searchsorted(taken[:, 0], end) if strict else 0
        if not earlier or ends[earlier - 1] <= start:
            yield start, end


def features(text: str, start: int, end: int) -> list[float]:
    """Format of the span and what stands around it."""
    span, before = text[start:end], text[max(0, start - 40):start]
    groups = GROUP.findall(span) or [""]
    sizes = [len(g) for g in groups]
    digits = "".join(groups)
    beside = text[max(0, start - 2):start], text[end:end + 2]
    return [
        sum(sizes), len(sizes), sizes[0], sizes[-1], max(sizes), min(sizes), len(sizes) > 1 and sizes[1], span[0] == "+", "(" in span[:2],
        digits[:1] == "0", digits[:2] in ("19", "20"), digits[:3] in ("978", "979"), span.count("."), span.count("-"), span.count(" "), span.count("/"),
        sum(c.isalpha() for c in span), ". " in span, len(digits) >= 12 and luhn(digits),
        bool(CONTACT_WORDS.search(before)), bool(NUMBER_WORDS.search(before)),
        beside[0][-1:].isalnum(), beside[1][:1].isalnum(), bool(DIGIT.search(beside[0])), bool(DIGIT.search(beside[1])), beside[1][:1] == ":",
    ]


def kind_of(span: str) -> str:
    """Kind of an accepted candidate."""
    digits = digits_of(span)
    return "email" if SPELT_AT.search(span) else "card" if len(digits) >= 12 and luhn(digits) else "phone"


@dataclass
class BoostedTrees:
    """Gradient boosting with logistic loss over trees of depth two."""

    base: float
    trees: list[tuple]
    threshold: float = 1.0

    @staticmethod
    def split(bins: np.ndarray, edges: list[np.ndarray], grad: np.ndarray) -> tuple[int, float]:
        """Feature and cut with the greatest gain in squared gradient sums."""
        best = (-1.0, 0, np.inf)
        for j, cuts in enumerate(edges):
            n = np.cumsum(np.bincount(bins[:, j], minlength=len(cuts) + 1))[:len(cuts)]
            left = np.cumsum(np.bincount(bins[:, j], grad, len(cuts) + 1))[:len(cuts)]
            inside = (n > 0) & (n < len(grad))
            if inside.any():
                gain = np.where(inside, left ** 2 / np.maximum(n, 1) + (grad.sum() - left) ** 2 / np.maximum(len(grad) - n, 1), -1)
                best = max(best, (float(gain.max()), j, float(cuts[gain.argmax()])))
        return best[1:]

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, rounds: int = 30, rate: float = 0.3) -> BoostedTrees:
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        model = cls(float(np.log(share / (1 - share))), [])
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, 17)[:-1], method="lower")) for column in x.T]
        bins = np.stack([np.searchsorted(cuts, column) for cuts, column in zip(edges, x.T, strict=True)], axis=1)
        raw = np.full(len(y), model.base)
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-raw))
            top = cls.split(bins, edges, y - p)
            side = x[:, top[0]] <= top[1]
            cuts = [cls.split(bins[s], edges, (y - p)[s]) if s.any() else (0, np.inf) for s in (side, ~side)]
            leaf = cls.leaf(x, top, cuts)
            step = [rate * (y - p)[leaf == k].sum() / ((p * (1 - p))[leaf == k].sum() + 1) for k in range(4)]
            model.trees.append((top, cuts, np.array(step)))
            raw += model.trees[-1][2][leaf]
        return model

    @staticmethod
    def leaf(x: np.ndarray, top, cuts) -> np.ndarray:
        right = x[:, top[0]] > top[1]
        below = np.where(right, x[:, cuts[1][0]] > cuts[1][1], x[:, cuts[0][0]] > cuts[0][1])
        return 2 * right + below

    def score(self, x: np.ndarray) -> np.ndarray:
        raw = np.full(len(x), self.base)
        for top, cuts, step in self.trees:
            raw += step[self.leaf(x, top, cuts)]
        return 1 / (1 + np.exp(-raw))


def spell(form: str, rng: random.Random) -> str:
    """A random value in the spelling ``form``; those of cards get a right check digit."""
    value = "".join(rng.choice("123456789") if c == "#" else rng.choice("abcdefghijklmnoprstuvw") if c == "@" else c for c in form)
    if form in CARDS:
        value = next(v for v in (value[:-1] + d for d in "0123456789") if luhn(digits_of(v)))
    return value


def planted(passages: list[str], values: int, seed: int) -> Iterator[tuple[str, set[tuple[int, int]], tuple[int, int]]]:
    """Passages with one or two planted values: text, spans that are personal data, and the planted stretch."""
    rng = random.Random(seed)
    for _ in range(values):
        passage = rng.choice(passages) if passages else ""
        cut = passage.find(" ", rng.randrange(len(passage) + 1)) + 1
        text, spans = passage[:cut], set()
        begin = len(text)
        for _ in range(rng.choice((1, 1, 1, 2))):
            personal = rng.random() < 0.5
            form = rng.choice(rng.choice((PHONES, PHONES, CARDS, ADDRESSES)) if personal else PLAIN)
            value = spell(form, rng)
            if not personal and len(digits := digits_of(value)) >= 12 and luhn(digits):
                continue
            if rng.random() < 0.3:
                text += rng.choice(CUES if personal else PLAIN_CUES) + " "
            if personal:
                spans.add((len(text), len(text) + len(value)))
            text += value + rng.choice((" ", " ", ", ", ". "))
        yield text + passage[cut:], spans, (begin, len(text))


def examples(passages: list[str], values: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the candidates in planted stretches."""
    x, y = [], []
    for text, spans, (begin, end) in planted(passages, values, seed):
        for a, b in candidates(text, strict_spans(text)):
            if begin <= a and b <= end:
                x.append(features(text, a, b))
                y.append((a, b) in spans)
    return np.array(x, float), np.array(y, float)


def train(docs: DataFrame, text: str = "text", passages: int = TRAINING_PASSAGES, values: int = TRAINING_VALUES,
          precision: float = 0.99) -> BoostedTrees:
    """Trees trained on ``values`` values planted in up to ``passages`` short passages of ``docs``.

    The threshold is the least score above which candidates in further planted
    passages reach ``precision``.  Without any text, values stand alone.
    """
    at = F.pmod(F.xxhash64(text), F.greatest(F.length(text), F.lit(1))).cast("int") + 1
    drawn = docs.where(F.length(text) > 0).select(F.substring(F.col(text), at, F.lit(200)).alias("passage"), F.xxhash64(text).alias("h"))
    # One passage per bucket of hashes: partial results are merged by executors, and copies share a bucket.
    kept = drawn.groupBy(F.pmod("h", F.lit(passages)).alias("bucket")).agg(F.min(F.struct("h", "passage")).alias("first"))
    found = [r["first"]["passage"] for r in kept.orderBy("bucket").collect()]
    model = BoostedTrees.fit(*examples(found, values, seed=1), rounds=80)
    x, y = examples(found, values // 2, seed=2)
    scores = model.score(x)
    order = np.argsort(-scores, kind="stable")
    right = np.cumsum(y[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(right >= precision)
    model.threshold = float(scores[order][good[-1]]) if len(good) else 1.0
    return model


def accepted(text: str, strict: list[tuple[int, str, int]], model: BoostedTrees) -> list[tuple[int, str, int]]:
    """Candidates apart from strict spans that the model accepts, the surest first where they overlap."""
    good: list[tuple[float, int, int]] = []
    for block in batched(candidates(text, strict), BLOCK):
        scores = model.score(np.array([features(text, a, b) for a, b in block], float))
        good += [(-score, a, b) for score, (a, b) in zip(scores, block, strict=True) if score >= model.threshold]
    taken: list[tuple[int, int]] = []
    for _, start, end in sorted(good):
        i = bisect(taken, (start, end))
        if (i == 0 or taken[i - 1][1] <= start) and (i == len(taken) or end <= taken[i][0]):
            taken.insert(i, (start, end))
    return [(a, kind_of(text[a:b]), b) for a, b in taken]


def joined(spans: list[tuple[int, str, int]]) -> str:
    """``kind:start:end`` of the spans by start, then kind, with commas between."""
    ordered = sorted(spans, key=lambda s: (s[0], KINDS.index(s[1]), s[2]))
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in ordered)


def find_spans(docs: DataFrame, model: BoostedTrees, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ``strict`` and ``spans`` as joined text, and ``redacted``.

    Offsets count code points and ends are exclusive.  ``redacted`` has each
    span replaced by its kind in brackets.  A null text has no spans and stays
    null; repeated rows are searched alike.
    """
    @F.pandas_udf("strict string, spans string, redacted string")
    def find(texts: pd.Series) -> pd.DataFrame:
        out = []
        for t in texts:
            strict = strict_spans(t or "")
            spans = strict + accepted(t or "", strict, model)
            parts, done = [], 0
            for start, kind, end in sorted(spans, key=lambda s: (s[0], -s[2])):
                if start >= done:
                    parts += [t[done:start], f"[{kind}]"]
                done = max(done, end)
            out.append((joined(strict), joined(spans), t if t is None else "".join([*parts, t[done:]])))
        return pd.DataFrame(out, columns=["strict", "spans", "redacted"])

    return docs.select(F.col(key), find(F.col(text)).alias("_f")).select(key, "_f.*")


def find_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spans of personal data in every document, with counts per strict kind."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_spans(docs, train(docs))
    counts = [F.regexp_count("strict", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2("strict", 256).alias("base_sha256"), "spans")
