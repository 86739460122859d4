"""Collocations against a count of all phrases in plain Python."""

import random
import re
from collections import Counter

from larder.llm import collocations


def mined(rows, min_count, max_words, top):
    """(lang, rank, phrase, a, l, r, n, score) by the definition, with whole numbers of any size."""
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, max_words + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates, scored = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}, []
        for p, a in candidates.items():
            if any(len(q) > len(p) and b >= a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in candidates.items()):
                continue
            score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, le, ri, totals[lang], -s) for i, (s, a, p, le, ri) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def odd_rows():
    rng = random.Random(3)
    words = ["the", "The", "of", "été", "Ünder", "x-1", "a", "b", "c", "日本", "\x1c"]
    rows = [("en", None), ("de", ""), (None, "New York, new york. NEW\tYORK"), (None, " . ,,"), ("fr", "no phrase recurs here")]
    for i in range(240):
        text = "".join(rng.choice(words) + rng.choice([" "] * 12 + ["  ", "\t", ", ", ".", "\r\n", "! "]) for _ in range(rng.randint(1, 40)))
        rows.append((("en", "de")[i % 2], text + " as soon as possible" * (i % 3)))
    return rows + rows[-20:]


def test_collocations_match_plain_counts(spark):
    rows = odd_rows()
    docs = spark.createDataFrame([(i, t, x, 0) for i, (x, t) in enumerate(rows)], "doc_id long, text string, lang string, n int").repartition(5)
    for min_count, max_words, top in ((3, 5, 2000), (12, 4, 25), (3, 2, 50)):
        got = [tuple(r) for r in collocations.mine_collocations(docs, min_count=min_count, max_words=max_words, top=top).collect()]
        assert sorted(got) == mined(rows, min_count, max_words, top)


def test_spans_cut_between_pieces_only():
    texts = [b"One two, three", b"", b"four " * 9 + b"five; six"]
    whole = collocations.STOP.join(texts).translate(collocations.FOLD)
    for size in (1, 7, 30, 500):
        parts = list(collocations.spans(texts, size))
        assert collocations.STOP.join(parts) == whole


def test_scores_beyond_64_bits(spark):
    counts = spark.createDataFrame([("en", "a", 3 * 10**12), ("en", "b", 10**12 + 1), ("en", "a b", 10**12)], "lang string, phrase string, n long")
    parts = collocations.merge_parts(counts)
    totals = spark.createDataFrame([("en", 9 * 10**13)], "lang string, total long")
    assert collocations.score_cuts(parts, totals).first()["score"] == 1000 * 10**12 * 9 * 10**13 // (3 * 10**12 * (10**12 + 1))


def test_no_documents(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
