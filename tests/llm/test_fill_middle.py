"""Fill-in-the-middle texts against a plain restatement with slices, and an exact way back."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from larder.llm import fill_middle

TEXTS = [None, "", " ", "a", " a  b\n", "\tthé quick\r\nbrown – fox  ", "with <S> inside", "<P", "P> x <", "so <" * 40, "\x0b\x0c", "日本 語 " * 30, "a b " * 200_000]
TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plainly(key, text, fim, spm):
    text = text or ""
    ends = [0, *[m.end() for m in TOKEN.finditer(text)]]
    n, h = len(ends) - 1, hashlib.sha256(f"42:{key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= fim:
        return n, "plain", None, None, text
    a, b = sorted((ends[h1 % (n + 1)], ends[h2 % (n + 1)]))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < spm:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize(("fim", "spm"), [(50, 80), (100, 50), (0, 50)])
def test_outputs_match_slices_and_restore_exactly(spark, fim, spm):
    texts = dict(enumerate(TEXTS * 4))
    docs = spark.createDataFrame([(i, t, "clash", [i]) for i, t in texts.items()], "doc_id long, text string, form string, _text array<int>")
    made = fill_middle.fill_in_middle(docs, fim_percent=fim, spm_percent=spm)
    rows = fill_middle.restore_texts(made).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = plainly(r["doc_id"], texts[r["doc_id"]], fim, spm)
        assert (r["n_tokens"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == want
        assert r["output_sha256"] == hashlib.sha256(want[-1].encode()).hexdigest()
        assert r["restored"] == (texts[r["doc_id"]] or "")
        assert r["restored_sha256"] == hashlib.sha256(r["restored"].encode()).hexdigest()
        assert r["text"] == texts[r["doc_id"]]
        assert r["_text"] == [r["doc_id"]]


def test_repeated_rows_null_keys_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c")], "doc_id long, text string")
    rows = fill_middle.fill_in_middle(docs, fim_percent=100).collect()
    assert rows[0] == rows[1]
    assert len(rows) == 3
    assert fill_middle.restore_texts(fill_middle.fill_in_middle(docs.where(F.lit(False)))).count() == 0
