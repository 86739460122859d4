"""Operators that judge each text alone, on small rows and odd ones."""

import hashlib
import os
import re

import numpy as np
import pytest

from larder.llm import language_id, pii, quality, secrets, subword, token_files, url_filter

# Credentials, card numbers and addresses in this file are made up for the tests.
ODD = [None, "", " \n\t ", "x", "é\U0001d518 日本語\x00▁ \n" * 40, "a" * 3000, "to be or not " * 500]
SCHEMA = "doc_id long, text string, score int, n_words string"


@pytest.fixture
def odd(spark):
    return spark.createDataFrame([(i, t, 1, "clash") for i, t in enumerate([*ODD, ODD[-1]])], SCHEMA)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_urls_follow_rules_then_vocabulary(spark):
    cases = {
        "http://a.example.net/fr/1": "block", "http://a.example.net/en/1": "allow", "https://example.com/de/x": "block",
        "http://casino.org/fr/": "allow", "http://casino.org/de/": "block", "http://sussex.org/": "allow",
        "http://free-stuff.org/": "allow", "http://free-bets.org/": "block", "http://free.org/free": "allow", "no url": "allow", None: "allow"}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(cases)], "page_id long, url string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages).collect()}
    assert [got[i]["verdict"] for i in range(len(cases))] == list(cases.values())
    assert got[2]["host"] == "example.com" and got[2]["path"] == "/de/x" and got[2]["rule"] == "example.com/de/"
    assert (got[10]["host"], got[10]["path"], got[10]["rule"]) == ("", "", None)


def counts_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


def test_quality_counts_match_plain_python(spark, odd):
    texts = [*ODD[:6], "a b c d e f g h\n" * 3 + "one | two & three", "w x y z " * 12, "menu | home | shop |\n" + "A fine line of words it is. " * 3]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in quality.assess(docs).collect()}
    for i, text in enumerate(texts):
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == counts_by_hand(text)
    assert got[8]["clean_text"] == "A fine line of words it is. " * 3
    assert quality.assess(odd).count() == len(ODD) + 1 and quality.assess(odd.limit(0)).count() == 0


def test_secrets_match_patterns_and_ledger_scans_once(spark, tmp_path):
    texts = ['é token = "abcdef123" and token: ab', "AKIA" + "Z" * 20 + " " + "0f" * 15, 'é token = "abcdef123" and token: ab', None, "", "secret=token: abcdefgh"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ledger = str(tmp_path / "ledger")
    got = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in secrets.scan_documents(docs, ledger).collect()}
    assert got[0] == got[2] == [("assign", 2, 20)]
    assert got[1] == [("access", 0, 24), ("hex", 25, 55)]
    assert got[3] == got[4] == got[5] == []
    seen = f"{ledger}/rules={secrets.rules_version(secrets.RULES)}/seen"
    assert spark.read.parquet(seen).count() == 4
    again = secrets.scan_documents(docs.union(spark.createDataFrame([(9, "0f" * 15)], docs.schema)), ledger)
    assert again.where("size(spans) > 0").count() == 4 and spark.read.parquet(seen).count() == 5


def test_secrets_of_an_exactly_repeated_row_count_once(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a token: abcdef1 and token: abcdef2")] * 3, "doc_id long, text string")
    got = [[(s["start"], s["end"]) for s in r["spans"]] for r in secrets.scan_documents(docs, str(tmp_path / "ledger")).collect()]
    assert got == [[(2, 16), (21, 35)]] * 3


def test_strict_personal_data():
    text = "é me@a.b.com, 10.0.0.256 1.2.3.4; 4111 1111 1111 1111 or 4111 1111 1111 1112, +1 (743) 555-3824."
    assert pii.joined(pii.strict_spans(text)) == "email:2:12,ip:25:32,card:34:53,phone:78:95"
    assert list(pii.emails("a@b a@b.c@d.e @x.y")) == [(4, 9)]
    assert pii.strict_spans("1" * 50_000 + "a" * 50_000) == []


@pytest.fixture(scope="module")
def personal_model(spark, small_dir):
    return pii.train(spark.read.parquet(f"{small_dir}/documents.parquet"))


def test_personal_data_on_odd_rows(odd, personal_model):
    rows = pii.find_spans(odd, personal_model).collect()
    assert [r["redacted"] for r in sorted(rows, key=lambda r: r["doc_id"])] == [*ODD, ODD[-1]]
    assert pii.find_spans(odd.limit(0), personal_model).count() == 0
    assert pii.train(odd.limit(0)).threshold < 1


def test_personal_data_beyond_strict_formats(spark, personal_model):
    texts = ["Call (212) 555-0142 today", "write to jane.roe (at) example.org. Thanks", "card 4111-1111-1111-1111 4 left",
             "+1 (269) 555-3296 4111111111111111", "order 20240115 of 2024-01-15 10:30", "ISBN 978-3-16-148410-0", "look (at) home. Then go"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r["redacted"] for r in pii.find_spans(docs, personal_model).orderBy("doc_id").collect()]
    assert found == ["Call [phone] today", "write to [email]. Thanks", "card [card] 4 left", "[phone] [card]", *texts[4:]]


def test_personal_data_in_passages_held_out_from_training(personal_model):
    passages = ["Held-out passages have other words than the texts of the corpus, and 3 or 14 plain numbers."] * 3
    right = wrong = missed = 0
    for text, spans, _ in pii.planted(passages, 2000, seed=99):
        strict = pii.strict_spans(text)
        found = {(a, b) for a, _, b in pii.accepted(text, strict, personal_model)}
        loose = {(a, b) for a, b in spans if all(b <= c or d <= a for c, _, d in strict)}
        right, wrong, missed = right + len(found & loose), wrong + len(found - loose), missed + len(loose - found)
    assert right / (right + wrong) > 0.97
    assert right / (right + missed) > 0.9


def test_boosted_trees_learn_a_joint_rule():
    x = np.random.default_rng(0).random((2000, 3))
    y = ((x[:, 0] > 0.5) & (x[:, 2] < 0.4)).astype(float)
    model = pii.BoostedTrees.fit(x[:1500], y[:1500])
    assert ((model.score(x[1500:]) > 0.5) == y[1500:]).mean() > 0.95


@pytest.fixture(scope="module")
def pieces():
    with open(vocabulary(subword.VOCABULARY), "rb") as f:
        return f.read()


def test_subwords_match_the_library_without_dropout_and_decode_with_it(pieces):
    import sentencepiece

    model, library = subword.PieceModel(pieces), sentencepiece.SentencePieceProcessor(model_proto=pieces)
    texts = [t for t in ODD if t] + ["Two  spaces, <s> and aab" * 9]
    keys = np.arange(len(texts), dtype=np.uint64)
    for text, ids in zip(texts, subword.encode_batch(model, texts, keys, 0, 1), strict=True):
        assert "▁" in text or ids.tolist() == library.encode(text)
    sampled = [subword.encode_batch(model, texts, keys, 0.3, seed) for seed in (1, 2)]
    for row in sampled:
        assert [subword.decode(model, ids) for ids in row] == texts
    assert any(a.tolist() != b.tolist() for a, b in zip(*sampled, strict=True))


def test_subwords_are_the_same_in_any_partition(spark, odd):
    run = [{r["doc_id"]: r for r in subword.encode(odd.repartition(n), vocabulary(subword.VOCABULARY)).collect()} for n in (1, 5)]
    assert run[0] == run[1] and run[0][0]["pieces"] is None and run[0][1]["pieces"] == []
    assert all(r["lossless"] for i, r in run[0].items() if i)


def test_every_occurrence_of_a_word_draws_its_own_segmentation(pieces, monkeypatch):
    model, text = subword.PieceModel(pieces), " ".join(["international"] * 2000 + ["of é𝔘"] * 20)
    keys = np.arange(3, dtype=np.uint64)
    got = [ids.tolist() for ids in subword.encode_batch(model, [text] * 3, keys, 0.3, 1)]
    forms = set()
    for ids in got:
        ends = np.flatnonzero([model.bytes_of[i].startswith(b" ") for i in ids])
        forms |= {tuple(ids[a:b]) for a, b in zip(ends[:2000], ends[1:2001], strict=True)}
    assert len(forms) > 20
    monkeypatch.setattr(subword, "FREQUENT", 10**9)
    assert got == [ids.tolist() for ids in subword.encode_batch(model, [text] * 3, keys, 0.3, 1)]


def test_token_counts_stitch_blocks(spark, odd, tmp_path):
    import base64

    import tiktoken

    path = vocabulary(token_files.VOCABULARY)
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    plain = tiktoken.Encoding("t", pat_str=token_files.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    written = token_files.write_token_files(odd.coalesce(2), str(tmp_path / "tokens"), path)
    files = spark.createDataFrame([(r["path"], os.path.getsize(r["path"])) for r in written.select("path").distinct().collect()], "path string, length long")
    for block in (7, 1 << 22):
        got = {r["doc_id"]: r["n_tokens"] for r in written.join(token_files.count_tokens(files, block_tokens=block), ["path", "ordinal"]).collect()}
        assert got == {i: len(plain.encode_ordinary(t or "")) for i, t in enumerate([*ODD, ODD[-1]])}


def test_tokens_of_long_texts_do_not_depend_on_cuts():
    import base64

    import tiktoken

    with open(vocabulary(token_files.VOCABULARY), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    by_pieces, as_one = [tiktoken.Encoding("t", pat_str=p, mergeable_ranks=ranks, special_tokens={}) for p in (token_files.SPLIT_PATTERN, "(?s:.+)")]
    words = "internationalization" * 20_000
    long = [words, f"{words} {words}", "one two \n three\x1c \x1cfour  " * 20_000, "a" + " \n" * 200_000 + "b c", " " * 300_000, "a " * 200_000 + " " * 300_000]
    for text in long:
        parts = list(token_files.stretches(text))
        assert "".join(p for p, _ in parts) == text
        assert [i for p, single in parts for i in (as_one if single else by_pieces).encode_ordinary(p)] == by_pieces.encode_ordinary(text)
    assert max(len(p) for p, _ in token_files.stretches(long[2])) < token_files.STRETCH + 100


def test_open_last_document_counts(spark, tmp_path):
    end = token_files.END_OF_DOCUMENT
    np.array([end, 1, 2, end, 3], "<u2").tofile(tmp_path / "open.bin")
    files = spark.createDataFrame([(str(tmp_path / "open.bin"), 10)], "path string, length long")
    assert [r["n_tokens"] for r in token_files.count_tokens(files, block_tokens=2).orderBy("ordinal").collect()] == [0, 2, 1]


def test_languages_of_held_out_texts(spark, data_root, odd):
    got = language_id.identify_documents(spark, os.path.join(data_root, "sf0.01")).alias("p")
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held = got.where("held_out").join(docs, "doc_id").selectExpr("avg(int(lang_pred = lang)) a").first()["a"]
    assert held > 0.97
    languages, matrix = language_id.train(docs)
    kinds = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(odd, languages, matrix).collect()}
    assert [kinds[i] for i in range(3)] == ["und"] * 3 and kinds[7] == "en"
    assert language_id.train(docs.limit(0))[0] == []


def test_every_label_is_learned_and_numbers_are_no_letters(spark, monkeypatch):
    monkeypatch.setattr(language_id, "FETCHED", 70)
    # Made-up languages, each with letters of its own; the last one has a single text.
    texts = [(f"x{i:03}", " ".join(chr(0x4E00 + 7 * i + k % 7) * 3 for k in range(30))) for i in range(300)]
    labelled = spark.createDataFrame(texts + texts[:-1], "lang string, text string")
    languages, matrix = language_id.train(labelled)
    assert languages == [name for name, _ in texts]
    got = language_id.identify(spark.createDataFrame([*texts, ("und", "\u00bd \u00b2"), ("und", "12 _")], "lang string, text string"), languages, matrix)
    assert got.where("lang != lang_pred").count() == 0


def test_digest_of_no_spans_is_that_of_the_empty_string():
    assert hashlib.sha256(pii.joined([]).encode()).hexdigest().startswith("e3b0c442")
