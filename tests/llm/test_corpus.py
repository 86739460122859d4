"""Operators that compare documents with each other, against brute force."""

import random
import re

import pytest
from larder.llm import components, decontaminate, line_dedup, shingle_join

WORDS = [f"w{i}" for i in range(400)]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Texts with exact and near copies, shared passages, repeats of their own, and odd ones."""
    rng = random.Random(5)
    passage = [sentence(rng, 30), sentence(rng, 35), sentence(rng, 2)]
    out = [None, "", " \n ", "A b", "a B", "one", sentence(rng, 60), "Ti ti\n" * 90]
    for _ in range(12):
        lines = [sentence(rng, rng.randint(1, 40)) for _ in range(8)]
        out.append("\n".join(lines))
        out.append("\n".join(lines))
        words = out[-1].split(" ")
        for edits in (1, 3, 6):
            near = list(words)
            for _ in range(edits):
                near[rng.randrange(len(near))] = "new"
            out.append(" ".join(near))
        out.append("\n".join([*lines[:2], "", *passage, sentence(rng, 9)]))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, 7, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_removed int, place string").cache()


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_match_brute_force(docs, texts, width, percent):
    sets = [shingle_set(t, width) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.join_similar(docs, width=width, percent=percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def lines_left(texts, min_words):
    """Non-empty lines of each text after deleting later copies of runs of any length, by plain comparison."""
    first, out = {}, []
    for doc, text in enumerate(texts):
        lines = [x for x in (text or "").split("\n") if x.strip()]
        sizes, dead = [len(x.split()) for x in lines], set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                if sum(sizes[start:end]) >= min_words:
                    at = first.setdefault(tuple(lines[start:end]), (doc, start))
                    if at != (doc, start):
                        own = at[1] + end - start if at[0] == doc else 0
                        dead.update(range(max(start, own), end))
        out.append([x for i, x in enumerate(lines) if i not in dead])
    return out


def test_line_dedup_matches_brute_force(docs, texts):
    got = {r["doc_id"]: r["text"] for r in line_dedup.dedup_lines(docs).collect()}
    assert [[x for x in (got[i] or "").split("\n") if x.strip()] for i in range(len(texts))] == lines_left(texts, 50)
    assert got[0] is None and got[1] == ""


def test_every_line_of_a_repeated_run_goes(spark):
    rng = random.Random(3)
    run = [sentence(rng, n) for n in (40, 5, 60, 3)]
    rows = [(1, "\n".join(run)), (2, "\n".join(["new line", *run, "other line"])), (3, "\n".join(run))]
    got = {r["doc_id"]: r["text"] for r in line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "new line\nother line", 3: ""}


def test_decontamination_matches_brute_force(spark, docs, texts):
    quoted = " ".join(re.findall(r"\w+", texts[8])[5:18])
    items = [("a", quoted.upper()), ("b", "a, B!"), ("c", None), ("d", "..."), ("e", sentence(random.Random(1), 12)), ("b", "a b")]
    got = {r["doc_id"]: r for r in decontaminate.find_overlap(docs, spark.createDataFrame(items, "item_id string, text string")).collect()}
    for i, text in enumerate(texts):
        words, hit, found = re.findall(r"[0-9a-z]+", (text or "").lower()), set(), set()
        for name, item in items:
            terms = re.findall(r"[0-9a-z]+", (item or "").lower())
            for k in range(max(1, len(terms) - 9) if terms else 0):
                window = terms[k:k + 10]
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(name)
        assert (got[i]["n_words"], got[i]["n_hit"], set(got[i]["items"])) == (len(words), len(hit), found)
        assert found <= set(got[i]["near_items"])


def test_only_latin_capitals_are_folded_and_one_word_is_not_two(spark):
    docs = spark.createDataFrame([(1, "x \u0391\u03a3.\u0391 y"), (2, "a lone echo here")], "doc_id long, text string")
    items = spark.createDataFrame([("greek", "\u0391\u03a3 \u0391"), ("twice", "echo echo")], "item_id string, text string")
    got = {r["doc_id"]: r for r in decontaminate.find_overlap(docs, items).collect()}
    assert (got[1]["items"], got[1]["n_hit"]) == (["greek"], 2)
    assert got[2]["items"] == []


def test_tabs_and_carriage_returns_are_no_words(spark):
    lines = "\tone two\r\n" * 2  # 2 words a line, 4 with the gaps at its ends
    docs = spark.createDataFrame([(1, lines), (2, lines)], "doc_id long, text string")
    assert line_dedup.dedup_lines(docs, min_words=5).where("n_removed > 0").count() == 0
    assert line_dedup.dedup_lines(docs, min_words=4).where("n_removed = 2").count() == 1


def test_components_of_a_path_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(200, 200)]
    got = {r["node"]: r["component"] for r in components.connected(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {**dict.fromkeys(range(21), 0), **dict.fromkeys(range(100, 140), 100)}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert line_dedup.dedup_lines(none).count() == shingle_join.join_similar(none).count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_overlap(docs, items).where("n_hit > 0").count() == 0
