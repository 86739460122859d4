"""Fill-in-the-middle texts: a document's middle part is moved to its end, behind sentinels.

A document is a piece table: descriptors of stretches in two buffers that never
change, the text and the sentinels.  A cut splits a descriptor, an arrangement
permutes them, and the inverse permutation restores the text.  Bytes are
copied only when an output text is written; hashes read the descriptors in turn.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.stretches import append_columns
from larder.llm.tables import read_table

#: Sentinels before the prefix, the suffix and the middle.
SENTINELS = (b"<P>", b"<S>", b"<M>")
#: Order of the pieces in each form; 0 to 2 are prefix, middle and suffix, 3 to 5 the sentinels.
FORMS = {"plain": (0, 1, 2), "psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}
#: Percent of the documents that are rearranged, and of these the percent with the suffix first.
FIM_PERCENT, SPM_PERCENT = 50, 80
SEED = 42
IN_WORD = np.array([b not in b" \t\n\x0b\x0c\r" for b in range(256)])


class Piece(NamedTuple):
    """A stretch of one buffer."""

    buffer: bytes
    start: int
    end: int


def token_ends(text: bytes) -> np.ndarray:
    """Where each token ends: a word with the white space before it, or white space at the text's end."""
    if not text:
        return np.empty(0, np.int64)
    inside = IN_WORD[np.frombuffer(text, np.uint8)]
    return np.append(np.flatnonzero(inside[:-1] & ~inside[1:]) + 1, len(text))


def cut(piece: Piece, places: list[int]) -> list[Piece]:
    """The piece split at ascending places of its buffer."""
    edges = [piece.start, *places, piece.end]
    return [Piece(piece.buffer, a, b) for a, b in zip(edges, edges[1:], strict=False)]


def arrange(pieces: list[Piece], form: str) -> list[Piece]:
    return [pieces[i] for i in FORMS[form]]


def read(pieces: list[Piece]) -> list[memoryview]:
    """Views of the pieces' bytes, none of them copied."""
    return [memoryview(p.buffer)[p.start:p.end] for p in pieces]


def digest(pieces: list[Piece]) -> str:
    """Hex SHA-256 of the text that the pieces make up."""
    total = hashlib.sha256()
    for view in read(pieces):
        total.update(view)
    return total.hexdigest()


def characters(piece: Piece) -> int:
    """Code points of a piece: all bytes but those that continue one."""
    return int(np.count_nonzero((np.frombuffer(piece.buffer, np.uint8)[piece.start:piece.end] & 0xC0) != 0x80))


def draws(seed: int, key: str | None) -> list[int]:
    """Four numbers of 32 bits that depend on seed and key only."""
    hexed = hashlib.sha256(f"{seed}:{key or ''}".encode()).hexdigest()
    return [int(hexed[i:i + 8], 16) for i in range(0, 32, 8)]


def rearrange(text: bytes, key: str | None, seed: int, fim_percent: int, spm_percent: int) -> tuple[int, str, list[Piece]]:
    """(tokens, form, pieces in the order prefix, middle, suffix and sentinels)."""
    ends, (one, other, whether, which) = token_ends(text), draws(seed, key)
    n = len(ends)
    if not text or any(s in text for s in SENTINELS) or whether % 100 >= fim_percent:
        return n, "plain", cut(Piece(text, 0, len(text)), [0, 0])
    places = [int(ends[k - 1]) if k else 0 for k in sorted((one % (n + 1), other % (n + 1)))]
    marks = b"".join(SENTINELS)
    steps = np.cumsum([len(s) for s in SENTINELS[:-1]]).tolist()
    return n, "spm" if which % 100 < spm_percent else "psm", cut(Piece(text, 0, len(text)), places) + cut(Piece(marks, 0, len(marks)), steps)


def restore(output: bytes, form: str) -> list[Piece]:
    """The pieces of the original text, found in an output text by its sentinels."""
    whole = Piece(output, 0, len(output))
    if form == "plain":
        return [whole]
    edges = sorted(x for s in SENTINELS for x in (output.index(s), output.index(s) + len(s)))
    pieces = cut(whole, edges[1:])  # the first sentinel opens the text
    order = FORMS[form]
    return [pieces[order.index(i)] for i in range(3)]


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = SEED,
                   fim_percent: int = FIM_PERCENT, spm_percent: int = SPM_PERCENT) -> DataFrame:
    """All rows and columns of ``docs`` with ``output``, the text for training, and how it came about.

    Further columns: ``n_tokens``, ``form`` (plain, psm or spm), ``prefix_chars``
    and ``middle_chars`` (null if plain), and ``output_sha256``.  Null texts count as empty, and
    empty texts and those that hold a sentinel stay plain.  Cuts and form depend
    on seed and key alone: rows that share a key draw alike, and a null key
    draws as an empty one.  Columns with the names of new ones are replaced.
    """
    def compute(texts: list, keys: list) -> list[list]:
        rows = []
        for raw, k in zip(texts, keys, strict=True):
            n, form, pieces = rearrange(raw or b"", k, seed, fim_percent, spm_percent)
            sizes = (None, None) if form == "plain" else (characters(pieces[0]), characters(pieces[1]))
            ordered = arrange(pieces, form)
            rows.append((n, form, *sizes, b"".join(read(ordered)), digest(ordered)))
        return [list(x) for x in zip(*rows, strict=True)]

    made = append_columns(docs, F.col(text), [F.col(key).cast("string")],
                          "n_tokens long, form string, prefix_chars long, middle_chars long, output binary, output_sha256 string", compute)
    return made.withColumn("output", F.col("output").cast("string"))


def restore_texts(outputs: DataFrame, output: str = "output", form: str = "form") -> DataFrame:
    """``outputs`` with ``restored``, the original text, and ``restored_sha256``; a null output gives nulls."""
    def compute(texts: list, forms: list) -> list[list]:
        pieces = [None if t is None else restore(t, f) for t, f in zip(texts, forms, strict=True)]
        return [[p and b"".join(read(p)) for p in pieces], [p and digest(p) for p in pieces]]

    made = append_columns(outputs, F.col(output), [F.col(form)], "restored binary, restored_sha256 string", compute)
    return made.withColumn("restored", F.col("restored").cast("string"))


def transform_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How every document was rearranged, with hashes of the output and of the text restored from it."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    restored = restore_texts(fill_in_middle(docs).drop("text"))
    return restored.select("doc_id", F.col("n_tokens").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
