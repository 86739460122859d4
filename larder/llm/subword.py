"""Subword encoding with seeded merge-dropout for a SentencePiece merge vocabulary.

Plain encoding merges the best adjacent pair of a word until none is left.
With dropout, each candidate merge is skipped when a keyed hash of the seed,
the document, the word's place in it, the place in the word and the merged piece
falls below the rate.  Every occurrence of a word thus draws its own segmentation,
which is reproducible and decodes to the text exactly.
"""

from __future__ import annotations

import heapq
import os
import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.stretches import append_columns
from larder.llm.tables import read_table

VOCABULARY = "piece_bpe_32k.model"
#: A word with the spaces before it; no piece holds a space after another character.
UNIT = re.compile(r" *[^ ]+| +")
SPACE = "▁"
#: Words that occur so often at once are merged only once for all occurrences that skip the same merges.
FREQUENT = 8
#: Units of up to so many symbols are merged together as a matrix, longer ones one by one.
MATRIX_WIDTH = 32
#: Units merged at once, few enough to stay in a processor's cache.
MATRIX_ROWS = 1 << 14
#: Bytes of text encoded at once, which bounds a worker's memory.
STRETCH = 1 << 20
NONE = np.int32(2**31 - 1)


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PieceModel:
    """Pieces, merges and byte fallback of a SentencePiece model of the merge type."""

    def __init__(self, serialized: bytes):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        n = sp.vocab_size()
        plain = [i for i in range(n) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        ids = {sp.id_to_piece(i): i for i in plain}
        normal = set(plain)
        self.bytes_of = [bytes([int(sp.id_to_piece(i)[3:5], 16)]) if sp.is_byte(i)
                         else sp.id_to_piece(i).replace(SPACE, " ").encode() if i in normal else b"" for i in range(n)]
        self.byte_ids = np.zeros(256, np.int32)
        for i in range(n):
            if sp.is_byte(i):
                self.byte_ids[self.bytes_of[i][0]] = i
        self.char_ids = np.full(0x110000, -1, np.int32)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.char_ids[ord(piece)] = i
        self.char_ids[ord(" ")], self.char_ids[ord(SPACE)] = self.char_ids[ord(SPACE)], -1
        # Best pieces first; rank orders merges and leads back to the piece.
        self.piece_of_rank = np.array(sorted(plain, key=lambda i: (-sp.get_score(i), i)), np.int32)
        rank = {int(i): r for r, i in enumerate(self.piece_of_rank)}
        self.merged = {piece: rank[i] for piece, i in ids.items() if len(piece) > 1}
        self.longest = max(map(len, self.merged), default=0)
        pairs = {}
        for piece, i in ids.items():
            for cut in range(1, len(piece)):
                a, b = ids.get(piece[:cut]), ids.get(piece[cut:])
                if a is not None and b is not None:
                    pairs[a * n + b] = rank[i]
        self.size = n
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int32)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the piece that two adjacent pieces form, NONE if they form none."""
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (left >= 0) & (right >= 0), self.pair_ranks[at], NONE)

    def possible_merges(self, word: str) -> list[tuple[int, int]]:
        """Place and rank of every piece that merges within a word of known characters may form."""
        word, n, rank = word.replace(" ", SPACE), len(word), self.merged.get
        return [(i, r) for i in range(n - 1) for j in range(i + 2, min(n, i + self.longest) + 1)
                if (r := rank(word[i:j])) is not None]

    def symbols(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Starting pieces of all words in a row, and how many each word has.

        A known character is one piece; another one starts as its UTF-8 bytes.
        """
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        ids = self.char_ids[codes]
        unknown = ids < 0
        sizes = np.where(unknown, 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF), 1)
        spread = np.repeat(ids, sizes)
        spread[spread < 0] = self.byte_ids[np.frombuffer(
            codes[unknown].tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass"), np.uint8)]
        ends = np.concatenate([[0], sizes.cumsum()])[np.cumsum([len(w) for w in words])]
        return spread, np.diff(ends, prepend=0)


def skipped(keys: np.ndarray, places: np.ndarray, ranks: np.ndarray, rate: float) -> np.ndarray:
    """Whether dropout at a rate below 1 skips the merges."""
    drawn = mix(keys ^ mix(places.astype(np.uint64) * np.uint64(1 << 32) + ranks.astype(np.uint64)))
    return drawn < np.uint64(int(rate * 2**64))


def kept(ranks: np.ndarray, keys: np.ndarray, places: np.ndarray, rate: float) -> np.ndarray:
    """The candidate merges with those taken out that dropout skips."""
    if not rate:
        return ranks
    return np.where(skipped(keys, places, ranks, rate), NONE, ranks) if rate < 1 else np.full_like(ranks, NONE)


def equal_forms(model: PieceModel, words: list[str], lengths: np.ndarray, codes: np.ndarray, keys: np.ndarray,
                rate: float) -> tuple[np.ndarray, np.ndarray]:
    """One occurrence for each group that is segmented alike, and the group of every occurrence.

    The word and the merges that are skipped in it settle a segmentation.  ``codes``
    and ``keys`` have the word and the key of each occurrence.
    """
    groups = codes
    if 0 < rate < 1:
        bits = 62 - (len(words) + len(codes)).bit_length()
        sizes, begin, merges = np.full(len(words), -1), np.zeros(len(words), np.int64), []
        for w in np.flatnonzero((np.bincount(codes) >= FREQUENT) & (lengths <= MATRIX_WIDTH)).tolist():
            if lengths[w] == len(words[w]) and len(found := model.possible_merges(words[w])) <= bits:
                sizes[w], begin[w] = len(found), len(merges)
                merges += found
        places, ranks = np.array(merges, np.int64).reshape(-1, 2).T
        alone = sizes[codes] < 0
        groups = np.where(alone, len(words) + np.arange(len(codes)), codes) << bits
        rows, i = np.flatnonzero(sizes[codes] > 0), 0
        while len(rows):
            at = begin[codes[rows]] + i
            groups[rows] |= skipped(keys[rows], places[at], ranks[at], rate).astype(np.int64) << i
            i += 1
            rows = rows[sizes[codes[rows]] > i]
    found, which = np.unique(groups, return_inverse=True)
    one = np.empty(len(found), np.int64)
    one[which] = np.arange(len(which))
    return one, which


def merge_matrix(model: PieceModel, ids: np.ndarray, keys: np.ndarray, rate: float) -> np.ndarray:
    """Merge many short units at once; ``ids`` is units x symbols, padded with -1, as is the result."""
    n, width = ids.shape
    ids = np.hstack([ids, np.full((n, 1), -1, np.int32)])
    place = np.arange(width + 1)
    after = np.tile(np.minimum(place + 1, width).astype(np.int16), (n, 1))
    before = np.tile((place - 1).astype(np.int16), (n, 1))
    best = np.full((n, width + 1), NONE, np.int32)
    best[:, :-1] = kept(model.ranks(ids[:, :-1], ids[:, 1:]), keys[:, None], place[None, :-1], rate)
    live = np.arange(n)
    while len(live):
        at = best[live].argmin(axis=1)
        rank = best[live, at]
        more = rank != NONE
        live, at, rank = live[more], at[more], rank[more]
        gone = after[live, at]
        ids[live, at] = model.piece_of_rank[rank]
        ids[live, gone], best[live, gone] = -2, NONE
        follow = after[live, gone]
        after[live, at], before[live, follow] = follow, at
        best[live, at] = kept(model.ranks(ids[live, at], ids[live, follow]), keys[live], at, rate)
        left = before[live, at]
        some = left >= 0
        rows, left, at = live[some], left[some], at[some]
        best[rows, left] = kept(model.ranks(ids[rows, left], ids[rows, at]), keys[rows], left, rate)
    return ids[:, :-1]


def merge_long(model: PieceModel, ids: np.ndarray, key: np.uint64, rate: float) -> np.ndarray:
    """Merge one unit of any length with an agenda of candidates; the same rule as ``merge_matrix``."""
    n = len(ids)
    piece, after, before = ids.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))

    def propose(pairs: list[int]) -> np.ndarray:
        at = np.array(pairs)
        ranks = model.ranks(np.array([piece[i] for i in pairs]), np.array([piece[after[i]] for i in pairs]))
        return kept(ranks, np.full(len(at), key), at, rate)

    agenda = []
    if n > 1:
        starts = list(range(n - 1))
        agenda = [(int(r), i, piece[i], piece[i + 1]) for r, i in zip(propose(starts), starts, strict=True) if r != NONE]
    heapq.heapify(agenda)
    while agenda:
        rank, at, left, right = heapq.heappop(agenda)
        if piece[at] != left or after[at] >= n or piece[after[at]] != right:
            continue  # one side has been merged away since
        gone = after[at]
        piece[at], piece[gone], after[at] = int(model.piece_of_rank[rank]), -2, after[gone]
        if after[at] < n:
            before[after[at]] = at
        near = [i for i in (before[at], at) if i >= 0 and after[i] < n]
        if near:
            for r, i in zip(propose(near), near, strict=True):
                if r != NONE:
                    heapq.heappush(agenda, (int(r), i, piece[i], piece[after[i]]))
    return np.array([p for p in piece if p != -2], np.int32)


def encode_batch(model: PieceModel, texts: list[str], keys: np.ndarray, rate: float, seed: int) -> list[np.ndarray]:
    """Piece ids of each text; seed, the text's key and a word's place choose the merges skipped there."""
    units = [UNIT.findall(f" {t}") if t else [] for t in texts]
    sizes = np.array([len(u) for u in units])
    number_of: dict[str, int] = {}
    codes = np.array([number_of.setdefault(w, len(number_of)) for u in units for w in u], np.int64)
    words = list(number_of)
    if not words:
        return [np.empty(0, np.int32) for _ in texts]
    places = np.arange(sizes.sum()) - np.repeat(sizes.cumsum() - sizes, sizes)
    draws = mix(np.uint64(seed) + mix(np.repeat(keys, sizes) + places.astype(np.uint64)))
    start, lengths = model.symbols(words)
    forms, which = equal_forms(model, words, lengths, codes, draws, rate)
    word, form_keys = codes[forms], draws[forms]
    begin, lengths = (lengths.cumsum() - lengths)[word], lengths[word]
    counts, offset, flat = np.zeros(len(forms), np.int64), np.zeros(len(forms), np.int64), [np.empty(0, np.int32)]
    held, width = 0, 1

    def store(rows: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> int:
        counts[rows], offset[rows] = sizes, held + sizes.cumsum() - sizes
        flat.append(ids)
        return held + len(ids)

    while width <= MATRIX_WIDTH:
        every = np.flatnonzero((lengths <= width) & (lengths > width // 2))
        for rows in np.split(every, range(MATRIX_ROWS, len(every), MATRIX_ROWS)) if len(every) else []:
            inside = np.arange(width) < lengths[rows, None]
            ids = np.where(inside, start[np.minimum(begin[rows, None] + np.arange(width), len(start) - 1)], -1)
            ids = merge_matrix(model, ids, form_keys[rows], rate)
            held = store(rows, (ids >= 0).sum(axis=1), ids[ids >= 0])
        width *= 2
    for row in np.flatnonzero(lengths > MATRIX_WIDTH):
        ids = merge_long(model, start[begin[row]:begin[row] + lengths[row]], form_keys[row], rate)
        held = store(np.array([row]), np.array([len(ids)]), ids)
    flat = np.concatenate(flat)
    n = counts[which]
    ends = n.cumsum()
    ids = flat[np.repeat(offset[which] - (ends - n), n) + np.arange(ends[-1])]
    cuts = np.concatenate([[0], ends])[sizes.cumsum()]
    return [ids[a:b] for a, b in zip([0, *cuts[:-1]], cuts, strict=True)]


def decode(model: PieceModel, ids: np.ndarray) -> str:
    """The text that was encoded: the pieces' bytes without the space put before it."""
    return b"".join([model.bytes_of[i] for i in ids.tolist()])[1:].decode("utf-8", "surrogatepass")


def encode(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", rate: float = 0.1,
           seed: int = 0) -> DataFrame:
    """One row per document: key, ``pieces`` (ids), ``n_pieces``, ``lossless``.

    ``rate`` is the share of candidate merges skipped; 0 gives the
    vocabulary's own segmentation.  Segmentations depend on seed and key alone, not on
    partitions.  ``lossless`` tells whether decoding gave back the text.  A
    null text has null pieces, an empty one none.
    """
    with open(vocabulary, "rb") as f:
        serialized = f.read()

    models = []  # one for each worker, made there

    def compute(texts: list, keys: list) -> list[list]:
        if not models:
            models.append(PieceModel(serialized))
        whole = [(t or b"").decode("utf-8", "surrogatepass") for t in texts]
        pieces = encode_batch(models[0], whole, mix(np.array(keys, np.int64).astype(np.uint64) + np.uint64(seed)), rate, seed)
        same = [decode(models[0], p) == t for p, t in zip(pieces, whole, strict=True)]
        found = [(None, None, None) if t is None else (p, len(p), s) for t, p, s in zip(texts, pieces, same, strict=True)]
        return [list(x) for x in zip(*found, strict=True)]

    return append_columns(docs.select(key, text), F.col(text), [F.xxhash64(key)], "pieces array<int>, n_pieces int, lossless boolean",
                          compute, STRETCH).select(key, "pieces", "n_pieces", "lossless")


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sampled segmentation of every document."""
    return encode(read_table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
