"""N-gram Jaccard join: documents whose sets of word shingles overlap almost fully.

Each document is a point: shingles are hashed into groups, and a group's count
is a coordinate.  Equal sets collapse into one point first.  An R-tree over the
points is then joined with itself from the top down:

- Upper boxes hold points that agree in one block of coordinates.  Two similar sets
  differ in few shingles, fewer than there are blocks, so they share a box.
- Boxes that share points form a neighbourhood, which is packed into leaves
  with their least and greatest counts.  Summed minima of the coordinates
  bound the overlap of two leaves, and then that of two points.
- Pairs that pass are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.components import connected
from larder.llm.tables import lookup, read_table, sending_texts, settle

#: Coordinates by which leaves and points are bounded, a power of two.
GROUPS = 64
#: Points of a leaf.
LEAF = 256
#: Neighbouring leaves that are compared with another leaf in one go, so that its points are sent once for all of them.
SHELF = 2
#: Characters of text handled at once, which bounds a worker's memory: it takes about 50 bytes for each.
CHUNK = 1 << 20
#: Boxes that are dealt at once, and shingles of the sets whose boxes are compared in one go.
DEALT, COMPARED = 1 << 20, 1 << 22
UPPER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
IN_WORD = np.array([b not in b" \t\n\x0b\x0c\r" for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """(sorted distinct shingle hashes of all texts in a row, how many each text has)."""
    raw = [(t or "").encode("utf-8", "surrogatepass").translate(UPPER) for t in texts]
    flat = np.frombuffer(b" ".join([*raw, b""]), np.uint8)
    inside = IN_WORD[flat]
    edge = np.diff(inside.astype(np.int8), prepend=0)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    letters = np.flatnonzero(inside)
    place = letters - np.repeat(starts, ends - starts)
    coded = mix(place.astype(np.uint64) * np.uint64(256) + flat[letters])
    words = mix(np.add.reduceat(coded, np.concatenate([[0], (ends - starts).cumsum()[:-1]])))
    upto = np.cumsum([len(r) + 1 for r in raw])
    doc = np.searchsorted(upto, starts, side="right")
    n_words = np.bincount(doc, minlength=len(texts))
    first = n_words.cumsum() - n_words
    here = np.arange(len(words)) - first[doc]
    hashes = words.copy()
    for k in range(1, width):
        more = here + k < n_words[doc]
        hashes[more] = mix(hashes[more] * np.uint64(3) + words[np.flatnonzero(more) + k])
    whole = (here + width <= n_words[doc]) | (here == 0)  # a short text is one shingle
    doc, hashes = doc[whole], hashes[whole]
    order = np.lexsort((hashes, doc))
    doc, hashes = doc[order], hashes[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.bincount(doc[new], minlength=len(texts))


def most_different(band: np.ndarray, percent: int) -> np.ndarray:
    """Most shingles in which two similar sets of under 2^(band+1) members differ."""
    return (2.0 ** (band + 2) * (100 - percent) / (100 + percent)).astype(np.int64)


def boxes(hashes: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(box ids of all sets in a row, how many each set has).

    A set of size n belongs to the band floor(log2 n), and to the next one if a
    similar set may lie there.  Each band has more blocks of coordinates than
    similar sets have differences.  A box is a block with its counts.  Of each set only
    the fullest blocks count, one more than there can be differences: some
    similar block is among them in both sets.
    """
    band = np.floor(np.log2(np.maximum(sizes, 1))).astype(np.int64)
    near = (sizes * 100 >= 2.0 ** (band + 1) * percent) & (sizes > 0)
    owner = np.concatenate([np.flatnonzero(sizes > 0), np.flatnonzero(near)])
    level = np.concatenate([band[sizes > 0], band[near] + 1])
    order = np.argsort(owner, kind="stable")
    owner, level = owner[order], level[order]
    if not len(owner):
        return np.empty(0, np.int64), np.zeros(len(sizes), np.int64)
    differ = most_different(level, percent)
    blocks = differ + differ // 8 + 1
    base = blocks.cumsum() - blocks
    n, start = sizes[owner], (sizes.cumsum() - sizes)[owner]
    at = np.repeat(start - (n.cumsum() - n), n) + np.arange(n.sum())
    group = hashes[at]
    slot = np.repeat(base, n) + ((group >> np.uint64(20)) % np.repeat(blocks, n).astype(np.uint64)).astype(np.int64)
    counts = np.zeros(blocks.sum(), np.uint64)
    np.add.at(counts, slot, mix(group))
    inside = np.bincount(slot, minlength=len(counts))
    segment = np.repeat(np.arange(len(owner)), blocks)
    fullest = inside[np.lexsort((-inside, segment))]
    own = np.minimum(differ, n * (100 - percent) // percent)
    kept = inside >= np.repeat(fullest[base + own], blocks)  # blocks as full as the last one count too
    number = np.arange(len(counts)) - np.repeat(base, blocks)
    ids = mix(counts + mix(number.astype(np.uint64) * np.uint64(64) + np.repeat(level, blocks).astype(np.uint64)))
    return ids[kept].view(np.int64), np.bincount(np.repeat(owner, blocks)[kept], minlength=len(sizes))


def sections(texts: list[str]) -> Iterator[slice]:
    """Slices of the list with about ``CHUNK`` characters, or a single text."""
    start, held = 0, 0
    for i, t in enumerate(texts):
        if held and held + len(t or "") > CHUNK:
            yield slice(start, i)
            start, held = i, 0
        held += len(t or "")
    yield slice(start, len(texts))


def cut(flat: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    ends = sizes.cumsum()
    return [flat[a:b] for a, b in zip(ends - sizes, ends, strict=True)]


def describe(width: int, percent: int):
    """Function over (point, doc, text): size of the shingle set, its identity and its boxes."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in sections(texts):
                hashes, sizes = shingles(texts[part], width)
                ids, n_boxes = boxes(hashes, sizes, percent)
                sums = [np.array([x.sum(dtype=np.uint64) for x in cut(h, sizes)]).astype(np.uint64).view(np.int64)
                        for h in (mix(hashes), mix(hashes ^ np.uint64(0x5851F42D4C957F2D)))]
                yield pd.DataFrame({"point": batch["point"].to_numpy()[part], "doc": batch["doc"].to_numpy()[part], "n": sizes, "a": sums[0], "b": sums[1], "boxes": cut(ids, n_boxes)})
    return run


def read_points(width: int):
    """Function over (area, doc, text): shingle sets and their group counts."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in sections(texts):
                sets = cut(*shingles(texts[part], width))
                yield pd.DataFrame({
                    "area": batch["area"].to_numpy()[part], "doc": batch["doc"].to_numpy()[part],
                    "counts": [np.bincount((s % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS) for s in sets],
                    "members": [s.view(np.int64) for s in sets]})
    return run


def needed(a, b, percent: int):
    """Least overlap of similar sets with a and b members."""
    return (a + b) * percent / (100 + percent)


def similar_pairs(points: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that connect all similar points of a leaf and a shelf, without links inside a group that is connected already."""
    sizes = points["members"].str.len().to_numpy()
    every = np.concatenate(points["members"].to_numpy())
    group_of = np.repeat(np.arange(len(sizes)) * GROUPS, sizes) + (every & (GROUPS - 1))
    counts = np.bincount(group_of, minlength=len(sizes) * GROUPS).reshape(-1, GROUPS)
    docs, area = points["doc"].to_numpy(), points["area"].to_numpy()
    left, right = points["in_left"].to_numpy(), points["in_right"].to_numpy()
    flat = np.unique(every, return_inverse=True)[1]
    starts, seen = sizes.cumsum() - sizes, np.zeros(flat.max() + 1, bool)
    group, links = np.arange(len(docs)), []
    for i in np.flatnonzero(left):
        other = np.flatnonzero(right & (area == area[i]) & (group != group[i]))
        other = other[np.minimum(counts[other], counts[i]).sum(axis=1) >= needed(sizes[other], sizes[i], percent) - 1e-6]
        if not len(other):
            continue
        mine = flat[starts[i]:starts[i] + sizes[i]]
        seen[mine] = True
        for j in other:
            if group[j] != group[i]:
                common = int(seen[flat[starts[j]:starts[j] + sizes[j]]].sum())
                if common * 100 >= (sizes[i] + sizes[j] - common) * percent:
                    links.append((docs[i], docs[j]))
                    group[group == group[j]] = group[i]
        seen[mine] = False
    return pd.DataFrame(links, columns=["x", "y"])


def to_planes(numbers: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of 64-bit numbers, first bytes first: numbers that are close to each other compress well."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width].tobytes()


def from_planes(planes: bytes, width: int) -> np.ndarray:
    held = np.frombuffer(planes, np.uint8).reshape(width, -1)
    numbers = np.zeros((held.shape[1], 8), np.uint8)
    numbers[:, :width] = held.T
    return numbers.view("<u8")[:, 0].astype(np.int64)


def meetings(box: np.ndarray, point: np.ndarray) -> tuple[np.ndarray, pd.DataFrame]:
    """(where in the order of boxes and points a new box starts, links x, y from each box's other points to its first)."""
    new = np.ones(len(box), bool)
    new[1:] = box[1:] != box[:-1]
    first = point[np.flatnonzero(new)[new.cumsum() - 1]]
    links = pd.DataFrame({"x": point[~new], "y": first[~new]})
    return new, links[links["x"] != links["y"]].drop_duplicates()


def deal_boxes(parts: int):
    """Function over (point, boxes): the boxes with their points, packed for each of ``parts`` parts of all box ids.

    Points that share a box here are linked once, by a box of their own, and one of them stands for
    the others.  However many points share a box, few of them therefore meet in one part.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, some in batch.groupby(batch["boxes"].str.len().cumsum() // DEALT):
                box = np.concatenate(some["boxes"].to_numpy()).view(np.uint64)
                point = np.repeat(some["point"].to_numpy(), some["boxes"].str.len())
                order = np.lexsort((point, box))
                box, point = box[order], point[order]
                new, links = meetings(box, point)
                x, y = links["x"].to_numpy(), links["y"].to_numpy()
                own = mix(mix(x.astype(np.uint64)) + y.astype(np.uint64))
                box, point = np.concatenate([box[new], own, own]), np.concatenate([point[new], x, y])
                part = (box % np.uint64(parts)).astype(np.int64)
                order = np.lexsort((point, part))
                ends = np.bincount(part, minlength=parts).cumsum()[:-1]
                yield pd.DataFrame({
                    "part": np.arange(parts), "boxes": [to_planes(b, 5) for b in np.split(box[order] // np.uint64(parts), ends)],
                    "points": [to_planes(p, 8) for p in np.split(point[order], ends)]})
    return run


def compare_boxes(dealt: pd.DataFrame) -> pd.DataFrame:
    """Links between points of one part that share a box."""
    box = np.concatenate([from_planes(b, 5) for b in dealt["boxes"]])
    point = np.concatenate([from_planes(p, 8) for p in dealt["points"]])
    order = np.lexsort((point, box))
    return meetings(box[order], point[order])[1]


def upper_boxes(points: DataFrame, parts: int) -> DataFrame:
    """(point, area): points that share boxes, directly or through others, lie in one area."""
    dealt = points.where(F.size("boxes") > 0).select("point", "boxes").mapInPandas(deal_boxes(parts), "part int, boxes binary, points binary")
    links = dealt.where(F.length("points") > 0).groupBy("part").applyInPandas(compare_boxes, "x long, y long")
    return connected(links).select(F.col("node").alias("point"), F.col("component").alias("area"))


def pack_leaves(points: DataFrame) -> DataFrame:
    """Points with a ``leaf`` number: neighbours in the order of area and size fill a leaf together."""
    ordered = points.orderBy("area", F.size("members"), "doc").withColumn("_at", F.monotonically_increasing_id())
    return ordered.withColumn("leaf", F.floor(F.col("_at") / LEAF)).drop("_at")


def leaf_pairs(points: DataFrame, percent: int) -> DataFrame:
    """(left, right) leaves that may hold similar points, by their sizes and the summed minima of their greatest counts."""
    bounds = points.groupBy("area", "leaf").agg(
        F.min(F.size("members")).alias("n"), F.max(F.size("members")).alias("most"), F.array(*[F.max(F.get("counts", F.lit(g))) for g in range(GROUPS)]).alias("top"))
    right = bounds.select("area", *[F.col(c).alias(f"{c}2") for c in ("leaf", "n", "most", "top")])
    overlap = F.aggregate(F.zip_with("top", "top2", lambda a, b: F.least(a, b)), F.lit(0).cast("long"), lambda a, x: a + x)
    across = bounds.join(right, "area").where("leaf < leaf2").where(
        f"most * 100 >= n2 * {percent} and most2 * 100 >= n * {percent}").where(overlap >= needed(F.col("n"), F.col("n2"), percent))
    return across.select(F.col("leaf").alias("left"), F.col("leaf2").alias("right")).union(
        bounds.select("leaf", "leaf")).distinct()


def shelves(pairs: DataFrame) -> DataFrame:
    """(left, shelf, leaf, in_left, in_right): which leaves to compare ``left`` with, a shelf of neighbours at a time."""
    side = [F.struct(F.col(c).alias("leaf"), F.lit(c == "left").alias("in_left"), F.lit(c == "right").alias("in_right")) for c in ("left", "right")]
    each = pairs.select("left", F.floor(F.col("right") / SHELF).alias("shelf"), F.inline(F.array(*side)))
    return each.groupBy("left", "shelf", "leaf").agg(F.bool_or("in_left").alias("in_left"), F.bool_or("in_right").alias("in_right"))


def join_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3,
                 percent: int = 90) -> DataFrame:
    """One row per document: key, n_shingles, component_id.

    Words are lower-cased (A-Z) runs without white space; a set holds the
    distinct shingles of ``width`` words, or the whole sequence of a shorter text.
    Documents link when ``percent`` of the union is shared, and a component is
    named by its least key.  Null texts and those without a word have no
    shingles and stand alone.  Rows that share a key share a component.
    """
    kind = docs.schema[key].dataType.simpleString()
    held = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    numbered = held.select(F.monotonically_increasing_id().alias("point"), "doc", "text")
    with sending_texts(docs.sparkSession):
        points = settle(numbered.mapInPandas(describe(width, percent), f"point long, doc {kind}, n long, a long, b long, boxes array<long>"), "points")
    sets = settle(points.where("n > 0").groupBy("n", "a", "b").agg(F.min("doc").alias("first"), F.min_by("point", "doc").alias("point")), "shingle-sets")
    # Copies are fewer than sets, so that leaving them out seldom moves the boxes.
    copies = settle(points.where("n > 0").select("point").join(sets.select("point"), "point", "left_anti"), "copies")
    distinct = points.join(lookup(copies, F.lit(32)), "point", "left_anti")
    parts = (points.agg(F.sum("n")).first()[0] or 0) // COMPARED + 1
    areas = upper_boxes(distinct, parts).join(sets.select("point", F.col("first").alias("doc")), "point").select("doc", "area").distinct()
    near = held.join(lookup(settle(areas, "areas"), F.lit(64)), "doc")
    with sending_texts(docs.sparkSession):
        sized = settle(near.mapInPandas(read_points(width), f"area long, doc {kind}, counts array<int>, members array<long>"), "near-points")
    leaves = settle(pack_leaves(sized), "leaves")
    work = leaves.join(lookup(settle(shelves(leaf_pairs(leaves, percent)), "shelves"), F.lit(64)), "leaf").select(
        "left", "shelf", "area", "doc", "members", "in_left", "in_right")
    links = work.groupBy("left", "shelf").applyInPandas(lambda p: similar_pairs(p, percent), f"x {kind}, y {kind}")
    groups = connected(links).select(F.col("node").alias("first"), "component")
    named = sets.join(groups, "first", "left").select("n", "a", "b", F.coalesce("component", "first").alias("component"))
    return points.select("doc", "n", "a", "b").join(named, ["n", "a", "b"], "left").select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id"))


def group_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return join_similar(read_table(spark, sf_dir, "documents"))
