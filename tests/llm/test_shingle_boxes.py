"""How boxes of similar points are brought together."""

import tracemalloc

import numpy as np
import pandas as pd

from larder.llm import shingle_join


def test_boxes_travel_packed_and_link_every_point_that_shares_one():
    rng = np.random.default_rng(2)
    common = rng.integers(-2**63, 2**63, 150)
    alike = [np.concatenate([common, rng.integers(-2**63, 2**63, 10)]) for _ in range(400)]
    alone = [rng.integers(-2**63, 2**63, 160) for _ in range(100)]
    points = pd.DataFrame({"point": np.arange(500) + (7 << 33), "boxes": alike + alone})
    batches = [points.iloc[i::2] for i in range(2)]  # half of the points that are alike lie in another batch
    dealt = pd.concat(shingle_join.deal_boxes(5)(iter(batches)))
    distinct_boxes = 2 * 150 + 400 * 10 + 100 * 160
    assert dealt["boxes"].str.len().sum() + dealt["points"].str.len().sum() <= 13 * (distinct_boxes + 2 * 400)
    links = pd.concat([shingle_join.compare_boxes(part) for _, part in dealt.groupby("part")]).drop_duplicates()
    root = {p: p for p in points["point"]}

    def top(p):
        return p if root[p] == p else top(root[p])

    for x, y in links.itertuples(index=False):
        root[max(top(x), top(y))] = min(top(x), top(y))
    assert len({top(p) for p in points["point"][:400]}) == 1
    assert len({top(p) for p in points["point"]}) == 101


def test_a_worker_needs_little_memory_for_many_texts():
    texts = [" ".join(f"w{i * j % 9973}" for j in range(400)) for i in range(1, 3001)]
    batch = pd.DataFrame({"point": range(3000), "doc": range(3000), "text": texts})
    tracemalloc.start()
    try:
        described = sum(len(part) for part in shingle_join.describe(5, 80)(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert described == 3000
    assert peak < 100 << 20
