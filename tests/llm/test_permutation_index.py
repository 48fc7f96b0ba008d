import math

import numpy as np

from incumbency.llm import permutation_index
from incumbency.llm.permutation_index import InvertedFiles, nearest

SCHEMA = "vec_id long, embedding array<double>, rank int, score string, size string"


def made_up_rows(n):
    """Vectors around a few centres, some equal, and a tight bunch that holds a tenth of them."""
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(30, 24))
    x = centres[rng.integers(30, size=n)] + rng.normal(size=(n, 24)) * 0.7
    x[::10] = centres[0] + rng.normal(size=x[::10].shape) * 0.02
    x[1:40:2] = x[0:40:2]
    return [(i, v.tolist()) for i, v in enumerate(x)]


def expected(rows, every, count=10):
    usable = [(i, np.array(v, float)) for i, v in rows
              if i is not None and v and None not in v and np.isfinite(v).all() and np.any(v)]
    out = {}
    for q, x in usable:
        if q % every == 0:
            apart = sorted((float(np.sqrt(((y - x) ** 2).sum())), i) for i, y in usable if i != q and len(x) == len(y))
            out[q] = [(q, k + 1, i, d) for k, (d, i) in enumerate(apart[:count])]
    return out


def searched(spark, rows, every):
    table = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], SCHEMA).repartition(3)
    found = {}
    for r in sorted(map(tuple, nearest(table, every).collect())):
        found.setdefault(r[0], []).append(r)
    return found


def test_small_tables_are_searched_exactly(spark):
    odd = [None, [0.0] * 24, [math.nan] * 24, [math.inf] * 24, [None] * 24, [], [1.0, 2.0], [3.0, 2.0]]
    rows = made_up_rows(70) + [(100 + i, v) for i, v in enumerate(odd)] + [(None, [1.0] * 24)]
    want = expected(rows, 2)
    assert want[106] == [(106, 1, 107, 2.0)]
    got = searched(spark, rows, 2)
    assert got.keys() == want.keys()
    for q in want:
        assert [r[:3] for r in got[q]] == [r[:3] for r in want[q]]
        assert np.allclose([r[3] for r in got[q]], [r[3] for r in want[q]], rtol=1e-12)


def test_recall_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(permutation_index, "BLOCKS", (40, 1500))
    rows = made_up_rows(4000)
    want, got = expected(rows, 50), searched(spark, rows, 50)
    hits = sum(len({r[2] for r in want[q]} & {r[2] for r in got[q]}) for q in want)
    assert hits >= 0.95 * 10 * len(want)
    assert all([r[1] for r in got[q]] == list(range(1, 11)) for q in want)


def test_files_order_vectors_by_footrule():
    rng = np.random.default_rng(2)
    width, pivots = 6, 15
    order = np.array([rng.permutation(pivots)[:width] for _ in range(50)])
    query = rng.permutation(pivots)[:width]

    def footrule(a, b):
        place = [{p: i for i, p in enumerate(x)} for x in (a, b)]
        return sum(abs(place[0].get(p, width) - place[1].get(p, width)) for p in {*a, *b})
    ranked = InvertedFiles(order).nearest_first(query)
    apart = [footrule(order[i], query) for i in ranked]
    assert apart == sorted(apart)


def test_empty_table(spark):
    assert nearest(spark.createDataFrame([], SCHEMA)).collect() == []
