import math

import numpy as np

from incumbency.llm import hard_negatives
from incumbency.llm.hard_negatives import planes, table_scores

SCHEMA = "vec_id long, embedding array<double>, label int, size string, rank int, fixed string"


def made_up_rows():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 20))
    rows = [(i, (centres[rng.integers(12)] + rng.normal(size=20) * 0.4).tolist(), int(rng.integers(3)))
            for i in range(0, 900, 3)]
    rows += [(3 * i + 1, rows[i][1], rows[i][2]) for i in range(0, 60, 2)]  # equal vectors tie
    odd = [None, [math.nan] * 20, [math.inf] * 20, [None] * 20, [0.0] * 20, [], [1.0, 2.0], [2.0, 1.0], [1e30] * 20]
    rows += [(1000 + 10 * i, v, 1) for i, v in enumerate(odd)] + [(2000, rows[0][1], None), (None, rows[0][1], 1)]
    return [(*r, "x", 1, "y") for r in rows]


def expected(rows, every):
    """Brute force with Python's whole numbers."""
    usable = {}
    for i, v, label, *_ in rows:
        if None not in (i, v, label) and None not in v and all(map(math.isfinite, v)) and max([0, *map(abs, v)]) < 1e5:
            usable[i] = [math.floor(256 * x) for x in v], label
    out = []
    for a, (x, label) in usable.items():
        if a % every:
            continue
        score = {i: sum(p * q for p, q in zip(x, y)) for i, (y, _) in usable.items() if i != a and len(x) == len(y)}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if usable[i][1] == label][:5]:
            fits = [i for i in order if usable[i][1] != label and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out += [(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(fits[:3])]
    return sorted(out)


def test_negatives_equal_brute_force(spark, monkeypatch):
    rows = made_up_rows()
    want = expected(rows, 10)
    assert len(want) > 300
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert sorted(map(tuple, hard_negatives.hard_negatives(table, every=10).collect())) == want
    monkeypatch.setattr(hard_negatives, "BLOCKS", (7, 50))
    assert sorted(map(tuple, hard_negatives.hard_negatives(table, every=10).collect())) == want


def test_looked_up_scores_are_inner_products():
    rng = np.random.default_rng(1)
    for size, bits in ((1, 2), (8, 9), (13, 12), (64, 28)):
        a, b = (rng.integers(-2**(bits - 1), 2**(bits - 1), (5, size)) for _ in range(2))
        assert (table_scores(a, planes(b, bits)) == b @ a.T).all()


def test_empty_table(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA)).collect() == []
