import numpy as np

from incumbency.llm import embedding_join
from incumbency.llm.embedding_join import linked_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, size string, component string"


def made_up_rows():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16))
    rows = []
    for i in range(600):
        v = centres[rng.integers(40)] + rng.normal(size=16) * rng.choice([0, 0.1, 0.3, 1])
        rows.append((int(i * 7 % 601), v.astype(np.float32).tolist(), int(rng.integers(3)), "x", "y"))
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [], [1.0, 2.0], [2.0, 4.0], [float("inf")] * 16]
    rows += [(1000 + i, v, 1, "x", "y") for i, v in enumerate(odd)]
    return rows + [(2000 + i, rows[0][1], label, "x", "y") for i, label in enumerate([None, rows[0][2], None])]


def expected(rows, threshold=0.93):
    def unit(v):
        usable = v and None not in v and np.isfinite(v).all() and np.any(v)
        return np.array(v, float) / np.linalg.norm(np.array(v, float)) if usable else None
    x = [unit(r[1]) for r in rows]
    near = [[j for j, r in enumerate(rows) if j != i and x[i] is not None and x[j] is not None
             and r[2] == rows[i][2] and r[2] is not None and len(x[i]) == len(x[j]) and x[i] @ x[j] >= threshold]
            for i in range(len(rows))]
    out = []
    for i, r in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = set(near[todo.pop()]) - seen
            seen |= new
            todo += new
        least = min(rows[j][0] for j in seen)
        out.append((r[0], len(near[i]), least, least == r[0]))
    return sorted(out)


def test_links_equal_brute_force(spark, monkeypatch):
    rows = made_up_rows()
    want = expected(rows)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert sorted(map(tuple, linked_vectors(docs).collect())) == want
    monkeypatch.setattr(embedding_join, "SPLIT", 2)
    assert sorted(map(tuple, linked_vectors(docs, threshold=0.99).collect())) == expected(rows, 0.99)


def test_distant_blocks_are_skipped(spark):
    boxes = [(i, 1, 64, [float(i)] * 6, [i + 0.5] * 6) for i in range(100)]
    blocks = spark.createDataFrame(boxes, "block long, label long, size int, low array<double>, high array<double>")
    pairs = {tuple(r) for r in embedding_join._near_blocks(blocks, 0.4).collect()}
    assert pairs == {(i, i) for i in range(100)}


def test_empty_table(spark):
    assert linked_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
