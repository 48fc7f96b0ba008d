import random

import numpy as np

from incumbency.llm.importance import best_cut, importance_sample

SCHEMA = "doc_id long, text string, quality string, log_weight int"


def made_up(n=1500):
    """Random sentences, every fifth text full of made-up symbol noise or repeats."""
    rng = random.Random(2)
    words = ["".join(rng.choices(["an", "the", "re", "is", "on"], k=rng.randrange(1, 4))) for _ in range(300)]
    rows, bad = [], set()
    for i in range(n):
        text = rng.choices(words, k=rng.randrange(5, 200))
        if i % 5 == 0:
            bad.add(i)
            text = [w + "###" for w in text] if i % 2 else [w for w in text[:20] for _ in range(9)]
        rows.append((i, " ".join(text), "x", 1))
    return rows, bad


def test_held_out_documents(spark):
    rows, bad = made_up()
    labels = [(i, int(i not in bad), 0) for i in range(0, 1500, 2)] + [(None, 1, 0), (2, 1, None)]
    docs = rows + [(-1, None, "x", 1), (-2, " ", "x", 1), (None, "an the is", "x", 1)]
    out = importance_sample(spark.createDataFrame(docs, SCHEMA),
                            spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(out) == len(docs)
    kept = {r.doc_id: r.kept for r in out}
    assert not kept[-1] and not kept[-2]
    held = range(1, 1500, 2)
    assert np.mean([kept[i] for i in held if i not in bad]) > 0.98
    assert np.mean([kept[i] for i in held if i in bad]) < 0.05


def test_without_labels_texts_with_words_stay(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 1), (2, None, "x", 1)], SCHEMA)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.doc_id: r.kept for r in importance_sample(docs, none).collect()} == {1: True, 2: False}
    assert importance_sample(docs.limit(0), none).collect() == []


def test_best_cut():
    weights = np.array([-3.0, -2.0, 0.0, 1.0])
    assert best_cut(weights, np.array([False, False, True, True])) == -1.0
    assert best_cut(weights, np.array([True] * 4)) == -np.inf
