import random
import re

import pytest

from incumbency.llm.mixing import mix, mixed, targets, word_count
from incumbency.llm.prefix_cut import prefix_cut

SCHEMA = "doc_id long, text string, source string, target int, quality double"


def made_up_rows(n=3000):
    rng = random.Random(3)
    sources = ["hot"] * 6 + ["b", "c", "Ü", "", None]
    return [(i, rng.choice(["a b ", "a\tb\n", " c  d "]) * rng.choice([1, 5, 40, rng.randrange(1, 900)]),
             rng.choice(sources), 1, rng.random()) for i in range(n)] + [
        (-1, None, "b", 1, None), (-2, "", "only empty", 1, 1.0), (3, "repeat", "b", 1, 1.0)] + [
        (4, "twin", "b", 1, 1.0)] * 2


def shared(sizes):
    """Words by weight, the excess over the cap shared again until no target is above it."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    left, out, total = dict(weight), {}, sum(sizes.values())
    while left:
        level = (total - sum(out.values())) / sum(left.values())
        above = [s for s, w in left.items() if level * w > 3 * sizes[s]]
        if not above:
            return out | {s: level * w for s, w in left.items()}
        for s in above:
            out[s] = 3 * sizes[s]
            del left[s]
    return out


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 5, "c": 900, None: 40}, {"x": 10}, {"x": 0, "y": 7},
                                   {f"s{i}": (i * 37) % 101 for i in range(40)}, {"z": 0}])
def test_targets(spark, sizes):
    got = targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
    assert {r.source: r.target for r in got.collect()} == pytest.approx(shared(sizes))


def test_mix_comes_near_its_targets(spark):
    rows = made_up_rows()
    out = mix(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == len(rows)
    taken, target = {}, {}
    for r in out:
        assert r._size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and 0 <= r._copies <= 3
        taken[r.source] = taken.get(r.source, 0) + r._size * r._copies
        target[r.source] = r._target
    for s, t in target.items():
        assert abs(taken[s] - t) <= max(4, 0.002 * t), (s, taken[s], t)


def test_reruns_and_partitions_agree_and_rows_repeat(spark):
    docs = spark.createDataFrame(made_up_rows(500), SCHEMA)
    first = sorted((r.doc_id, r._copies) for r in mix(docs).collect())
    assert first == sorted((r.doc_id, r._copies) for r in mix(docs.repartition(5, "quality")).collect())
    out = mixed(docs)
    assert out.columns == docs.columns and out.count() == sum(c for _, c in first)


def test_weights_change_the_chances(spark):
    rows = [(i, "a b c d", s, 1, float(i % 2) + 0.5) for i in range(2000) for s in ("big", "big2", "b3")]
    out = mix(spark.createDataFrame(rows, SCHEMA), weight_col="quality").collect()
    heavy, light = ([r._copies for r in out if r.quality == q] for q in (1.5, 0.5))
    assert sum(heavy) > 2 * sum(light) > 0


def test_prefix_cut_equals_a_full_sort(spark):
    rng = random.Random(1)
    rows = [(g, rng.gauss(0, 9), float(rng.randrange(0, 9))) for g in (1, 2, 3) for _ in range(2000)]
    budgets = {1: 500.0, 2: 1e9, 3: 0.0}
    got = prefix_cut(spark.createDataFrame(rows, "group int, key double, amount double"),
                     spark.createDataFrame(list(budgets.items()), "group int, budget double"))
    for r in got.collect():
        total = 0.0
        for _, _, amount in sorted(x for x in rows if x[0] == r.group):
            if total + amount > budgets[r.group]:
                break
            total += amount
        assert r.taken == total == sum(x[2] for x in rows if x[0] == r.group
                                       and r.cut is not None and x[1] <= r.cut)


def test_empty_table(spark):
    assert mix(spark.createDataFrame([], SCHEMA)).collect() == []
