import random
import re

from corpus_pipeline import keep_one_version
from incumbency.llm import near_dedup
from incumbency.operators.components import connected_components
from incumbency.llm.near_dedup import match_threshold, near_groups

SCHEMA = "doc_id long, text string, component_id int"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows, percent=85):
    sets = [shingles(r[1]) for r in rows]
    parent = list(range(len(rows)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                parent[find(i)] = find(j)
    least = {}
    for i, r in enumerate(rows):
        least[find(i)] = min(least.get(find(i), r[0]), r[0])
    return sorted((r[0], len(s), least[find(i)], r[0] == least[find(i)])
                  for i, (r, s) in enumerate(zip(rows, sets)))


def made_up_rows():
    """Random words: copies with a few changed words, a passage many share, odd texts."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)] + ["Ünder", "naïve", "Ab"]
    passage = rng.choices(words, k=40)
    rows = []
    for _ in range(30):
        base = rng.choices(words, k=rng.choice([6, 30, 120, 400]))
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(" ".join(copy).upper() if rng.random() < 0.2 else "\n".join(copy))
        rows.append(" ".join(rng.choices(words, k=60) + passage))
    rows += ["", None, " \t", "a", "A", "a b", "ab", "a b c d e", "a b c d e a b c d e", "x " * 30000]
    ids = rng.sample(range(10_000), len(rows))
    return [(i, t, 1) for i, t in zip(ids, rows)]


def test_components_equal_brute_force(spark):
    rows = made_up_rows()
    got = near_groups(spark.createDataFrame(rows, SCHEMA).repartition(3)).drop("_text_key")
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "LIST_BLOCK", 5)
    monkeypatch.setattr(near_dedup, "FAMILY_BLOCK", 4)
    monkeypatch.setattr(near_dedup, "LEADERS", 1)
    monkeypatch.setattr(near_dedup, "MAP_BITS", 1 << 16)
    rows = made_up_rows()
    got = near_groups(spark.createDataFrame(rows, SCHEMA)).drop("_text_key")
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_a_family_of_many_blocks_is_one_component(spark, monkeypatch):
    """Texts of one made-up template: each changes one word of it, and some differ in too many."""
    monkeypatch.setattr(near_dedup, "FAMILY_BLOCK", 20)
    template = [f"t{i}" for i in range(200)]
    rows = [(i, " ".join([*template[:i], f"own{i}", *template[i + 1:]]), 1) for i in range(150)]
    rows += [(1000 + i, " ".join([*(f"x{i}y{j}" for j in range(12 + i)), *template[20 + i:]]), 1) for i in range(12)]
    got = near_groups(spark.createDataFrame(rows, SCHEMA).repartition(4)).drop("_text_key")
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_one_document_of_each_group_stays_in_the_pipeline(spark):
    # made-up texts: near copies without ids, two versions under one id, a repeated row
    a, b, c = (" ".join(f"{x}{i}" for i in range(100)) for x in "abc")
    rows = [(None, a, 1), (None, a + " end", 2), (7, b, 3), (7, b + " end", 4), (7, c, 5), (8, c, 6),
            (9, c + " end", 7), (7, c, 8), (None, "", 9), (None, None, 10)]
    left = keep_one_version(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), "").collect()
    assert sorted((r.text or "")[:1] for r in left) == ["", "", "a", "b", "c"]
    assert [r.doc_id for r in left if r.text and r.text[0] == "c"] == [7]


def test_empty_table(spark):
    assert near_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_threshold_follows_the_similarity():
    assert match_threshold(20, 85) == 9
    assert match_threshold(20, 100) == 20


def test_components_of_long_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(7, i) for i in range(200, 400)] + [(399, 3), (5, 5)]
    got = {r.node: r.component for r in
           connected_components(spark.createDataFrame(chain + hub, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, 7: 3, 3: 3, **{i: 3 for i in range(200, 400)}}
