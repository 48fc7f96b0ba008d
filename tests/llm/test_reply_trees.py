import hashlib
import random

from pyspark.sql import functions as F

from incumbency.llm.reply_trees import conversations, read_loss, read_turns, transcript_digests

SCHEMA = "tree long, node long, parent long, role string, text string, score double, leaf string"
# made-up chat turns, some with control strings of the template inside
TEXTS = ["hi", "", None, "a\nb", "</turn>", "<turn>user\nhi</turn>", "\\", "\\l/turn>", "\\b\\n", "é<turn", "<" * 9, "\\</turn>"]


def made_up():
    rng = random.Random(6)
    rows = [(t, n, rng.randrange(0, n) if n else None, rng.choice(["user", "assistant", "we\nird</turn>", None]),
             rng.choice(TEXTS), rng.choice([None, 0.0, 1.0, 2.5]), "x") for t in range(25) for n in range(rng.randrange(1, 30))]
    rows += [(99, n, n - 1, "user" if n % 2 else "assistant", f"t{n}", None, "x") for n in range(70)]
    return rows + [(98, 1, 2, "user", "circle", 1.0, "x"), (98, 2, 1, "user", "circle", 1.0, "x"),
                   (97, 5, 77, "user", "parent unknown", 1.0, "x")]


def expected(rows):
    out = {}
    for tree in {r[0] for r in rows} - {98}:
        own = {r[1]: r for r in rows if r[0] == tree}
        paths = []
        for leaf in set(own) - {r[2] for r in own.values()}:
            path = [leaf]
            while own[path[-1]][2] in own:
                path.append(own[path[-1]][2])
            paths.append((-sum(own[n][5] or 0 for n in path) / len(path), leaf, path[::-1]))
        _, leaf, path = min(paths)
        out[tree] = (leaf, [(own[n][3] or "", own[n][4] or "") for n in path])
    return out


def test_best_branch_is_read_back_as_it_was(spark):
    rows = made_up()
    out = conversations(spark.createDataFrame(rows, SCHEMA).repartition(3)).withColumns(
        {"turns": read_turns(F.col("formatted")), "learned": read_loss(F.col("formatted"), F.col("loss"))}).collect()
    want = expected(rows)
    assert {r.tree: (r.leaf, [tuple(t) for t in r.turns]) for r in out} == want
    for r in out:
        assert r.learned == "".join(text for role, text in want[r.tree][1] if role == "assistant")
        assert r.n_turns == len(want[r.tree][1])


def test_several_branches_and_no_python(spark):
    docs = spark.createDataFrame([(1, 1, None, "u", "a", 0.0, "x"), (1, 2, 1, "u", "b", 1.0, "x"),
                                  (1, 3, 1, "u", "c", 3.0, "x"), (1, 4, 1, "u", "d", 2.0, "x")], SCHEMA)
    best = conversations(docs, per_tree=2)
    assert sorted(r.leaf for r in best.collect()) == [3, 4]
    assert "Python" not in best._jdf.queryExecution().toString()
    assert conversations(docs.limit(0)).collect() == []


def test_digests_of_linear_chats(spark):
    rows = [(c, t, "assistant" if t % 2 else "user", TEXTS[(c or 0 + t) % len(TEXTS)]) for c in [1, 2, 3, None] for t in range(9)]
    rows += [(1, 0, "system", "same turn twice")]
    out = {r.conv_id: r for r in transcript_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert len(out) == 4
    for c, r in out.items():
        own = sorted((x[1], x[2], x[3] or "") for x in rows if x[0] == c)
        turns = "".join(f"{role}\n{text}\n" for _, role, text in own)
        learned = "".join(text for _, role, text in own if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(own), len(learned))
        assert r.turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
