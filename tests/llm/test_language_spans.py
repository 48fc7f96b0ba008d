import random

import numpy as np

from incumbency.llm.language_spans import language_spans, learn, viterbi

SCHEMA = "doc_id long, text string, lang string, score string, id int"
# made-up syllables per language
PARTS = {"aa": ["the", "ing", "ouw", "sh"], "bb": ["ción", "ado", "ñe", "lla"], "cc": ["αβγ", "δει", "ως"]}


def made_up(n=600):
    rng = random.Random(7)

    def words(lang, k):
        return " ".join("".join(rng.choices(PARTS[lang], k=rng.randrange(1, 4))) for _ in range(k))
    return words, [(i, words(lang, rng.randrange(1, 60)), lang, "x", 1)
                   for i in range(n) for lang in [rng.choice(list(PARTS))]]


def test_held_out_accuracy_and_odd_texts(spark):
    words, rows = made_up()
    model = learn(spark.createDataFrame(rows[:400] + [(9, "x", None, "x", 1), (9, None, "aa", "x", 1)], SCHEMA))
    odd = [(-1, None, None, "x", 1), (-2, "12 ... \n", None, "x", 1), (-3, "", None, "x", 1),
           (-4, words("aa", 30_000), None, "x", 1), (None, "日本", None, "x", 1)]
    out = {r.doc_id: r for r in language_spans(spark.createDataFrame(rows[400:] + odd, SCHEMA), model).collect()}
    assert len(out) == 205
    assert np.mean([out[r[0]].lang_pred == r[2] for r in rows[400:]]) > 0.98
    assert [(out[i].lang_pred, out[i].score, out[i].spans) for i in (-1, -2, -3)] == [("und", 0.0, [])] * 3
    assert out[-4].lang_pred == "aa" and all(0 <= r.score <= 1 for r in out.values())


def test_spans_of_a_mixed_text(spark):
    words, rows = made_up()
    a, b, c = words("aa", 20), words("bb", 30), words("cc", 5)
    docs = spark.createDataFrame([(1, f"{a}. {b}! {c}", None, "x", 1)], SCHEMA)
    row = language_spans(docs, learn(spark.createDataFrame(rows, SCHEMA))).first()
    text = f"{a}. {b}! {c}"
    assert [(text[s.begin:s.end], s.lang) for s in row.spans] == [(a, "aa"), (b, "bb"), (c, "cc")]
    assert row.lang_pred == "bb"


def test_viterbi_equals_all_paths():
    rng = np.random.default_rng(1)
    text = np.repeat([0, 1, 2, 5], [6, 1, 4, 6])
    scores = rng.normal(size=(len(text), 3)) * 2
    got = viterbi(scores, text, 1.5)
    for t in set(text.tolist()):
        own = scores[text == t]
        paths = np.array(np.meshgrid(*[range(3)] * len(own))).reshape(len(own), -1).T
        value = own[np.arange(len(own)), paths].sum(1) - 1.5 * (paths[:, 1:] != paths[:, :-1]).sum(1)
        assert (paths[value.argmax()] == got[text == t]).all()


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert language_spans(docs, learn(docs)).collect() == []
