import random
import re
from collections import Counter

from incumbency.llm import spelling_variants
from incumbency.llm.spelling_variants import near_words

SCHEMA = "doc_id long, text string, n int, word string, form string"


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {x for a, b in cuts for x in [*(a + c + b for c in letters), *([a + b[1:]] if b else []),
                                         *(a + c + b[1:] for c in letters if b)]} - {word}


def expected(texts, letters=5, least=3):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in counts.items() if len(w) >= letters and k >= least}
    known = sorted(set("".join(n)))
    near = {w: edits(w, known) & n.keys() for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x)) for w in n if near[w]}
    form = {w: x for w, x in best.items() if n[x] >= 2 * n[w]}
    out = []
    for w in n:
        root = w
        while root in form:
            root = form[root]
        out.append((w, form.get(w), root, n[w], len(near[w]), n.get(form.get(w))))
    return sorted(out)


def made_up_texts():
    """Words of few letters, so that many are near each other, with misspelt ones among them."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcehné×", k=rng.choice([3, 5, 5, 6, 7, 12]))) for _ in range(500)]
    for w in words[:200]:
        i = rng.randrange(len(w))
        words += [w[:i] + rng.choice(["", "a", "ez"]) + w[i + 1:]] * rng.choice([1, 2])
    texts = [rng.choice([" ", "1", "Ω"]).join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=300))
             for _ in range(60)]
    return [*texts, texts[0].upper(), None, "", "...", "a" * 3000, ("b" * 3000 + " ") * 3, ("b" * 2999 + " ") * 7]


def test_forms_equal_brute_force(spark, monkeypatch):
    texts = made_up_texts()
    want = expected(texts)
    assert sum(r[1] is not None for r in want) > 50 and any(r[1] not in (None, r[2]) for r in want)
    table = spark.createDataFrame([(i, t, 1, "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    assert sorted(map(tuple, spelling_variants.spelling_variants(table).collect())) == want
    monkeypatch.setattr(spelling_variants, "BLOCKS", (5, 9))
    monkeypatch.setattr(spelling_variants, "SLAB", 20)
    assert sorted(map(tuple, spelling_variants.spelling_variants(table).collect())) == want


def test_ties_go_to_the_smaller_word(spark):
    words = spark.createDataFrame([("candle", 4), ("handle", 9), ("candles", 9), ("bundle", 50)], "word string, n long")
    got = {r.word: (r.n_near, r.near, r.n) for r in near_words(words).collect()}
    assert got == {"candle": (2, "candles", 9), "handle": (1, "candle", 4), "candles": (1, "candle", 4)}


def test_empty_table(spark):
    assert spelling_variants.spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []
