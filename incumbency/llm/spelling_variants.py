"""Spelling variants by a trie over letter counts.

A word's letters fall into groups. An edit of one letter takes at most one letter from one group and
adds at most one to another. Words are arranged in a trie by their counts of successive groups; a
depth-first search from a word follows children whose count is equal, one more or one less, with one
surplus and one deficit to spend on the whole way. The words at the leaves it reaches are compared
letter by letter.

The top of the trie (length and the first counts) is a key by which Spark deals words to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incumbency.llm.query_blocks import compare
from incumbency.session import materialize

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GROUPS = 26  # a letter's group is its code point modulo this
TOP = 2  # counts that are part of the key
BLOCKS = (50_000, 50_000)
SLAB = 500_000


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """Counts per group of words given as (words, letters) codes."""
    at = np.arange(len(codes))[:, None] * GROUPS + codes % GROUPS
    return np.bincount(at.ravel(), minlength=len(codes) * GROUPS).reshape(-1, GROUPS)


class CountTrie:
    """Distinct count vectors; a node of a level is the number of a distinct beginning."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.base = int(vectors.max(initial=0)) + 3
        self.levels, node = [], np.zeros(len(vectors), np.int64)
        for counts in vectors.T:
            keys, node = np.unique(node * self.base + counts, return_inverse=True)
            self.levels.append(keys)
        self.leaf = node

    def near(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(vector, leaf) for leaves within one surplus and one deficit, many vectors at a time."""
        nothing = np.zeros(len(vectors), bool)
        stack = [(0, np.arange(len(vectors)), np.zeros(len(vectors), np.int64), nothing, nothing)]
        while stack:
            level, *state = stack.pop()
            if len(state[0]) > SLAB:
                half = len(state[0]) // 2
                stack += [(level, *(x[:half] for x in state)), (level, *(x[half:] for x in state))]
            elif level == len(self.levels):
                yield state[0], state[1]
            elif len(state[0]):
                stack.append((level + 1, *self._children(level, vectors, *state)))

    def _children(self, level: int, vectors: np.ndarray, vector: np.ndarray, node: np.ndarray,
                  surplus: np.ndarray, deficit: np.ndarray) -> list[np.ndarray]:
        keys, parts = self.levels[level], []
        for change, free in ((0, None), (1, ~surplus), (-1, ~deficit)):
            at = slice(None) if free is None else free
            count = vectors[vector[at], level] + change
            wanted = node[at] * self.base + count
            child = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            there = (keys[child] == wanted) & (count >= 0)
            parts.append((vector[at][there], child[there], surplus[at][there] | (change == 1),
                          deficit[at][there] | (change == -1)))
        return [np.concatenate(x) for x in zip(*parts)]


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words ``a`` become ``b``, as long or one letter longer, by one edit."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    size = a.shape[1]
    front, back = a == b[:, :-1], a == b[:, 1:]
    same_front = np.where(front.all(1), size, front.argmin(1))
    same_back = np.where(back.all(1), size, back[:, ::-1].argmin(1))
    return same_front + same_back >= size


def _codes(words: pa.ChunkedArray, size: int) -> np.ndarray:
    text = "".join(words.to_pylist()).encode("latin-1")  # the letters have no code point above 255
    return np.frombuffer(text, np.uint8).reshape(-1, size)


def _pairs(probes: np.ndarray, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Near (probe, word)."""
    vectors, own = np.unique(letter_counts(probes), axis=0, return_inverse=True)
    trie = CountTrie(letter_counts(words))
    by_leaf, by_vector = np.argsort(trie.leaf, kind="stable"), np.argsort(own, kind="stable")
    leaf_ends = np.searchsorted(trie.leaf[by_leaf], np.arange(trie.leaf.max() + 2))
    vector_ends = np.searchsorted(own[by_vector], np.arange(len(vectors) + 1))

    def spread(left: np.ndarray, right: np.ndarray, ends: np.ndarray, members: np.ndarray):
        """Each ``left`` with every member of the list that its ``right`` names."""
        sizes = np.diff(ends)[right]
        at = np.arange(sizes.sum()) + np.repeat(ends[right] - (np.cumsum(sizes) - sizes), sizes)
        return np.repeat(left, sizes), members[at]

    for vector, leaf in trie.near(vectors):
        leaf, probe = spread(leaf, vector, vector_ends, by_vector)
        slab = np.cumsum(np.diff(leaf_ends)[leaf]) // SLAB
        cuts = [0, *(np.flatnonzero(np.diff(slab)) + 1), len(leaf)]
        for s, e in zip(cuts, cuts[1:]):
            a, b = spread(probe[s:e], leaf[s:e], leaf_ends, by_leaf)
            near = _one_edit(probes[a], words[b])
            yield a[near], b[near]


def _commonest(ids: pa.Array, n: np.ndarray, rank: np.ndarray, word: np.ndarray, near: np.ndarray) -> pa.Table:
    """Per word the number of near words and the one of largest ``n``; the smallest of equal ones."""
    order = np.lexsort((rank[near], -n[near], word))
    found, first, count = np.unique(word[order], return_index=True, return_counts=True)
    best = near[order][first]
    return pa.table({"word": ids.take(pa.array(found)), "n_near": count.astype(np.int64),
                     "near": ids.take(pa.array(best)), "n": n[best]})


def _neighbours(probes: pa.Table, words: pa.Table) -> pa.Table:
    """Near words between two blocks, told for both sides."""
    codes = _codes(words["id"], words["size"][0].as_py())
    lengths, out = np.asarray(probes["length"]), []
    for length in np.unique(lengths):
        part = probes.filter(pa.array(lengths == length))
        ids = pa.concat_arrays([*part["id"].chunks, *words["id"].chunks])
        n = np.concatenate([part["n"], words["n"]])
        found = [(np.zeros(0, np.int64),) * 2, *_pairs(_codes(part["id"], length), codes)]
        a, b = map(np.concatenate, zip(*found))
        b = b + len(part)
        rank = np.asarray(pc.rank(ids, tiebreaker="dense"))  # UTF-8 sorts as code points do
        once = (rank[a] < rank[b]) | ~np.asarray(part["own"])[a]  # pairs of one key are found from both sides
        a, b = a[once], b[once]
        out.append(_commonest(ids, n, rank, np.concatenate([a, b]), np.concatenate([b, a])))
    return pa.concat_tables(out)


def word_counts(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n): how often each run of letters occurs, A-Z lower-cased."""
    runs = texts.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(LETTERS), F.lit(0))).alias("run"))
    return runs.groupBy("run").count().groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(
        F.sum("count").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near, n) for each of ``words`` (word, n) that is one edit from others: their
    number and the commonest of them, the smallest if several are."""
    def count(group: int):
        letters = "".join(x for x in map(chr, (*range(97, 123), *range(0xC0, 0x100))) if ord(x) % GROUPS == group)
        return F.length("word") - F.length(F.translate("word", letters, ""))

    key = ["size", *(f"count{g}" for g in range(TOP))]
    keyed = words.select(F.col("word").alias("id"), "n", F.length("word").alias("size"),
                         *(count(g).alias(f"count{g}") for g in range(TOP)))
    # of two near words one is as long and not before the other, or longer: look only that way
    steps = [step for step in product((0, 1), *[(-1, 0, 1)] * TOP) if step >= (0,) * len(key)
             and sum(x for x in step[1:] if x > 0) <= 1 and sum(x for x in step[1:] if x < 0) >= step[0] - 1]
    ways = F.array(*(F.struct(*(F.lit(x).alias(k) for k, x in zip(key, step))) for step in steps))
    probes = keyed.withColumn("step", F.explode(ways)).select(
        "id", "n", F.col("size").alias("length"), (F.greatest(*(F.abs(f"step.{k}") for k in key)) == 0).alias("own"),
        *((F.col(k) + F.col(f"step.{k}")).alias(k) for k in key))
    found = compare(probes, keyed, key, "word string, n_near long, near string, n long", _neighbours, BLOCKS)
    best = F.min(F.struct((-F.col("n")).alias("n"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.n")).alias("n"))


def followed(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): the last form that a word leads to. Each pass doubles the
    steps taken. A form must be commoner than its word, so that no way leads back."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        on = roots.select(F.col("word").alias("at"), F.col("root").alias("next"))
        roots = materialize(roots.join(on, F.col("root") == F.col("at"), "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.filter("moved").isEmpty():
            return roots.select("word", "root")


def spelling_variants(texts: DataFrame, text_col: str = "text", letters: int = 5, least: int = 3,
                      factor: int = 2) -> DataFrame:
    """One row (word, form, root, n, n_near, form_n) per word of at least ``letters`` letters that
    occurs ``least`` times or more in all texts.

    Words are near if one inserted, deleted or replaced letter makes one the other. A word's form is
    its commonest near word (the smallest of equally common ones) if that is at least ``factor``
    times as common, else null; the root is the form of the form and so on, the word itself without
    a form. Null and empty texts have no words. An empty table gives an empty result.
    """
    words = materialize(word_counts(texts, text_col).filter((F.length("word") >= letters) & (F.col("n") >= least)))
    near = near_words(words).withColumnRenamed("n", "most").withColumnRenamed("word", "of")
    is_form = F.col("most") >= factor * F.col("n")
    rows = materialize(words.join(near, F.col("word") == F.col("of"), "left").select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("most")).alias("form_n")))
    roots = followed(rows.filter("form is not null")).withColumnRenamed("word", "of")
    return rows.join(roots, F.col("word") == F.col("of"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
