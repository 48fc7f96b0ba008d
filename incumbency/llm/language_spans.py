"""Language identification that also finds where a text changes its language.

A word's script leaves a few candidate languages. Each candidate gets a score from the word's
letter triples, and a Viterbi pass over the words, with a penalty for each change of language,
labels them. A text's language is the one with most letters. The words of many texts are scored
as arrays, and the pass goes through all texts of a batch in step.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incumbency.llm.token_ids import large_batches
from incumbency.sources.tables import read_table

BUCKETS = 1 << 16
SWITCH = 12.0
NO_LANGUAGE = "und"
# First and last code point of the scripts told apart; letters elsewhere are one more script.
SCRIPTS = [(0x0041, 0x024F), (0x0370, 0x03FF), (0x0400, 0x052F), (0x0530, 0x058F), (0x0590, 0x05FF),
           (0x0600, 0x06FF), (0x0900, 0x097F), (0x0980, 0x09FF), (0x0B80, 0x0BFF), (0x0E00, 0x0E7F),
           (0x10A0, 0x10FF), (0x1200, 0x137F), (0x3040, 0x30FF), (0x4E00, 0x9FFF), (0xAC00, 0xD7AF)]


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Script number of each code point that is a letter, -1 for the others."""
    out = np.full(sys.maxunicode + 1, -1, np.int8)
    for c in range(sys.maxunicode + 1):
        if unicodedata.category(chr(c))[0] == "L":
            out[c] = len(SCRIPTS)
    for i, (first, last) in enumerate(SCRIPTS):
        out[first:last + 1][out[first:last + 1] >= 0] = i
    return out


@dataclass
class Words:
    """Words of many texts: where each begins among all letters, its text and place there."""

    bucket: np.ndarray  # letter triple around each letter
    script: np.ndarray  # of each letter
    starts: np.ndarray
    text: np.ndarray
    begin: np.ndarray
    end: np.ndarray


def words_of(texts: list[str | None]) -> Words:
    lowered = [(t or "").lower() for t in texts]
    lowered = [low if len(low) == len(t or "") else (t or "") for low, t in zip(lowered, texts)]
    codes = np.frombuffer((" " + " ".join(lowered) + "  ").encode("utf-32-le", "replace"), np.uint32)
    scripts = _letters()[codes]
    letter = scripts >= 0
    at = np.flatnonzero(letter)
    shown = np.where(letter, codes, 0).astype(np.uint64)
    mixed = (shown[at - 1] * np.uint64(0x9E3779B97F4A7C15) + shown[at] * np.uint64(0xC2B2AE3D27D4EB4F)
             + shown[at + 1] * np.uint64(0x165667B19E3779F9))
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    starts = np.flatnonzero(~letter[at - 1])
    before = np.cumsum([1] + [len(t) + 1 for t in lowered])
    text = np.searchsorted(before, at[starts], side="right") - 1
    ends = np.append(starts[1:], len(at))[:len(starts)] - 1
    return Words((mixed >> np.uint64(48)).astype(np.int64), scripts[at], starts, text,
                 at[starts] - before[text], at[ends] + 1 - before[text] if len(at) else at)


@dataclass
class Model:
    languages: list[str]
    scores: np.ndarray  # log share of each letter triple per language
    allowed: np.ndarray  # scripts by languages


def _count(languages: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triples = np.zeros((len(languages), BUCKETS), np.int64)
        scripts = np.zeros((len(languages), len(SCRIPTS) + 1), np.int64)
        number = {name: i for i, name in enumerate(languages)}
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.slice(at, 2000)
                words = words_of(part.column(0).to_pylist())
                lang = np.array([number[x] for x in part.column(1).to_pylist()], np.int64)
                size = np.diff(np.append(words.starts, len(words.bucket)))
                own = np.repeat(lang[words.text], size)
                triples += np.bincount(own * BUCKETS + words.bucket, minlength=triples.size).reshape(triples.shape)
                scripts += np.bincount(own * scripts.shape[1] + words.script,
                                       minlength=scripts.size).reshape(scripts.shape)
        both = np.hstack([triples, scripts])
        lang, feature = np.nonzero(both)
        yield pa.RecordBatch.from_pydict({"lang": lang, "feature": feature, "n": both[lang, feature]})
    return run


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Model:
    """Count the letter triples and scripts of each language over all rows with a language.

    Each task adds up its own counts first. The number of languages is that of a label column.
    """
    known = docs.filter(F.col(lang_col).isNotNull()).select(F.col(text_col).alias("text"),
                                                            F.col(lang_col).alias("lang"))
    languages = sorted(r.lang for r in known.select("lang").distinct().collect())
    counts = np.zeros((len(languages), BUCKETS + len(SCRIPTS) + 1))
    if languages:
        found = known.mapInArrow(_count(languages), "lang long, feature long, n long").groupBy(
            "lang", "feature").agg(F.sum("n").alias("n")).toPandas()
        counts[found["lang"], found["feature"]] = found["n"]
    triples, scripts = counts[:, :BUCKETS] + 0.2, counts[:, BUCKETS:]
    allowed = scripts >= 0.01 * np.maximum(scripts.sum(1, keepdims=True), 1)
    allowed = np.where(allowed.any(0), allowed, True).T  # a script nobody uses leaves all
    return Model(languages, np.log(triples / triples.sum(1, keepdims=True)).T.astype(np.float32), allowed)


def viterbi(scores: np.ndarray, text: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The best label of each word; ``scores`` is words by labels, ``text`` ascends."""
    if not len(scores):
        return np.zeros(0, np.int64)
    firsts = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    length = np.diff(np.append(firsts, len(text)))
    order = np.argsort(-length, kind="stable")
    firsts, length = firsts[order], length[order]
    running = np.searchsorted(-length, -np.arange(length[0]))  # texts with more than t words
    best_before = np.zeros(len(text), np.int64)
    switched = np.zeros(scores.shape, bool)
    value = scores[firsts].astype(np.float64)
    last = value.copy()
    for t in range(1, length[0]):
        n = running[t]
        value = value[:n]
        at = firsts[:n] + t
        best = value.argmax(1)
        jump = value[np.arange(n), best] - switch
        change = value < jump[:, None]
        best_before[at], switched[at] = best, change
        value = np.where(change, jump[:, None], value) + scores[at]
        last[:n] = value
    label = last.argmax(1)
    out = np.empty(len(text), np.int64)
    for t in range(length[0] - 1, -1, -1):
        n = running[t]
        at = firsts[:n] + t
        out[at] = label[:n]
        label[:n] = np.where(switched[at, label[:n]], best_before[at], label[:n])
    return out


def _label(model: Model, switch: float):
    names = ["id", "lang_pred", "score", "spans"]
    languages = np.array([*model.languages, NO_LANGUAGE], object)
    span = pa.struct([("begin", pa.int64()), ("end", pa.int64()), ("lang", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in large_batches(batches, 12_000_000):
            words = words_of(table.column(1).to_pylist())
            n, k = len(table), len(model.languages)
            size = np.diff(np.append(words.starts, len(words.bucket)))
            if k and len(size):
                scores = np.add.reduceat(model.scores[words.bucket], words.starts, axis=0)
                scores[~model.allowed[words.script[words.starts]]] -= 1e6
                label = viterbi(scores, words.text, switch)
            else:
                label = np.full(len(size), k)
            letters = np.bincount(words.text * (k + 1) + label, size, n * (k + 1)).reshape(n, k + 1)
            total, best = letters.sum(1), letters.argmax(1)
            best = np.where(total > 0, best, k)
            share = np.where(total > 0, letters[np.arange(n), best] / np.maximum(total, 1), 0.0)
            new = np.flatnonzero(np.append(True, (words.text[1:] != words.text[:-1]) | (label[1:] != label[:-1]))
                                 [:len(label)])
            end = words.end[np.append(new[1:], len(label))[:len(new)] - 1] if len(new) else words.end
            spans = pa.StructArray.from_arrays(
                [pa.array(words.begin[new]), pa.array(end), pa.array(languages[label[new]], pa.string())],
                fields=list(span))
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(words.text[new], np.arange(n + 1)), pa.int32()), spans)
            yield pa.RecordBatch.from_arrays([table.column(0).combine_chunks(), pa.array(languages[best], pa.string()),
                                              pa.array(share), lists], names)
    return run


def language_spans(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text",
                   switch: float = SWITCH) -> DataFrame:
    """One row per row of ``docs``: id, ``lang_pred``, ``score`` (that language's share of the
    letters) and ``spans`` {begin, end, lang} in code points.

    Texts that are null or have no letter are ``und`` with score 0 and no spans, as is every text
    where the model knows no language. Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_label(model, switch), "id long, lang_pred string, score double, "
                            "spans array<struct<begin:long,end:long,lang:string>>").withColumnRenamed("id", id_col)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = learn(docs.filter(~held_out))
    return language_spans(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
