"""All stages in a row on small made-up tables with odd rows, and on an empty table."""

import itertools
import os
import random

import pytest

from corpus_pipeline import STAGES, run
from incumbency.session import materialize
from tests.llm.test_near_dedup import shingles

# the last five clash with names that the stages use for their own columns
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "id string, key long, kept boolean, _row string, component_id int")
WORDS = [f"word{i}" for i in range(400)]


def made_up_tables(spark, folder, rows, labels):
    documents = [(i, text, None, source, 1, "x", 2, False, "y", 3) for i, text, source in rows]
    spark.createDataFrame(documents, SCHEMA).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        os.path.join(folder, "labels.parquet"))


def odd_rows():
    """Good prose, labelled junk, exact and near copies, null ids, repeated rows and empty texts."""
    rng = random.Random(3)
    good = [" ".join(rng.choices(WORDS, k=120)) for _ in range(30)]
    rows = [(i, text, "ab"[i % 2]) for i, text in enumerate(good)]
    rows += [(100 + i, "buy now " * 40 + f"junk{i} " * 20, "a") for i in range(10)]
    rows += [(200 + i, good[i].replace(" ", " \n"), None) for i in range(5)]  # exact copies
    rows += [(300 + i, good[i] + " tail", "b") for i in range(5, 10)]  # near copies
    rows += [(None, good[10], "a"), (None, good[11] + " tail", "a"), rows[12], rows[12]]
    rows += [(400, None, "a"), (401, "", "a"), (None, None, None), (402, " \t ", "b")]
    labels = [(i, 1, 0) for i in range(15)] + [(100 + i, 0, 0) for i in range(8)] + [(None, 1, None)]
    return good, rows, labels


def test_every_stage_acts_on_what_the_one_before_it_kept(spark, scratch_dir):
    good, rows, labels = odd_rows()
    made_up_tables(spark, scratch_dir, rows, labels)
    docs = spark.read.parquet(os.path.join(scratch_dir, "documents.parquet"))
    columns, texts = docs.columns, {}
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, scratch_dir))
        assert docs.columns == columns
        texts[name] = [r.text for r in docs.collect()]
    assert not any("buy now" in t for t in texts["quality"])
    assert set(good) <= set(texts["quality"])
    plain = [" ".join(t.split()) for t in texts["exact copies"]]
    assert len(plain) == len(set(plain)) == 30 + 5 + 1
    sets = [shingles(t) for t in texts["near copies"]]
    assert len(sets) == 30
    assert all(len(a & b) < 0.8 * len(a | b) for a, b in itertools.combinations(sets, 2))
    assert set(texts["mix"]) <= set(texts["near copies"])

    name, pack = STAGES[-1]
    pieces = pack(spark, docs, scratch_dir).collect()
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)  # no gap
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 1024
    assert {p.doc_id for p in pieces} == {r.doc_id for r in docs.collect()}


@pytest.mark.parametrize("labels", [[], [(1, 1, 0), (2, 0, 1)]], ids=["no labels", "labels"])
def test_an_empty_table_gives_an_empty_result(spark, scratch_dir, labels):
    made_up_tables(spark, scratch_dir, [], labels)
    assert run(spark, scratch_dir).count() == 0
