import hashlib
import re

import pytest

from incumbency.llm.exact_dedup import exact_groups
from incumbency.llm.rows import without

SCHEMA = "doc_id long, text string, row int, name string"
# made-up texts: white-space variants, empties, nulls, repeated ids, long block sequences
ROWS = [
    (5, "a  b\tc", 1, "x"), (3, "a b c", 2, "y"), (9, "a b c ", 3, None), (4, None, 4, "x"),
    (2, "", 5, "x"), (7, " ", 6, "x"), (8, "abcdefgh" * 9, 7, "x"), (6, "abcdefgh" * 9, 8, "x"),
    (10, "abcdefgh" * 8, 9, "x"), (11, "abcdefgh" * 9 + "!", 10, "x"), (None, "a b c", 11, "x"),
    (12, "only", 12, "x"), (12, "only", 12, "x"), (12, "other", 13, "x"), (13, "é ü", 14, "x"),
]


def expected(rows):
    groups = {}
    for r in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or ""), []).append(r[0])
    out = []
    for text, ids in groups.items():
        ids = sorted(ids, key=lambda i: (i is None, i))
        sha = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, ids[0], len(ids), n == 0, sha) for n, i in enumerate(ids)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("hash_bits,block_chars", [(64, 4096), (64, 4), (2, 4), (1, 3)])
def test_groups_equal_brute_force(spark, hash_bits, block_chars):
    got = exact_groups(spark.createDataFrame(ROWS, SCHEMA), hash_bits=hash_bits,
                       block_chars=block_chars).drop("_text_key").collect()
    assert sorted(map(tuple, got), key=repr) == expected(ROWS)


def test_no_python_runs(spark):
    plan = exact_groups(spark.createDataFrame(ROWS, SCHEMA))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_table(spark):
    assert exact_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_rows_kept_have_their_columns_and_one_row_per_text(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    left = without(docs, exact_groups(docs))
    assert left.columns == docs.columns
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "") for r in left.collect()]
    assert sorted(texts) == sorted({re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in ROWS})
