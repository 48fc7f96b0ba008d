import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from incumbency.llm.packing import pack, packed_sequences
from incumbency.llm.token_ids import default_vocabulary, encode

SCHEMA = "doc_id long, text string, tokens int, id string"
# made-up texts around the places where texts are cut into pieces
TEXTS = ["a b", "a  b", "a   b", " a", "a ", "a \n b", "a\n  b", "a.\nb", "a.\n\nb", "a\nb", "it's", "it'\ns",
         "É é ́a", "\x1c a \x1d b", "\x85 a \x85b", "　 b", "日本 語 x", "٣ 3 33", "​ a​ b",
         "<|endoftext|> a", "", None, "word, " * 5000, "x" * 3000, "ab.́c x,y;z\n\nA", "İ ſ Σ ΑΣ a"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_tokenizer(name):
    import pyarrow as pa
    path = default_vocabulary(name)
    tokenizer = Tokenizer.from_file(path)
    ids, offsets = encode(pa.array(TEXTS), path)
    for i, text in enumerate(TEXTS):
        assert ids[offsets[i]:offsets[i + 1]].tolist() == tokenizer.encode(
            text or "", add_special_tokens=False).ids, text


@pytest.mark.parametrize("lengths", [[1], [700] * 500, [1024, 1, 1, 2048, 5000], [513] * 40 + [512],
                                     list(range(1, 3000)), [600, 500, 400, 300] * 30])
def test_every_token_is_in_one_place_with_little_padding(lengths):
    lengths = np.array(lengths)
    doc, start, length, sequence, offset = pack(lengths, 1024)
    seen = np.concatenate([np.arange(s, s + n) + d * 10**6 for d, s, n in zip(doc, start, length)])
    assert sorted(seen) == sorted(np.concatenate([np.arange(n) + d * 10**6 for d, n in enumerate(lengths)]))
    ends = {}
    for s, o, n in sorted(zip(sequence, offset, length)):
        assert ends.get(s, 0) == o
        ends[s] = o + n
    assert max(ends.values()) <= 1024
    assert len(ends) * 1024 - lengths.sum() <= 0.02 * lengths.sum() + 1024


def test_round_trip(spark):
    path = default_vocabulary("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = [(i, t, 1, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", 1, "x")]
    pieces = packed_sequences(spark.createDataFrame(rows, SCHEMA).repartition(3), path).collect()
    docs = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id is None, p.doc_id, p.start)):
        ids = np.frombuffer(p.tokens, "<u4").tolist()
        assert len(ids) == p.length and p.start == len(docs.get(p.doc_id, []))
        docs[p.doc_id] = docs.get(p.doc_id, []) + ids
    assert docs == {r[0]: tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [0] for r in rows}


def test_padding_does_not_grow_with_partitions(spark):
    rows = [(i, "a b c " * (i % 90), 1, "x") for i in range(600)]  # made-up texts
    pieces = packed_sequences(spark.createDataFrame(rows, SCHEMA).repartition(60),
                              default_vocabulary("byte_bpe_50k.json")).collect()
    ends, tokens = {}, sum(p.length for p in pieces)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert ends.get(p.sequence_id, 0) == p.offset
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 1024
    assert len(ends) * 1024 - tokens <= 0.02 * tokens + 1024


def test_empty_table(spark):
    assert packed_sequences(spark.createDataFrame([], SCHEMA),
                            default_vocabulary("byte_bpe_50k.json")).collect() == []
