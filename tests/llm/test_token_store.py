import numpy as np
import pytest
from tokenizers import Tokenizer

from incumbency.llm.token_ids import default_vocabulary
from incumbency.llm.token_store import read_segment, read_tokens, segment_bytes, write_tokens

SCHEMA = "doc_id long, text string, start int, tokens string"


@pytest.mark.parametrize("ids", [[7], [1] * 50_000, list(range(40_000)), [2**32 - 1, 0, 5] * 9,
                                 np.random.default_rng(0).geometric(0.01, 100_000).tolist()])
def test_segments_round_trip(ids):
    ids = np.array(ids, np.uint32)
    docs, sizes, back = read_segment(segment_bytes(np.array([3]), np.array([len(ids)]), ids))
    assert docs.tolist() == [3] and sizes.tolist() == [len(ids)] and np.array_equal(back, ids)


def test_size_is_near_the_entropy_and_damage_is_found():
    ids = np.random.default_rng(0).geometric(0.02, 500_000).astype(np.uint32)
    p = np.bincount(ids)[np.unique(ids)] / len(ids)
    raw = segment_bytes(np.array([3]), np.array([len(ids)]), ids)
    assert len(raw) < 1.03 * len(ids) * -(p * np.log2(p)).sum() / 8 + 2000
    with pytest.raises(ValueError):
        read_segment(raw[:-50_000] + bytes([raw[-50_000] ^ 1]) + raw[-49_999:])


def test_documents_round_trip_in_id_order(spark):
    path = default_vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = [((i * 37) % 101, "some words " * (i % 9), 1, "x") for i in range(101)] + [
        (None, None, 1, "x"), (7, "again", 1, "x"), (7, "again", 1, "x"), (500, "long " * 40_000, 1, "x"),
        # made-up texts with control strings of the vocabulary, also cut short and run together
        (501, "a<|endoftext|>b <|startoftext|> c<|endoftext|><|endoftext|>\n<|endoftext|", 1, "x"),
        (502, "<|endof\ntext|> x<|end<|endoftext|>oftext|>", 1, "x")]
    got = read_tokens(write_tokens(spark.createDataFrame(rows, SCHEMA).repartition(5), path)).collect()
    want, start = [], 0
    for i, text in sorted(((r[0], r[1] or "") for r in rows), key=lambda r: (r[0] is not None, r)):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [1]
        want.append((i, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert read_tokens(write_tokens(docs, default_vocabulary("word_bpe_49k.json"))).collect() == []
