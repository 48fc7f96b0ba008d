import base64
import gzip
import hashlib
import io

import pytest

from incumbency.llm.warc import members, parse, read_archives, record_bytes, write_archives

SCHEMA = "page_id long, url string, html string, path string, key int"


def sha(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_pages_round_trip(spark):
    rows = [(5, "http://a/ü", "<p>é</p>", "x", 1), (3, None, "<p>é</p>", "x", 1), (9, "b", None, "x", 1),
            (8, "c", "", "x", 1), (4, "d\r\ne", "one\r\n\r\nWARC/1.1", "x", 1), (6, "e", "z" * 3_000_000, "x", 1),
            (2, "f", "same", "x", 1), (2, "f", "same", "x", 1), (2, "g", "same", "x", 1),
            (None, "h", "same", "x", 1)]
    got = read_archives(write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3))).collect()
    assert len(got) == len(rows)
    by_text = {}
    for r in rows:
        by_text.setdefault(sha(r[2]), []).append(r)
    for key, same in by_text.items():
        back = [g for g in got if g.payload_digest == key]
        first = min(r[0] for r in same if r[0] is not None)
        assert sorted(str(g.page_id) for g in back) == sorted(str(r[0]) for r in same)
        response, = [g for g in back if g.record_type == "response"]
        assert response.page_id == first and response.payload == (same[0][2] or "").encode()
        assert {(g.refers_to, g.payload) for g in back if g is not response} <= {(first, None)}
        assert {g.payload_bytes for g in back} == {len((same[0][2] or "").encode())}


def test_small_payloads_can_all_be_responses(spark):
    rows = [(1, "a", "same", "x", 1), (2, "b", "same", "x", 1)]
    got = read_archives(write_archives(spark.createDataFrame(rows, SCHEMA), least_bytes=5)).collect()
    assert [g.record_type for g in got] == ["response"] * 2


def test_reader_is_incremental_and_checks_records():
    raw = b"".join(record_bytes(i, "u", b"page %d" % i, None, False, "2026-12-18T00:00:00Z") for i in range(5))
    assert gzip.decompress(raw).count(b"WARC/1.1\r\n") == 5
    assert all(parse(m)[0]["warc-date"] == "2026-12-18T00:00:00Z" for m in members(io.BytesIO(raw)))
    assert [parse(m)[1][-6:] for m in members(io.BytesIO(raw), chunk=7)] == [b"page %d" % i for i in range(5)]
    with pytest.raises(ValueError):
        list(members(io.BytesIO(raw[:-5])))
    record = next(members(io.BytesIO(raw)))
    with pytest.raises(ValueError):
        parse(record.replace(b"page 0", b"page 1"))


def test_empty_table(spark):
    assert read_archives(write_archives(spark.createDataFrame([], SCHEMA))).collect() == []
