"""Token ids on disk, coded with a static range asymmetric numeral system.

A file is a row of segments. A segment holds the frequency table that its blocks share, the ids
and lengths of its documents, and blocks of 32 interleaved coder states. Each block can be decoded
alone: the segment lists where its words begin and the states to start from (the checkpoint), and
a checksum of its ids. All blocks of a segment are coded and decoded in step, as arrays.

Segment: a JSON header with the sizes of its parts, then the parts, each an array of little-endian
integers: symbols, frequencies, doc_ids, doc_tokens, words_before, checksums, states, words.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incumbency.llm.files import create, new_folder, read_range
from incumbency.llm.token_ids import default_vocabulary, encode, large_batches
from incumbency.session import materialize
from incumbency.sources.tables import read_table

LANES, STEPS = 32, 512
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
PARTS = {"symbols": "<u4", "frequencies": "<u4", "doc_ids": "<i8", "doc_tokens": "<i8",
         "words_before": "<i8", "checksums": "<u4", "states": "<u8", "words": "<u4"}
PACKED = ("symbols", "frequencies", "doc_ids", "doc_tokens")  # small tables, deflated


def frequencies(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Frequencies of at least 1 that add up to 2^bits, and bits."""
    bits = min(max(12, int(len(counts)).bit_length() + 4), 28)
    spare = (1 << bits) - len(counts)
    out = 1 + (counts.astype(np.float64) / counts.sum() * spare).astype(np.int64)
    out[np.argmax(out)] += (1 << bits) - out.sum()
    return out.astype(np.uint64), bits


def _checksums(ids: np.ndarray) -> np.ndarray:
    return np.array([zlib.crc32(ids[i:i + LANES * STEPS].tobytes())
                     for i in range(0, len(ids), LANES * STEPS)], "<u4")


def code(ids: np.ndarray) -> dict[str, np.ndarray]:
    """Frequency table and coded blocks of an array of ids (uint32)."""
    ids = ids.astype("<u4")
    counts = np.bincount(ids) if len(ids) and ids.max() < 1 << 22 else None
    if counts is None:
        symbols, number, counts = np.unique(ids, return_inverse=True, return_counts=True)
    else:
        symbols = np.flatnonzero(counts)
        number = (np.cumsum(counts > 0) - 1)[ids]
        counts = counts[symbols]
    freq, bits = frequencies(counts)
    below = np.cumsum(freq) - freq
    blocks = -(-len(ids) // (LANES * STEPS))
    padded = np.full(blocks * LANES * STEPS, int(np.argmax(freq)), np.int64)
    padded[:len(ids)] = number
    steps = padded.reshape(blocks, STEPS, LANES).transpose(1, 0, 2)
    x = np.full((blocks, LANES), LOW, np.uint64)
    bits = np.uint64(bits)
    words, owner = [], []
    for t in range(STEPS - 1, -1, -1):  # backwards: a decoder gets the ids in order
        f = freq[steps[t]]
        full = x >= f << (np.uint64(63) - bits)
        words.append(x[full].astype(np.uint32))
        owner.append(np.nonzero(full)[0].astype(np.uint32))
        x = np.where(full, x >> WORD, x)
        q = x // f
        x = (q << bits) + (x - q * f) + below[steps[t]]
    words, owner = np.concatenate(words[::-1]), np.concatenate(owner[::-1])
    order = np.argsort(owner, kind="stable")
    return {"symbols": symbols, "frequencies": freq, "checksums": _checksums(ids), "states": x,
            "words": words[order], "words_before": np.searchsorted(owner[order], np.arange(blocks))}


def decode(parts: dict[str, np.ndarray], tokens: int) -> np.ndarray:
    """The ids of all blocks. Raises ValueError where a block does not match its checksum."""
    freq = parts["frequencies"].astype(np.uint64)
    total = int(freq.sum())
    bits, mask = np.uint64(total.bit_length() - 1), np.uint64(total - 1)
    below = np.cumsum(freq) - freq
    slots = np.repeat(np.arange(len(freq), dtype=np.uint32), freq.astype(np.int64))
    x = parts["states"].reshape(-1, LANES).astype(np.uint64)
    at = parts["words_before"].astype(np.int64)
    words = np.append(parts["words"], np.uint32(0))
    out = np.empty((STEPS, len(x), LANES), np.uint32)
    for t in range(STEPS):
        slot = x & mask
        s = slots[slot]
        out[t] = s
        x = freq[s] * (x >> bits) + slot - below[s]
        low = x < LOW
        upto = np.cumsum(low, axis=1)
        x[low] = (x[low] << WORD) | words[np.minimum(at[:, None] + upto, len(words))[low] - 1]
        at = at + upto[:, -1]
    ids = parts["symbols"].astype("<u4")[out.transpose(1, 0, 2).reshape(-1)[:tokens]]
    if not np.array_equal(_checksums(ids), parts["checksums"]):
        raise ValueError("a block of token ids does not match its checksum")
    return ids


def segment_bytes(doc_ids: np.ndarray, doc_tokens: np.ndarray, ids: np.ndarray) -> bytes:
    parts = code(ids) | {"doc_ids": doc_ids, "doc_tokens": doc_tokens}
    body = {}
    for name, kind in PARTS.items():
        raw = parts[name].astype(kind).tobytes()
        body[name] = zlib.compress(raw, 1) if name in PACKED else raw
    head = json.dumps({"tokens": len(ids), "sizes": {k: len(v) for k, v in body.items()}}).encode()
    return struct.pack("<I", len(head)) + head + b"".join(body.values())


def read_segment(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document ids, their numbers of tokens, all token ids) of a segment."""
    (n,) = struct.unpack_from("<I", raw)
    head, at, parts = json.loads(raw[4:4 + n]), 4 + n, {}
    for name, size in head["sizes"].items():
        piece = raw[at:at + size]
        parts[name] = np.frombuffer(zlib.decompress(piece) if name in PACKED else piece, PARTS[name])
        at += size
    return parts["doc_ids"], parts["doc_tokens"], decode(parts, head["tokens"])


NO_ID = -(1 << 63)


def _write(folder: str, vocabulary: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file, at, rows = None, None, 0, []
        for table in large_batches(batches):
            ids, offsets = encode(table.column(1).combine_chunks(), vocabulary)
            ids = np.insert(ids, offsets[1:], end_id)
            raw = segment_bytes(table.column(0).fill_null(NO_ID).to_numpy(),
                                np.diff(offsets) + 1, ids)
            if file is None:
                path, file = create(folder, ".tokens")
            file.write(raw)
            rows.append((path, at, len(raw), len(ids)))
            at += len(raw)
        if file is not None:
            file.close()
            columns = [pa.array(c) for c in zip(*rows)]
            part = pa.array([TaskContext.get().partitionId()] * len(rows), pa.int64())
            yield pa.RecordBatch.from_arrays([part, *columns], ["part", "path", "at", "size", "tokens"])
    return run


def write_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = 1) -> DataFrame:
    """Write the token ids of all documents, in ascending id order, and return the segments:
    ``path``, ``at``, ``size``, ``tokens`` and ``start``, the ids in all segments before it.

    A null text is the end id alone; null document ids come first; rows that repeat an id are
    ordered by text. An empty table gives no segments. Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id", "text")
    segments = materialize(ordered.mapInArrow(
        _write(new_folder(docs.sparkSession, "tokens"), vocabulary, end_id),
        "part long, path string, at long, size long, tokens long"))
    # one row per file, then segments within their file
    files = segments.groupBy("part").agg(F.sum("tokens").alias("all")).select(
        "part", (F.sum("all").over(Window.orderBy("part")) - F.col("all")).alias("before"))
    inside = F.sum("tokens").over(Window.partitionBy("part").orderBy("at")) - F.col("tokens")
    return segments.join(files, "part").select(
        "path", "at", "size", "tokens", (F.col("before") + inside).alias("start"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            doc_ids, sizes, ids = read_segment(read_range(row["path"], row["at"], row["size"]))
            ends = np.cumsum(sizes)
            for i in range(0, len(sizes), 2000):
                first, end = ends[i:i + 2000] - sizes[i:i + 2000], ends[i:i + 2000]
                tokens = pa.Array.from_buffers(pa.binary(), len(end), [
                    None, pa.py_buffer((np.append(first[:1], end) - first[0]).astype(np.int32) * 4),
                    pa.py_buffer(ids[first[0]:end[-1]])])
                own = doc_ids[i:i + 2000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own, mask=own == NO_ID), pa.array(first + row["start"]),
                     pa.array(sizes[i:i + 2000]), tokens], ["id", "start", "n_tokens", "tokens"])


def read_tokens(segments: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents of the segments: id, ``start``, ``n_tokens`` and ``tokens`` (the ids as
    little-endian unsigned 32-bit integers). Segments are decoded in parallel."""
    spread = segments.repartition(max(1, min(segments.count(), 100_000)))
    return spread.mapInArrow(_read, "id long, start long, n_tokens long, tokens binary"
                             ).withColumnRenamed("id", id_col)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in the token store and a checksum of its ids, as read back."""
    segments = write_tokens(read_table(spark, data_dir, "documents"), default_vocabulary("word_bpe_49k.json"))
    return read_tokens(segments).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
