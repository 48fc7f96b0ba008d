"""Packing documents into sequences of fixed length by shortest-pack-first over lengths.

Documents become token ids plus an end id. A document longer than a sequence fills whole
sequences first; what is left of each document is packed. The histogram of left-over lengths of
all documents is packed on the driver, in at most as many entries as a sequence has tokens:
lengths are placed longest first, always into the emptiest open packs, and packs filled alike are
kept as one pattern with a count. Patterns then meet documents by rank: the r-th piece of a length
goes into the r-th place for that length. Where lengths do not fit together, pieces are cut to
fill the packs.

Each task ranks its own documents while it encodes them, and the counts of the tasks before it are
added, so padding does not depend on how the table is partitioned.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incumbency.llm.token_ids import default_vocabulary, encode, large_batches
from incumbency.session import materialize
from incumbency.sources.tables import read_table

SEQUENCE = 1024
END_ID = 0
MOST_PADDING = 0.01


def pack_lengths(histogram: np.ndarray, size: int, least_cut: int | None = None) -> np.ndarray:
    """Places for ``histogram[n]`` pieces of each length n < ``size``.

    Rows of the result: length, first rank, count, start within the piece, length of the part,
    first sequence, offset. Rank r of the row goes into sequence ``first + r - first rank``.
    With ``least_cut``, a piece that fits nowhere is cut if a pack has at least that much room.
    """
    waiting = defaultdict(list)
    for n in np.flatnonzero(histogram):
        waiting[int(n)].append((int(n), 0, int(histogram[n]), 0))
    room = defaultdict(list)  # free tokens -> [(first sequence, how many packs)]
    places, sequences, top = [], 0, 0
    for n in range(size - 1, 0, -1):
        while waiting[n]:
            length, rank, count, start = waiting[n].pop()
            while count:
                while top and not room[top]:
                    top -= 1
                part = min(n, top) if top >= n or (least_cut and top >= least_cut) else 0
                if part:
                    first, packs = room[top].pop()
                    used, offset = min(packs, count), size - top
                    if packs > used:
                        room[top].append((first + used, packs - used))
                else:
                    part, first, used, offset = n, sequences, count, 0
                    if least_cut and size - n >= least_cut:  # the others fill up these packs
                        used = -(-count * n // size)
                    sequences += used
                places.append((length, rank, used, start, part, first, offset))
                left = size - offset - part
                if left:
                    room[left].append((first, used))
                    top = max(top, left)
                if part < n:
                    waiting[n - part].append((length, rank, used, start + part))
                rank, count = rank + used, count - used
    return np.array(places, np.int64).reshape(-1, 7)


def count_packs(places: np.ndarray) -> int:
    return int((places[:, 5] + places[:, 2]).max()) if len(places) else 0


def best_places(histogram: np.ndarray, size: int, tokens: int) -> np.ndarray:
    """Places for the left-over lengths of documents with so many ``tokens``, cut if need be."""
    places = pack_lengths(histogram, size)
    padding = count_packs(places) * size - int(histogram @ np.arange(size))
    if padding > MOST_PADDING * max(tokens, 1) + size:
        places = pack_lengths(histogram, size, least_cut=size // 32)
    return places


def ranks(rest: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Rank of each document among those of its left-over length, after the ``seen`` ones."""
    counts = np.bincount(rest, minlength=len(seen))
    out = np.empty(len(rest), np.int64)
    out[np.argsort(rest, kind="stable")] = np.arange(len(rest)) - np.repeat(
        np.cumsum(counts) - counts - seen, counts)
    return out


def pack(lengths: np.ndarray, size: int, places: np.ndarray | None = None,
         rank: np.ndarray | None = None, full_before: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """(document, start, length, sequence, offset) of each piece of documents of these lengths.

    For some documents out of many, ``places`` are those of all, ``rank`` is each document's
    rank among all of its left-over length, and ``full_before`` numbers its first full sequence.
    """
    whole, rest = lengths // size, lengths % size
    if places is None:
        histogram = np.bincount(rest, minlength=size)
        histogram[0] = 0
        places = best_places(histogram, size, int(lengths.sum()))
        rank, full_before = ranks(rest, np.zeros(size, np.int64)), np.cumsum(whole) - whole
    key = (rest << 40) + rank
    order = np.argsort(key)
    length, first_rank, count, start, part, first, offset = places.T
    low = np.searchsorted(key[order], (length << 40) + first_rank)
    met = np.searchsorted(key[order], (length << 40) + first_rank + count) - low
    doc = order[np.arange(met.sum()) + np.repeat(low - (np.cumsum(met) - met), met)]
    full = np.repeat(np.arange(len(lengths)), whole)
    nth = np.arange(len(full)) - np.repeat(np.cumsum(whole) - whole, whole)
    return (np.concatenate([full, doc]),
            np.concatenate([nth * size, whole[doc] * size + np.repeat(start, met)]),
            np.concatenate([np.full(len(full), size), np.repeat(part, met)]),
            np.concatenate([count_packs(places) + full_before[full] + nth,
                            np.repeat(first - first_rank, met) + rank[doc]]),
            np.concatenate([np.zeros(len(full), np.int64), np.repeat(offset, met)]))


def _binary(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Runs of ids, so many each, as little-endian unsigned 32-bit integers."""
    return pa.Array.from_buffers(pa.binary(), len(sizes), [
        None, pa.py_buffer(np.concatenate([[0], np.cumsum(sizes) * 4]).astype(np.int32)),
        pa.py_buffer(ids.astype("<u4"))])


def _encoded(vocabulary: str, size: int, end_id: int):
    names = ["id", "task", "rest", "task_rank", "full_before", "doc_tokens", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(size, np.int64)
        full = task << 33
        for table in large_batches(batches):
            ids, offsets = encode(table.column(1).combine_chunks(), vocabulary)
            named = table.column(0).combine_chunks()
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            sizes = np.diff(offsets)
            whole, rest = sizes // size, sizes % size
            rank, before = ranks(rest, seen), full + np.cumsum(whole) - whole
            seen, full = seen + np.bincount(rest, minlength=size), full + int(whole.sum())
            for i in range(0, len(sizes), 2000):
                at = slice(i, i + 2000)
                n = sizes[at]
                yield pa.RecordBatch.from_arrays(
                    [named.slice(i, 2000), pa.array(np.full(len(n), task)), pa.array(rest[at]),
                     pa.array(rank[at]), pa.array(before[at]), pa.array(n),
                     _binary(ids[offsets[i]:offsets[i] + n.sum()], n)], names)
    return run


def _placed(places: np.ndarray, size: int):
    names = ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 2000):
                rows = batch.slice(i, 2000)
                sizes, rank, before = (rows.column(k).to_numpy() for k in (1, 2, 3))
                ids = np.frombuffer(b"".join(rows.column(4).to_pylist()), "<u4")
                doc, start, length, sequence, offset = pack(sizes, size, places, rank, before)
                ends = np.cumsum(length)
                first = (np.cumsum(sizes) - sizes)[doc] + start
                place = np.arange(len(ids)) + np.repeat(first - (ends - length), length)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(doc)), pa.array(start), pa.array(length),
                     pa.array(sizes[doc]), pa.array(sequence), pa.array(offset),
                     _binary(ids[place], length)], names)
    return run


def packed_sequences(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                     size: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """The pieces of all documents: id, ``start`` in the document's ids, ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and ``tokens`` (the ids as
    little-endian unsigned 32-bit integers).

    Every id of every row, the end id included, is in exactly one piece; null and empty texts are
    the end id alone, repeated rows are packed as often as they come, an empty table gives an
    empty result. Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    # stored with the ranks: encoded again, a task could get other documents
    encoded = materialize(texts.mapInArrow(
        _encoded(vocabulary, size, end_id),
        "id long, task long, rest long, task_rank long, full_before long, doc_tokens long, ids binary"))
    histogram, tokens = np.zeros(size, np.int64), 0
    for rest, n, of_all in encoded.groupBy("rest").agg(F.count(F.lit(1)), F.sum("doc_tokens")).collect():
        histogram[rest], tokens = n, tokens + of_all
    histogram[0] = 0
    before = Window.partitionBy("rest").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = encoded.groupBy("task", "rest").count().select(
        "task", "rest", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    ranked = encoded.join(earlier, ["task", "rest"]).select(
        "id", "doc_tokens", (F.col("earlier") + F.col("task_rank")).alias("rank"), "full_before", "ids")
    return ranked.mapInArrow(
        _placed(best_places(histogram, size, tokens), size),
        "id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"
    ).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in the packed training sequences."""
    pieces = packed_sequences(read_table(spark, data_dir, "documents"),
                              default_vocabulary("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
