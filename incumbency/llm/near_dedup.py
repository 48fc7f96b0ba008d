"""Near duplicates by an inverted join over MinHash signature coordinates.

1. Each text becomes its set of word shingles, an identity of that set and a MinHash signature.
   Texts with equal sets are one class from here on.
2. Every class is posted under (coordinate, value) for the first coordinates of its signature.
   Two classes that agree on ``threshold`` of all coordinates must meet in one of the first
   ``coordinates - threshold + 1`` lists (the prefix), so the other coordinates need no lists.
   Inside a list, agreeing coordinates are counted and pairs below the threshold skipped.
   What leaves a list is a spanning forest of its matches, never all pairs.
3. Matches chain into families. Inside a family the full shingle sets are compared exactly, and
   the links that reach the wanted similarity are chained into components.

Lists above a size are cut into blocks, and each pair of blocks is a group of its own: no group
grows with the data, and no match between two blocks is lost. Families above a size are cut into
blocks, too, but their texts are long. They are compared inside their blocks first, then a few texts
of each component across blocks. Only texts outside a family's largest component must then still
meet all others; a link inside it would change nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incumbency.llm.rows import TEXT_KEY, text_key
from incumbency.llm.word_arrays import mixed, shingle_sets
from incumbency.operators.components import connected_components
from incumbency.session import materialize
from incumbency.sources.tables import read_table

LIST_BLOCK = 8192
FAMILY_BLOCK = 2048
FAMILY_BLOCK_SHINGLES = 2_000_000
LEADERS = 16  # texts of a component that stand for it while components of blocks are joined
#: Bits of the map of texts in families: at most 8 MB, whatever the size of the table.
MAP_BITS = 1 << 26
MAP_BUCKET = 1 << 15  # bits in one value of Spark's bitmap functions


def match_threshold(coordinates: int, percent: int, missed: float = 1e-5) -> int:
    """The most agreeing coordinates to ask for so that a pair of just the wanted similarity is
    missed with a chance of at most ``missed``."""
    p, below = percent / 100, 0.0
    for t in range(coordinates):
        below += comb(coordinates, t) * p**t * (1 - p)**(coordinates - t)
        if below > missed:
            return max(t, 1)
    return coordinates


def signatures(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """The smallest value of each of ``coordinates`` hash functions over each (non-empty) set."""
    every = np.concatenate(sets)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]]).astype(np.int64)
    seeds = mixed(np.arange(1, 2 * coordinates + 1, dtype=np.uint64))
    out = np.empty((len(sets), coordinates), np.uint64)
    for i in range(coordinates):
        out[:, i] = np.minimum.reduceat((every ^ seeds[2 * i]) * (seeds[2 * i + 1] | np.uint64(1)),
                                        starts)
    return out


def roots(n: int, a: np.ndarray, b: np.ndarray, labels: np.ndarray | None = None) -> np.ndarray:
    """Smallest reachable index for each of n points under the links a-b."""
    labels = np.arange(n) if labels is None else labels
    while True:
        low = np.minimum(labels[a], labels[b])
        new = labels.copy()
        for end in (a, b, labels[a], labels[b]):
            np.minimum.at(new, end, low)
        new = new[new]
        if np.array_equal(new, labels):
            return labels
        labels = new


def _sketch(width: int, coordinates: int, prefix: int):
    schema = pa.schema([("id", pa.int64()), (TEXT_KEY, pa.int64()), ("n_shingles", pa.int64()),
                        ("set_id", pa.binary()), ("heads", pa.list_(pa.int64())),
                        ("signature", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                sets = shingle_sets(part.column(2), width)
                full = [i for i, s in enumerate(sets) if len(s)]
                ids, heads, short = [None] * len(sets), [None] * len(sets), [None] * len(sets)
                if full:
                    sig = signatures([sets[i] for i in full], coordinates)
                    low = (sig >> np.uint64(20)).astype(np.uint8)
                    for k, i in enumerate(full):
                        ids[i] = hashlib.blake2b(sets[i].tobytes(), digest_size=16).digest()
                        heads[i] = sig[k, :prefix].view(np.int64)
                        short[i] = low[k].tobytes()
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(ids, pa.binary()), pa.array(heads, pa.list_(pa.int64())),
                     pa.array(short, pa.binary())], schema=schema)
    return run


def _agreeing(sig: np.ndarray, threshold: int, labels: np.ndarray) -> np.ndarray:
    """Labels of one list's classes after linking those that agree on enough coordinates."""
    n, tile = len(sig), 1024
    columns = np.ascontiguousarray(sig.T)
    for i in range(0, n, tile):
        for j in range(i, n, tile):
            same = np.zeros((min(tile, n - i), min(tile, n - j)), np.uint8)
            for c in columns:
                same += c[i:i + tile, None] == c[None, j:j + tile]
            a, b = np.nonzero(same >= threshold)
            a, b = a + i, b + j
            new = labels[a] != labels[b]
            if new.any():
                labels = roots(n, a[new], b[new], labels)
    return labels


def _matches(coordinates: int, threshold: int):
    """Spanning matches of each list of classes {set_id, signature}."""
    schema = pa.schema([("a", pa.binary()), ("b", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            sizes = np.asarray(lists.value_lengths())
            members = lists.flatten()
            ids = members.field("set_id")
            sig = np.frombuffer(b"".join(members.field("signature").to_pylist()),
                                np.uint8).reshape(-1, coordinates)
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
            a, b = [], []
            for n in np.unique(sizes[sizes <= 16]):  # short lists of one length go together
                at = starts[sizes == n]
                for i in range(n):
                    for j in range(i + 1, n):
                        close = (sig[at + i] == sig[at + j]).sum(1) >= threshold
                        a.append(at[close] + i)
                        b.append(at[close] + j)
            for k in np.flatnonzero(sizes > 16):
                s, n = starts[k], sizes[k]
                labels = _agreeing(sig[s:s + n], threshold, np.arange(n))
                moved = np.flatnonzero(labels != np.arange(n))
                a.append(moved + s)
                b.append(labels[moved] + s)
            a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (a, b))
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(a)), ids.take(pa.array(b))],
                                             schema=schema)
    return run


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs, from 0/1 matrices over slices of the shingles."""
    n = len(sets)
    every, which = np.concatenate(sets), np.repeat(np.arange(n), [len(s) for s in sets])
    _, column, count = np.unique(every, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    number = np.cumsum(count > 1) - 1
    column, which = number[column[shared]], which[shared]
    order = np.argsort(column, kind="stable")
    column, which = column[order], which[order]
    out, step = np.zeros((n, n), np.float32), max(256, 8_000_000 // n)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        s, e = np.searchsorted(column, [at, at + step])
        here = np.zeros((n, min(step, int(column[-1]) + 1 - at)), np.float32)
        here[which[s:e], column[s:e] - at] = 1
        out += here @ here.T
    out[np.arange(n), np.arange(n)] = [len(s) for s in sets]
    return out.astype(np.int64)


def _links(width: int, percent: int):
    """Spanning links of one group of texts, confirmed on their full shingle sets."""
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("set_id").combine_chunks()
        sets = shingle_sets(table.column("text").combine_chunks(), width)
        sizes = np.array([len(s) for s in sets])
        both = overlaps(sets)
        linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
        a, b = np.nonzero(np.triu(linked, 1))
        labels = roots(len(sets), a, b)
        moved = np.flatnonzero(labels != np.arange(len(sets)))
        return pa.table({"a": ids.take(pa.array(moved)), "b": ids.take(pa.array(labels[moved]))})
    return run


def _blocked(rows: DataFrame, blocks: Column, key: str) -> DataFrame:
    """``rows`` with ``lo`` and ``hi``: each row once for each pair of blocks its own is in."""
    own = F.pmod(F.xxhash64(key), blocks)
    other = rows.withColumn("_own", own).withColumn("_other", F.explode(
        F.sequence(F.lit(0).cast("bigint"), blocks.cast("bigint") - 1)))
    return other.withColumns({"lo": F.least("_own", "_other"), "hi": F.greatest("_own", "_other")})


def _probably_in(texts: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """``texts`` without most rows whose ``key`` no member has.

    Members set one bit each in a map of a fixed size, which every task gets. So only texts that may
    be wanted are shuffled, at any size of the table.
    """
    def placed(df: DataFrame) -> DataFrame:
        bit = F.pmod(F.col(key), F.lit(MAP_BITS))
        return df.withColumn("_bucket", F.floor(bit / MAP_BUCKET)).withColumn("_bit", bit % MAP_BUCKET)

    bits = placed(members.select(key)).groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_map"))
    byte = F.conv(F.hex(F.substring(F.col("_map"), (F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10)
    is_set = byte.cast("int").bitwiseAND(F.pow(F.lit(2), F.col("_bit") % 8).cast("int")) != 0
    return placed(texts).join(F.broadcast(bits), "_bucket").filter(is_set).drop("_bucket", "_bit", "_map")


def _joined_blocks(texts: DataFrame, inside: DataFrame, confirm) -> DataFrame:
    """Links (a, b) that join the blocks of large families.

    ``texts`` (family, block, blocks, set_id, text) hold families of several blocks, ``inside`` the
    links found within blocks.
    """
    def components(links: DataFrame) -> DataFrame:
        found = connected_components(links).withColumnRenamed("node", "set_id")
        return materialize(texts.drop("text").join(found, "set_id", "left").withColumn(
            "component", F.coalesce("component", "set_id")))

    def chosen(rows: DataFrame) -> DataFrame:
        return texts.join(rows.select("set_id"), "set_id", "left_semi")

    turn = Window.partitionBy("family", "block", "component").orderBy("set_id")
    leaders = components(inside).withColumn("n", F.row_number().over(turn)).filter(F.col("n") <= LEADERS)
    parts = leaders.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / FAMILY_BLOCK).alias("parts"))
    group = ["family", "lo", "hi"]
    between = _blocked(chosen(leaders).join(parts, "family"), F.col("parts"), "set_id")
    between = materialize(between.select(*group, "set_id", "text").groupBy(*group).applyInArrow(
        confirm, "a binary, b binary"))

    known = components(inside.unionByName(between))
    sizes = known.groupBy("family", "component").count()
    main = sizes.groupBy("family").agg(F.max_by("component", F.struct("count", "component")).alias("component"))
    rest = chosen(known.join(main, ["family", "component"], "left_anti"))
    # a text outside the main component meets each block, as part of a group of such texts
    parts = rest.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / FAMILY_BLOCK).alias("parts"))
    every_block = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    every_part = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))
    left = rest.join(parts, "family").withColumn("part", F.pmod(F.xxhash64("set_id"), "parts")).withColumn(
        "block", every_block)
    right = texts.join(parts, "family").withColumn("part", every_part)
    group = ["family", "block", "part"]
    last = left.select(*group, "set_id", "text").unionByName(right.select(*group, "set_id", "text"))
    return between.unionByName(last.groupBy(*group).applyInArrow(confirm, "a binary, b binary"))


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                percent: int = 85, coordinates: int = 20, one_each: bool = False) -> DataFrame:
    """One row per row of ``docs``: id, ``n_shingles``, ``component_id``, ``kept`` and the row's
    ``_text_key``.

    Texts are linked when their sets of ``width``-word shingles (A-Z lower-cased) have a
    similarity of ``percent`` / 100 or more. Null texts and texts without words have no shingles
    and no links; with fewer than ``width`` words the whole sequence is one shingle.
    ``component_id`` is the smallest id reachable by links. An empty table gives an empty
    result. Other columns of ``docs`` are not read.

    ``kept`` marks the rows whose id is ``component_id``, and rows without an id. Where ids are
    missing or repeated, that can be several rows of a component; with ``one_each`` it is the
    first row of each by id (null ids last) and text key, and every row without shingles.
    """
    threshold = match_threshold(coordinates, percent)
    prefix = coordinates - threshold + 1
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), text_key(text_col).alias(TEXT_KEY),
                        F.col(text_col).alias("text"))
    sketches = materialize(texts.mapInArrow(
        _sketch(width, coordinates, prefix),
        f"id long, {TEXT_KEY} long, n_shingles long, set_id binary, heads array<long>, signature binary"))
    classes = materialize(sketches.filter("n_shingles > 0").groupBy("set_id").agg(
        F.min_by(F.struct("id", TEXT_KEY), F.struct("id", TEXT_KEY)).alias("doc"),
        F.min("id").alias("least_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("heads").alias("heads"), F.first("signature").alias("signature")))

    posts = classes.select("set_id", "signature", F.posexplode("heads").alias("coordinate", "value"))
    lists = ["coordinate", "value"]
    lengths = posts.groupBy(*lists).count().filter("count > 1")
    hot = F.ceil(F.col("count") / LIST_BLOCK)
    blocked = _blocked(posts.join(lengths, lists), hot, "set_id")
    groups = blocked.groupBy(*lists, "lo", "hi").agg(
        F.collect_list(F.struct("set_id", "signature")).alias("members")).select("members")
    matches = groups.mapInArrow(_matches(coordinates, threshold), "a binary, b binary").distinct()
    families = materialize(connected_components(matches))

    members = families.join(classes, F.col("node") == F.col("set_id")).select(
        "set_id", F.col("component").alias("family"), "doc.*", "n_shingles").withColumnRenamed(
        "id", "doc")
    sizes = families.join(classes, F.col("node") == F.col("set_id")).groupBy(
        F.col("component").alias("family")).agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / FAMILY_BLOCK,
                          F.sum("n_shingles") / FAMILY_BLOCK_SHINGLES)).alias("blocks"))
    members = materialize(members.join(sizes, "family")).withColumnRenamed(TEXT_KEY, "doc_key")
    asked = _probably_in(texts, members.withColumnRenamed("doc_key", TEXT_KEY), TEXT_KEY)
    found = asked.join(members, asked["id"].eqNullSafe(members["doc"])
                       & (asked[TEXT_KEY] == members["doc_key"])).select(
        "family", F.pmod(F.xxhash64("set_id"), "blocks").alias("block"), "blocks", "set_id", "text")
    confirm = _links(width, percent)
    links = materialize(found.select("family", "block", "set_id", "text").groupBy("family", "block").applyInArrow(
        confirm, "a binary, b binary"))
    if not members.filter("blocks > 1").isEmpty():
        links = links.unionByName(_joined_blocks(materialize(found.filter("blocks > 1")), links, confirm))
    linked = connected_components(links)

    top = materialize(linked.join(classes.select("set_id", "least_id"),
                                  F.col("node") == F.col("set_id"), "right").select(
        "set_id", F.coalesce("component", "set_id").alias("component"), "least_id"))
    least = top.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = top.join(least, "component").select(F.col("set_id").alias("own"), "component",
                                                "component_id")
    component = F.coalesce("component_id", "id")
    kept = F.coalesce(component == F.col("id"), F.lit(True))
    rows = sketches.join(named, F.col("set_id") == F.col("own"), "left")
    if one_each:
        # row numbers are stored: planned twice, rows could get other numbers
        rows = materialize(rows.select("id", TEXT_KEY, "n_shingles", "component", "component_id",
                                       F.monotonically_increasing_id().alias("row")))
        order = F.struct(F.col("id").isNull().alias("no_id"), "id", TEXT_KEY, "row")
        firsts = rows.filter("component IS NOT NULL").groupBy("component").agg(
            F.min(order).alias("first")).select(F.col("first.row").alias("first_row"))
        rows = rows.join(firsts, F.col("row") == F.col("first_row"), "left")
        kept = F.col("component").isNull() | F.col("first_row").isNotNull()
    return rows.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                       kept.alias("kept"), TEXT_KEY)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the documents nearly repeat others, grouped, and the one that stays per group."""
    return near_groups(read_table(spark, data_dir, "documents")).drop(TEXT_KEY)
