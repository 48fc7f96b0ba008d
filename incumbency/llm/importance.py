"""Quality selection by importance resampling with hashed n-gram models.

Two generative models over hashed words and word pairs are counted: one of labelled good texts,
one of all texts. A document's log importance weight is the mean log ratio of the two over its
n-grams. Documents are then sampled without replacement by Gumbel top-k: a Gumbel number is added
to each scaled weight and the k largest stay. k is the number of documents whose weight is above
a cut learned from labelled documents, so junk goes and the noise only decides close cases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incumbency.llm.prefix_cut import prefix_cut
from incumbency.llm.rows import TEXT_KEY, text_key
from incumbency.llm.word_arrays import MIX, lowered, mixed, text_bytes, word_bounds, word_hashes
from incumbency.session import materialize
from incumbency.sources.tables import read_table

BUCKET_BITS = 16
# labelled documents to learn from, the first by a hash of the id; the rest of them add nothing
MOST_LABELLED = 100_000
# how much worse it is to drop a good document than to keep a bad one
GOOD_LOST = 5.0
SHARPNESS = 200.0


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, bucket) of each word and each pair of adjacent words of the texts.

    All words that follow themselves share one bucket, so that repetition is seen as such.
    """
    data, offsets = text_bytes(texts)
    data = lowered(data)
    starts, ends, words = word_bounds(data, offsets)
    h = word_hashes(data, starts, ends)
    text = np.repeat(np.arange(len(texts)), np.diff(words))
    near = np.flatnonzero(text[:-1] == text[1:])
    pairs = mixed(h[near] * MIX + h[near + 1])
    pairs[h[near] == h[near + 1]] = MIX
    shift = np.uint64(64 - BUCKET_BITS)
    return (np.concatenate([text, text[near]]),
            (np.concatenate([h, pairs]) >> shift).astype(np.int64))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of one task: over all its texts, and over its good ones."""
    every, good = np.zeros(1 << BUCKET_BITS, np.int64), np.zeros(1 << BUCKET_BITS, np.int64)
    for batch in batches:
        for at in range(0, len(batch), 2000):
            part = batch.slice(at, 2000)
            text, bucket = ngram_buckets(part.column(0))
            every += np.bincount(bucket, minlength=len(every))
            chosen = np.asarray(part.column(1))[text]
            good += np.bincount(bucket[chosen], minlength=len(good))
    seen = np.flatnonzero(every)
    yield pa.RecordBatch.from_pydict({"bucket": seen, "n": every[seen], "good": good[seen]})


def _score(ratios: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.slice(at, 2000)
                text, bucket = ngram_buckets(part.column(2))
                n = np.bincount(text, minlength=len(part))
                total = np.bincount(text, ratios[bucket], len(part))
                weight = pa.array(total / np.maximum(n, 1), mask=n == 0)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), weight],
                                                 ["id", TEXT_KEY, "log_weight"])
    return run


def best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The weight that parts labelled good from bad at the least cost; -inf without bad ones."""
    order = np.argsort(weights)
    weights, good = weights[order], good[order]
    lost = np.concatenate([[0], np.cumsum(good)]) * GOOD_LOST
    kept = (~good).sum() - np.concatenate([[0], np.cumsum(~good)])
    at = int(np.argmin(lost + kept))
    return -np.inf if at == 0 else float(weights[at - 1] + (weights[min(at, len(weights) - 1)]
                                                            - weights[at - 1]) / 2)


def importance_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text", seed: int = 8) -> DataFrame:
    """One row per row of ``docs``: id, ``log_weight``, ``kept`` and the row's ``_text_key``.

    ``labels`` has the id, ``quality`` (1 good, 0 bad) and ``toxic`` (1 never counts as good);
    up to ``MOST_LABELLED`` of them are used. Texts without words have no weight and are not
    kept; null ids are allowed. Without labelled documents, or without bad ones among them,
    every text with words is kept. An empty table gives an empty result.
    """
    chosen = (labels.filter(F.col(id_col).isNotNull() & F.col("quality").isNotNull())
              .groupBy(F.col(id_col).alias("label_id"))
              .agg((F.min("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
              .orderBy(F.xxhash64("label_id"), "label_id").limit(MOST_LABELLED))
    chosen = F.broadcast(materialize(chosen))  # at most MOST_LABELLED short rows
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), text_key(text_col).alias(TEXT_KEY),
                        F.col(text_col).alias("text"))
    target = F.coalesce(F.col("good") & ~F.coalesce("toxic", F.lit(False)), F.lit(False))
    counts = (texts.join(chosen, F.col("id") == F.col("label_id"), "left")
              .select("text", target.alias("target"))
              .mapInArrow(_count, "bucket long, n long, good long")
              .groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).toPandas())
    every, good = np.ones(1 << BUCKET_BITS), np.ones(1 << BUCKET_BITS)
    every[counts["bucket"]] += counts["n"]
    good[counts["bucket"]] += counts["good"]
    ratios = np.log(good / good.sum()) - np.log(every / every.sum())

    scores = materialize(texts.mapInArrow(_score(ratios), f"id long, {TEXT_KEY} long, log_weight double"))
    known = scores.join(chosen, F.col("id") == F.col("label_id")).filter(
        "log_weight is not null").select("log_weight", "good").limit(2 * MOST_LABELLED).toPandas()
    cut = best_cut(known["log_weight"].to_numpy(float), known["good"].to_numpy(bool))

    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id", TEXT_KEY), 11) + 0.5) / float(2**53)
    ranked = scores.withColumn("key", -(F.col("log_weight") * SHARPNESS - F.log(-F.log(uniform))))
    wanted = scores.filter(F.col("log_weight") >= cut).agg(
        F.lit(0).alias("group"), F.count(F.lit(1)).cast("double").alias("budget"))
    last = prefix_cut(ranked.filter("key is not null").select(
        F.lit(0).alias("group"), "key", F.lit(1.0).alias("amount")), wanted).first()
    bound = last["cut"] if last is not None and last["cut"] is not None else float("-inf")
    return ranked.select(F.col("id").alias(id_col), "log_weight",
                         F.coalesce(F.col("key") <= bound, F.lit(False)).alias("kept"), TEXT_KEY)


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents with their importance weight and whether the quality sample keeps them."""
    return importance_sample(read_table(spark, data_dir, "documents"),
                             read_table(spark, data_dir, "labels")).drop(TEXT_KEY)
