"""Quality selection by importance resampling against hashed n-gram models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.thresholds import thresholds
from meterflow.llm.words import mix, runs, slice_texts, split_words
from meterflow.session import settle

#: Words and pairs of words are hashed to so many buckets.
BUCKETS = 10_000


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, and the text each belongs to."""
    words = split_words(texts)
    hashes, owner, pairs = words.hashes(), words.owner(), runs(words.first, 2)
    both = np.concatenate([hashes, mix(hashes[pairs] * np.uint64(3) + hashes[pairs + 1])])
    return (both % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([owner, owner[pairs]])


def _log_frequencies(docs: DataFrame) -> np.ndarray:
    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slice_texts(batch.column("text")):
                total += np.bincount(_buckets(part)[0], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    counts = np.ones(BUCKETS)
    for bucket, n in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] += n
    return np.log(counts / counts.sum())


def resample(docs: DataFrame, good: DataFrame, keep: float = 0.85, key: str = "doc_id", sample: int = 20_000, seed: int = 0) -> DataFrame:
    """Add ``log_weight`` to each document and whether it is ``selected``, the ``keep`` share of all.

    ``good`` holds the ``key`` of documents to resemble; about ``sample`` of them, drawn by hash, are used.
    One model has the n-gram frequencies of those, the other of all documents. A document's weight is the
    ratio of its likelihoods under the two. Sampling without replacement in proportion to the weights takes
    the largest sums of log weight and Gumbel noise; the noise comes from a hash, so reruns agree.

    Null, empty and blank texts have log weight 0. Rows with equal ``key`` and text are selected or left
    together. If ``good`` names no document, all weights are alike up to the text's length. Input columns
    with the names of added ones are replaced.
    """
    good = settle(good.select(F.col(key).alias("_good")).where("_good is not null").distinct())
    share = sample / max(good.count(), sample)
    picked = good.where(F.pmod(F.xxhash64(F.lit(seed), "_good"), F.lit(1 << 30)) < share * (1 << 30))
    wanted = _log_frequencies(docs.join(F.broadcast(picked), F.col(key) == F.col("_good"), "left_semi"))
    ratio = docs.sparkSession.sparkContext.broadcast(wanted - _log_frequencies(docs))

    def weigh(texts: pa.Array) -> pa.Array:
        out = [np.empty(0)]
        for part in slice_texts(texts):
            buckets, owner = _buckets(part)
            out.append(np.bincount(owner, ratio.value[buckets], len(part)))
        return pa.array(np.concatenate(out))

    docs = docs.withColumn("log_weight", F.arrow_udf(weigh, "double")("text"))
    chance = (F.pmod(F.xxhash64(F.lit(seed), F.lit("noise"), F.col(key), F.col("text")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    noisy = F.col("log_weight") - F.log(-F.log(chance))
    # Larger sums come first; whole numbers, to a billionth.
    rank = (F.lit(1 << 62) - F.greatest(F.lit(-4e9), F.least(F.lit(4e9), noisy)) * 1e9).cast("long")
    docs = docs.withColumn("_rank", rank)
    ranks = settle(docs.select(F.lit(0).alias("group"), F.col("_rank").alias("key"), F.lit(1).alias("amount")))
    budget = ranks.groupBy("group").agg((F.count("*") * keep).alias("budget"))
    cut = thresholds(ranks, budget).first()
    return docs.withColumn("selected", F.col("_rank") < (cut["cut"] if cut else 0)).drop("_rank")
