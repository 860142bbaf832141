"""Choosing documents that read like a target set, by importance resampling.

Two generative models of hashed word unigrams and bigrams are counted: one
over all documents, one over a target set of known good ones. A document's
log importance weight is the log of how much likelier the target model makes
it. Adding Gumbel noise to the weights and taking the top k draws k documents
without replacement, in proportion to their weights.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.hashing import window_hashes, word_hashes

#: Bounds of the number of buckets that n-grams are counted in.
LEAST_BUCKETS, MOST_BUCKETS = 10_000, 2**20


def bucket_count(docs: DataFrame) -> int:
    """The buckets for a corpus: they grow with the square root of its bytes.

    The raw model can tell more n-grams apart the more text there is. The
    target model comes from a bounded number of documents, so that beyond
    ``MOST_BUCKETS`` most buckets would hold none of its n-grams.
    """
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return min(MOST_BUCKETS, max(LEAST_BUCKETS, round(3 * math.sqrt(size))))


def _buckets(text: str | None, buckets: int) -> np.ndarray:
    words = word_hashes((text or "").encode("utf-8", "replace").lower().split())
    return (np.concatenate([words, window_hashes(words, 2)]) % np.uint64(buckets)).astype(np.int64)


def _count(buckets: int):
    def run(batches):
        counts = np.zeros((2, buckets), np.int64)
        for batch in batches:
            for text, good in zip(batch.column("text").to_pylist(), batch.column("target").to_pylist()):
                found, n = np.unique(_buckets(text, buckets), return_counts=True)
                counts[0, found] += n
                if good:
                    counts[1, found] += n
        hit = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(hit.astype(np.int32)), pa.array(counts[0, hit]), pa.array(counts[1, hit])],
            ["bucket", "n_raw", "n_target"],
        )

    return run


def importance_weights(docs: DataFrame, target: DataFrame, target_docs: int = 20_000, buckets: int | None = None) -> DataFrame:
    """Add ``n_grams`` and ``log_weight`` to each document.

    ``target`` has the ``doc_id`` of good documents; the target model is
    counted over at most ``target_docs`` of them, chosen by a hash of the id,
    the raw model over all documents. N-grams share ``buckets`` buckets, by
    default as many as suit the corpus. NULL and empty texts have no n-grams
    and weight 0. All rows and columns stay; columns of these names are
    replaced.
    """
    buckets = buckets or bucket_count(docs)
    ids = target.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id")).limit(target_docs)
    ids = ids.withColumn("target", F.lit(True))
    marked = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left").select("text", "target")
    counts = (
        marked.mapInArrow(_count(buckets), "bucket int, n_raw long, n_target long")
        .groupBy("bucket").agg(F.sum("n_raw").alias("raw"), F.sum("n_target").alias("target"))
        .toArrow()
    )
    totals = np.ones((2, buckets))
    totals[:, counts["bucket"].to_numpy()] += counts["raw"].to_numpy(), counts["target"].to_numpy()
    shares = np.log(totals / totals.sum(axis=1, keepdims=True))
    ratio = shares[1] - shares[0]
    kept = [c for c in docs.columns if c not in ("n_grams", "log_weight")]

    def weigh(batches):
        for batch in batches:
            found = [_buckets(t, buckets) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    *[batch.column(c) for c in kept], pa.array([len(x) for x in found], pa.int64()),
                    pa.array([float(ratio[x].sum()) for x in found], pa.float64()),
                ],
                [*kept, "n_grams", "log_weight"],
            )

    schema = docs.select(*kept).schema.add("n_grams", "long").add("log_weight", "double")
    return docs.mapInArrow(weigh, schema)


def resample(weighted: DataFrame, share: float = 0.5, seed: int = 1) -> DataFrame:
    """Add ``sample_key`` and ``selected``: a draw of ``share`` of the rows by ``log_weight``.

    The noise comes from a hash of ``doc_id`` and ``seed``, so reruns draw
    the same documents; rows that share an id share their noise. Exactly round(share * rows) rows are selected, but
    for rows that tie with the last one, which come along. An empty table
    stays empty.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(2**53)
    keyed = weighted.withColumn("sample_key", F.col("log_weight") - F.log(-F.log(uniform)))
    rows = keyed.select("sample_key").persist()
    k = round(share * rows.count())
    if k < 1:
        rows.unpersist()
        return keyed.withColumn("selected", F.lit(False))
    # Quantiles bracket the k-th largest key; only the keys between them are sorted.
    error = 1e-3
    low, high = rows.approxQuantile("sample_key", [max(0.0, 1 - share - 2 * error), min(1.0, 1 - share + 2 * error)], error)
    above = rows.where(F.col("sample_key") > high).count()
    between = rows.where(F.col("sample_key").between(low, high))
    last = between.orderBy(F.desc("sample_key")).limit(max(1, k - above)).agg(F.min("sample_key")).first()[0]
    rows.unpersist()
    return keyed.withColumn("selected", F.col("sample_key") >= last)
