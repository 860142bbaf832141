"""Near-duplicate documents: banded MinHash, odd sketches, and exact confirmation.

Each document becomes its set of 5-word shingles. Equal sets are collapsed
first, so groups of exact copies cost one row each. MinHash samples are cut
into bands; sets that share a band may be similar. The same samples are
folded into an odd sketch, a parity bitmap: the bits in which two sketches
differ tell how many samples differ, precisely so for high similarities.
Sets joined by bands are compared in blocks by their sketches, and what
passes is confirmed on the full sets. Only links that connect something new
leave a block, so a large group never emits all its pairs.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.components import connected_components
from clicktrail.llm.hashing import mix, window_hashes, word_hashes
from clicktrail.llm.text import ensure_checkpoint_folder, text_key

SHINGLE = 5
#: Samples in a band.
ROWS = 6
#: The most likely a pair that is just similar enough may be to share no band.
MISSED = 1e-6
SKETCH_BITS = 512
#: Documents of one candidate group that are compared at once.
BLOCK = 256
#: Rows of keys that are sent to every executor; beyond it both sides are shuffled.
BROADCAST_ROWS = 200_000
#: What tells documents apart. Keys are ordered: ids first, by number, then documents without one.
KEY = "struct<no_id:boolean,id:bigint,text:bigint>"


def band_count(percent: int) -> int:
    """The bands it takes to miss a pair with ``percent`` % of its joint shingles in common less often than ``MISSED``."""
    shared = (percent / 100) ** ROWS
    return math.ceil(math.log(MISSED) / math.log1p(-shared)) if shared < 1 else 1


@cache
def _hash_functions(bands: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors and shifts of the sampling functions, and the coefficients that fold samples into bands."""
    random = np.random.default_rng(20)
    factors = random.integers(1, 2**32, bands * ROWS, dtype=np.uint32) | np.uint32(1)
    shifts = random.integers(0, 2**32, bands * ROWS, dtype=np.uint32)
    return factors, shifts, random.integers(1, 2**63, (bands, ROWS), dtype=np.uint64) | np.uint64(1)


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles; a shorter text is one shingle."""
    words = word_hashes((text or "").encode("utf-8", "replace").lower().split())
    return np.unique(window_hashes(words, min(SHINGLE, len(words)))) if len(words) else words


def min_hashes(shingles: np.ndarray, bands: int) -> np.ndarray:
    """The least value of each of the ``bands * ROWS`` hash functions over the set."""
    factors, shifts, _ = _hash_functions(bands)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 2**32 - 1, np.uint32)
    for at in range(0, len(short), 4096):
        part = short[at : at + 4096]
        np.minimum(least, (factors[:, None] * part + shifts[:, None]).min(axis=1), out=least)
    return least


def odd_sketch(samples: np.ndarray) -> bytes:
    """Each sample flips one bit, chosen by its hash function and value."""
    numbered = samples.astype(np.uint64) + (np.arange(1, len(samples) + 1, dtype=np.uint64) << np.uint64(32))
    bits = np.bincount((mix(numbered) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(bits.astype(np.uint8)).tobytes()


def most_odd_bits(similarity: float, bands: int) -> int:
    """The differing sketch bits that a pair of this similarity exceeds only by a deviation of five sigmas."""
    n = bands * ROWS
    differing = n * (1 - similarity) + 5 * math.sqrt(n * similarity * (1 - similarity))
    share = (1 - math.exp(-4 * differing / SKETCH_BITS)) / 2
    return math.ceil(SKETCH_BITS * share + 3 * math.sqrt(SKETCH_BITS * share * (1 - share)))


def _sign(n_bands: int):
    def run(batches):
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                sizes, names, samples, sketches = [], [], [], []
                for text in part.column("text").to_pylist():
                    shingles = shingle_set(text)
                    sizes.append(len(shingles))
                    names.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                    samples.append(min_hashes(shingles, n_bands))
                bands = np.array(samples, np.uint64).reshape(-1, n_bands, ROWS) * _hash_functions(n_bands)[2]
                bands = mix(bands.sum(axis=2, dtype=np.uint64) + np.arange(n_bands, dtype=np.uint64)).view(np.int64)
                offsets = np.arange(len(sizes) + 1, dtype=np.int32) * n_bands
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("node"), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel())),
                    ],
                    ["node", "n_shingles", "set_key", "bands"],
                )

    return run


def _with_sets(n_bands: int):
    def run(batches):
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                sets = [shingle_set(t) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        *[part.column(c) for c in ("node", "cluster", "block", "blocks")],
                        pa.array([odd_sketch(min_hashes(s, n_bands)) for s in sets], pa.binary()),
                        pa.array([s.tobytes() for s in sets], pa.binary()),
                    ],
                    ["node", "cluster", "block", "blocks", "sketch", "shingles"],
                )

    return run


def _links(percent: int):
    """Compare the members of a block, or of two blocks, and return the links that connect them."""
    limit = most_odd_bits(percent / 100, band_count(percent))

    def compare(table: pa.Table) -> pa.Table:
        nodes = table.column("node")
        block = np.array(table.column("block"))
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        sketches = np.array([np.frombuffer(s, np.uint64) for s in table.column("sketch").to_pylist()])
        parent = list(range(len(nodes)))

        def root(i: int) -> int:
            while parent[i] != i:
                parent[i] = parent[parent[i]]
                i = parent[i]
            return i

        pairs = []
        for i in range(len(nodes) - 1):
            odd = np.bitwise_count(sketches[i + 1 :] ^ sketches[i]).sum(axis=1, dtype=np.int64)
            there = odd <= limit
            if block[0] != block[-1] or len(set(block)) > 1:
                there &= block[i + 1 :] != block[i]
            js = np.flatnonzero(there)
            pairs.append(np.stack([odd[js], np.full(len(js), i), js + i + 1], axis=1))
        links = []
        if pairs:
            pairs = np.concatenate(pairs)
            for i, j in pairs[np.argsort(pairs[:, 0], kind="stable"), 1:].tolist():
                a, b = sets[i], sets[j]
                if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)) or root(i) == root(j):
                    continue
                both = len(np.intersect1d(a, b, assume_unique=True))
                if 100 * both >= percent * (len(a) + len(b) - both):
                    parent[root(i)] = root(j)
                    links.append((i, j))
        ends = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": nodes.take(pa.array(ends[:, 0])), "b": nodes.take(pa.array(ends[:, 1]))})

    return compare


def _key(docs: DataFrame) -> Column:
    """The ``KEY`` of each row: its id and a hash of its text."""
    doc_id = docs["doc_id"].cast("long")
    return F.struct(
        F.isnull(doc_id).alias("no_id"), F.coalesce(doc_id, F.lit(0)).alias("id"),
        text_key(docs["text"].cast("string")).alias("text"),
    ).cast(KEY)


def _small(keys: DataFrame) -> DataFrame:
    """``keys``, sent to every executor if they are few."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def _grouped(docs: DataFrame, percent: int) -> DataFrame:
    """One row per document: its key as ``node``, n_shingles, and ``first``, the least key of its group."""
    ensure_checkpoint_folder(docs.sparkSession)
    n_bands = band_count(percent)
    texts = docs.select(_key(docs).alias("node"), docs["text"].cast("string").alias("text"))
    signed = texts.mapInArrow(_sign(n_bands), f"node {KEY}, n_shingles long, set_key binary, bands array<long>").checkpoint()
    classes = signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("node").alias("node"), F.first("bands").alias("bands"))
    banded = classes.select("node", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    near = banded.join(hubs.select("band", "hub"), "band").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    clusters = connected_components(near.distinct()).checkpoint()
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = clusters.join(sizes, "component").select(
        "node", F.col("component").alias("cluster"), "blocks",
        F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"),
    ).checkpoint()
    full = (
        texts.join(_small(members), "node")
        .dropDuplicates(["node"])
        .select("node", "text", "cluster", "block", "blocks")
        .mapInArrow(
            _with_sets(n_bands), f"node {KEY}, cluster {KEY}, block int, blocks int, sketch binary, shingles binary"
        )
    )
    facing = full.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    links = (
        facing.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .select("cluster", "low", "high", "node", "block", "sketch", "shingles")
        .groupBy("cluster", "low", "high")
        .applyInArrow(_links(percent), f"a {KEY}, b {KEY}")
    )
    groups = connected_components(links).withColumnRenamed("node", "linked")
    named = classes.select("set_key", "node").join(groups, F.col("node") == F.col("linked"), "left").select(
        "set_key", F.coalesce("component", "node").alias("first")
    )
    return signed.select("node", "n_shingles", "set_key").join(named, "set_key", "left").select(
        "node", "n_shingles", F.coalesce("first", "node").alias("first")
    )


def near_duplicate_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row per document with the group of near-duplicates it belongs to.

    Documents are linked where their shingle sets have at least ``percent`` %
    of the joint shingles in common; ``component_id`` is the smallest doc_id
    reachable over such links, NULL if none has an id, and ``kept`` marks the
    document that bears it. Words are split at white space with A-Z
    lower-cased. Empty and NULL texts have no shingles and are linked with
    nothing. Documents are told apart by id and text, so an id may stand for
    several texts; rows that repeat both are all marked alike. Other columns
    of ``docs`` are ignored.
    """
    return _grouped(docs, percent).select(
        F.when(~F.col("node.no_id"), F.col("node.id")).alias("doc_id"), "n_shingles",
        F.when(~F.col("first.no_id"), F.col("first.id")).alias("component_id"),
        (F.col("node") == F.col("first")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row of each near-duplicate group, with all its columns.

    Of rows that repeat an id and its text, any one stays. Rows with neither
    an id nor words cannot be told to be copies and all stay.
    """
    rows = _grouped(docs, percent).groupBy("node").agg(
        F.min(F.col("node") == F.col("first")).alias("__kept"), F.count("*").alias("n"), F.max("n_shingles").alias("size")
    )
    again = "n > 1 and (size > 0 or not node.no_id)"
    changed = rows.where(f"not __kept or {again}").select(F.col("node").alias("__node"), "__kept").checkpoint()
    same = _key(docs) == F.col("__node")
    single = docs.join(_small(changed), same, "left_anti")
    repeated = changed.where("__kept")
    if repeated.isEmpty():
        return single
    return single.unionAll(docs.join(_small(repeated), same).dropDuplicates(["__node"]).drop("__node", "__kept"))
